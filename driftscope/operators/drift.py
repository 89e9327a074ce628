"""The composite drift score ``wkcs``: a weighted sum of transport cost and Kullback-Leibler divergence.

Both sides of a comparison are projected onto principal axes. ``wasserstein`` is the optimal transport cost between
the sides, using squared distances normalized by the largest squared distance between the sides, so it lies
between 0 and 1. ``kl_divergence`` compares their histograms along the first axis.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col, least, lit

from driftscope.functions.numbers import snap_to_zero
from driftscope.functions.times import utc_date
from driftscope.kernels.axes import project_sides
from driftscope.kernels.transport import (
    relative_cost,
    relative_cost_1d,
    squared_distances,
)
from driftscope.operators.chunks import map_rows, unpack_chunks
from driftscope.operators.comparisons import Comparisons
from driftscope.operators.divergence import (
    HISTOGRAM_SCHEMA,
    compute_local_histogram,
    compute_histograms,
    kl_divergence,
)
from driftscope.operators.projection import BLOCK_ROWS, ChunkingStrategy, project
from driftscope.operators.transport import (
    compute_block_wasserstein,
    compute_wasserstein_1d,
)
from driftscope.runtime import cached, materialize

DRIFT_METRICS = ("wasserstein", "kl_divergence", "wkcs")


@dataclass(frozen=True)
class ScoringConfig:
    """Configuration for scoring comparisons.

    ``shared_axes`` fits one set of axes to both sides instead of one per side. Sides of up to twice ``block_rows``
    rows are solved in a single task, and larger ones in blocks of ``block_rows``. Task memory grows quadratically
    with the block size.
    """

    axes: int = 50
    transport_weight: float = 0.6
    divergence_weight: float = 0.4
    shared_axes: bool = False
    block_rows: int = BLOCK_ROWS

    def __post_init__(self) -> None:
        if self.axes < 1 or self.block_rows < 128:
            raise ValueError(
                f"scoring needs at least one axis and blocks of at least 128 rows: {self}"
            )


FIRST_AXIS_SCORING = ScoringConfig(axes=1)


def score(
    comparisons: Comparisons, scoring: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Return the comparison index with ``wasserstein``, ``kl_divergence`` and ``wkcs`` computed over all vectors.

    Comparisons with small side counts need a single shuffle. Larger ones are distributed across many tasks.
    """
    score_small = partial(_score_in_single_task, scoring=scoring)
    score_large = partial(_score_distributed, scoring=scoring)
    return comparisons.describe(
        comparisons.by_size(2 * scoring.block_rows, score_small, score_large)
    )


def compute_first_axis_histograms(
    comparisons: Comparisons, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute the histograms used for ``kl_divergence`` without solving optimal transport."""
    keys = comparisons.sized_keys

    def project_and_bin(a: np.ndarray, b: np.ndarray) -> tuple:
        return compute_local_histogram(*(side[:, 0] for side in project_sides(a, b, 1)))

    def compute_in_single_task(subset: Comparisons) -> DataFrame:
        return map_rows(
            subset.whole(), project_and_bin, ["a", "b"], HISTOGRAM_SCHEMA, keep=keys
        )

    def compute_distributed(subset: Comparisons) -> DataFrame:
        chunks = materialize(
            project(subset, 1, dealing=ChunkingStrategy(block_rows))
            .pieces()
            .select(*keys, "side", "value")
        )
        return compute_histograms(
            unpack_chunks(chunks, [*keys, "side"], ["value"]), keys
        )

    return comparisons.by_size(
        2 * block_rows, compute_in_single_task, compute_distributed
    )


def _score_in_single_task(
    comparisons: Comparisons, scoring: ScoringConfig
) -> DataFrame:
    n_axes = scoring.axes
    shared_axes = scoring.shared_axes

    def compute_cost_and_histogram(a: np.ndarray, b: np.ndarray) -> tuple:
        a, b = project_sides(a, b, n_axes, shared_axes)
        if n_axes == 1:
            cost = relative_cost_1d(a[:, 0], b[:, 0])
        else:
            cost = relative_cost(squared_distances(a, b), overwrite=True)
        return cost, *compute_local_histogram(a[:, 0], b[:, 0])

    output_ddl = f"wasserstein double, {HISTOGRAM_SCHEMA}"
    measurements = map_rows(
        comparisons.whole(),
        compute_cost_and_histogram,
        ["a", "b"],
        output_ddl,
        keep=comparisons.sized_keys,
    )
    return _add_composite_score(measurements, comparisons.keys, scoring)


def _score_distributed(comparisons: Comparisons, scoring: ScoringConfig) -> DataFrame:
    keys = comparisons.sized_keys
    chunking = ChunkingStrategy(scoring.block_rows)
    with cached(
        project(comparisons, scoring.axes, scoring.shared_axes, chunking).pieces()
    ) as chunks:
        values = unpack_chunks(chunks, [*keys, "side"], ["article_id", "value"])
        costs = (
            compute_wasserstein_1d(values, keys)
            if scoring.axes == 1
            else compute_block_wasserstein(chunks, comparisons, chunking)
        )
        return materialize(
            _add_composite_score(
                costs.join(compute_histograms(values, keys), keys),
                comparisons.keys,
                scoring,
            )
        )


def _add_composite_score(
    measurements: DataFrame, keys: Sequence[str], scoring: ScoringConfig
) -> DataFrame:
    cost = least(snap_to_zero(col("wasserstein")), lit(1.0))
    components = measurements.select(
        *keys, cost.alias("wasserstein"), kl_divergence().alias("kl_divergence")
    )
    composite = scoring.transport_weight * col(
        "wasserstein"
    ) + scoring.divergence_weight * col("kl_divergence")
    return components.withColumn("wkcs", composite)


def round_scores(scores: DataFrame) -> DataFrame:
    """Round scores to 4 decimal places for publishing, using half-even rounding."""
    return scores.withColumns({metric: bround(metric, 4) for metric in DRIFT_METRICS})


def with_window_dates(scores: DataFrame) -> DataFrame:
    """Convert both window start timestamps to UTC dates and drop ``window_end``."""
    dates = {name: utc_date(name) for name in ("window_start", "next_window_start")}
    return scores.drop("window_end").withColumns(dates)
