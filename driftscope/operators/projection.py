"""Fit principal axes to windows and comparisons of any size, and project vectors onto them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from driftscope.kernels.axes import (
    comparison_axes,
    mean_squared_distance,
    merge_moments,
    moments_of,
    principal_axes,
)
from driftscope.operators.arrays import MATRIX_TYPE
from driftscope.operators.chunks import (
    map_rows,
    merge_partial_aggregates,
    pack_chunks,
    aggregate_embeddings,
    unpack_chunks,
)
from driftscope.operators.comparisons import (
    MAX_SIDE_SIZE,
    SIDE_SIZE,
    Comparisons,
    VectorDerivation,
)
from driftscope.operators.windows import Windows
from driftscope.runtime import MaterializedTable, materialize, store

BLOCK_ROWS = 2048
_MOMENTS = ("mass", "mean", "scatter")
_MOMENTS_SCHEMA = f"mass long, mean array<double>, scatter {MATRIX_TYPE}"


def compute_window_axes(windows: Windows, n_axes: int) -> DataFrame:
    """Return one row per window and principal ``axis``, with its ``variance`` and ``loadings``."""
    fitted = map_rows(
        aggregate_embeddings(
            windows.members, ["window_id"], moments_of, merge_moments, _MOMENTS_SCHEMA
        ),
        lambda *moments: principal_axes(moments, n_axes),
        _MOMENTS,
        "variance array<double>, loadings array<array<double>>",
        keep=["window_id"],
    )
    ranked = fitted.selectExpr(
        "window_id", "posexplode(arrays_zip(variance, loadings)) AS (rank, fit)"
    )
    return ranked.selectExpr(
        "window_id", "rank + 1 AS axis", "fit.variance", "fit.loadings"
    )


@dataclass(frozen=True)
class ChunkingStrategy:
    """Hash partitioning of comparison sides by article id, into chunks of up to roughly ``block_rows`` rows.

    Chunk counts are powers of two, so finer chunks nest in coarser ones, and an article on both sides is in matching
    chunks. A much smaller side gets fewer chunks than the other.
    """

    block_rows: int = BLOCK_ROWS

    def chunk_count(self, size_expr: str) -> Column:
        """Return the number of chunks for a side whose row count is the SQL expression ``size_expr``."""

        def power_of_two_chunks(rows_expr: str) -> Column:
            return F.expr(
                f"shiftleft(1L, int(greatest(ceil(log2({rows_expr} / {self.block_rows}) - 1e-12), 0)))"
            )

        return least(
            power_of_two_chunks(MAX_SIDE_SIZE), power_of_two_chunks(f"2 * {size_expr}")
        )

    def most_chunks(self, comparisons: Comparisons) -> int:
        return 2 ** (max(comparisons.sizes.most - 1, 0) // self.block_rows).bit_length()


@dataclass(frozen=True)
class Projection:
    """Holds each cohort's ``vectors`` in ``chunks`` and each side's principal ``axes`` in ``fitted``.

    ``fitted`` also has the side's projected ``centre`` and ``mean_sq_dist``, the mean squared distance between sides.
    """

    comparisons: Comparisons
    chunks: DataFrame
    fitted: MaterializedTable

    def pieces(
        self, coords_type: str = MATRIX_TYPE, precision: type = np.float32
    ) -> DataFrame:
        """Project each chunk onto the axes of each of its sides, returning ``article_id``, ``coords`` and ``value``.

        ``value`` is the first coordinate, kept in double precision because exact histograms are computed from it.
        """

        def project_vectors(
            vectors: np.ndarray, axes: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            coords = vectors @ axes.T
            return (
                coords.astype(
                    precision if abs(coords).max() < np.finfo(precision).max else float
                ),
                coords[:, 0],
            )

        keys = [*self.comparisons.sized_keys, "side"]
        side_chunks = self.fitted.attach_skewed(
            self.comparisons.onto_sides(self.chunks), keys, F.expr(SIDE_SIZE)
        )
        output_schema = f"coords {coords_type}, value array<double>"
        keep_cols = [*keys, "centre", "chunk", "article_id"]
        return _map_vectors(
            side_chunks,
            self.comparisons.recipe,
            project_vectors,
            ["axes"],
            output_schema,
            keep_cols,
        )


def project(
    comparisons: Comparisons,
    n_axes: int,
    shared_axes: bool = False,
    dealing: ChunkingStrategy = ChunkingStrategy(),
) -> Projection:
    """Fit principal axes for all sides, shuffling each vector once regardless of how many sides it belongs to."""
    if derivation := comparisons.recipe:
        comparisons = replace(
            comparisons, articles=derivation.originals, cohort=derivation.cohort
        )
    keys = comparisons.sized_keys
    cohort_keys = comparisons.cohort

    def fit_axes(*paired_moments: Any) -> tuple:
        a, b = paired_moments[:3], paired_moments[3:]
        axes_a, axes_b = comparison_axes(a, b, n_axes, shared_axes)
        return (
            axes_a,
            axes_a @ a[1],
            axes_b,
            axes_b @ b[1],
            mean_squared_distance(a, axes_a, b, axes_b),
        )

    max_chunks = F.max(dealing.chunk_count(SIDE_SIZE)).alias("n_chunks")
    cohorts = store(
        comparisons.sides.frame.groupBy(*cohort_keys).agg(
            max_chunks, F.expr(f"min({SIDE_SIZE}) AS most_rows")
        )
    )
    articles = cohorts.attach_skewed(
        comparisons.articles, cohort_keys, col("most_rows")
    )
    packed = pack_chunks(
        articles,
        cohort_keys,
        F.expr("pmod(xxhash64(article_id), n_chunks)"),
        comparisons.sizes.total,
    )
    chunks = materialize(
        map_rows(
            packed,
            lambda vectors: (vectors, *moments_of(vectors)),
            ["embedding"],
            f"vectors {MATRIX_TYPE}, {_MOMENTS_SCHEMA}",
            keep=[*cohort_keys, "chunk", "article_id"],
        )
    )

    side_chunks = comparisons.onto_sides(chunks)
    keep_cols = [*keys, "side", "chunk"]
    if derivation:
        side_chunks = _map_vectors(
            side_chunks, derivation, moments_of, [], _MOMENTS_SCHEMA, keep_cols
        )
    partials = side_chunks.select(*keep_cols, *_MOMENTS)
    moments = merge_partial_aggregates(
        partials, [*keys, "side"], merge_moments, dealing.most_chunks(comparisons)
    )
    pivot_exprs = {
        f"{name}_{side}": f"first({name}) FILTER (WHERE side = '{side}')"
        for side in "ab"
        for name in _MOMENTS
    }
    paired = moments.groupBy(*keys).agg(
        *(F.expr(expr).alias(name) for name, expr in pivot_exprs.items())
    )
    output_schema = f"a {MATRIX_TYPE}, centre_a array<double>, b {MATRIX_TYPE}, centre_b array<double>, mean_sq_dist double"
    fitted = map_rows(paired, fit_axes, list(pivot_exprs), output_schema, keep=keys)
    unpivot_expr = (
        "stack(2, 'a', a, centre_a, 'b', b, centre_b) AS (side, axes, centre)"
    )
    return Projection(
        comparisons,
        chunks,
        store(fitted.selectExpr(*keys, "mean_sq_dist", unpivot_expr)),
    )


def _map_vectors(
    side_chunks: DataFrame,
    derivation: VectorDerivation | None,
    func: Callable[..., tuple],
    arg_cols: Sequence[str],
    output_schema: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Call ``func`` with each chunk's vectors, after applying any ``derivation``, followed by ``arg_cols``."""
    if derivation is None:
        return map_rows(
            side_chunks, func, ["vectors", *arg_cols], output_schema, keep_cols
        )
    derive = derivation.make
    input_cols = ["vectors", *derivation.inputs]

    def derive_and_apply(*values: Any) -> tuple:
        return func(derive(*values[: len(input_cols)]), *values[len(input_cols) :])

    return map_rows(
        side_chunks.withColumns(dict(derivation.inputs)),
        derive_and_apply,
        [*input_cols, *arg_cols],
        output_schema,
        keep_cols,
    )


def compute_coordinates(comparisons: Comparisons, n_axes: int) -> DataFrame:
    """Return one row per comparison, side and article, with its uncentred ``coords`` on that side's own axes."""
    projected_chunks = project(comparisons, n_axes).pieces(
        "array<array<double>>", np.float64
    )
    return unpack_chunks(
        projected_chunks, [*comparisons.keys, "side"], ["article_id", "coords"]
    )
