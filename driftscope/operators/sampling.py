"""Seeded sampling, earliest-article selection and noise injection for windows.

Random values are derived from a hash of the seed and the row's key, so they do not depend on row order or task retries.
"""

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    stddev_pop,
    transform,
    xxhash64,
)

from driftscope.functions.numbers import uniform
from driftscope.kernels.draws import gaussian_rows
from driftscope.operators.chunks import map_columns
from driftscope.operators.comparisons import Comparisons, VectorDerivation
from driftscope.operators.ordering import top_n_per_group
from driftscope.operators.windows import Windows

SEED = 42


def sample_members(windows: Windows, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` members per window uniformly without replacement. Smaller windows are returned in full."""
    randomized_df = windows.members.withColumn(
        "ticket", uniform(lit(seed), col("window_id"), col("article_id"))
    )
    # Keep the rows with the lowest random values. Pre-filtering avoids shuffling the rest of a large window, and the
    # probability that fewer than `size` rows fall below this cutoff is less than e^-50.
    cutoff = (size + 10 * math.sqrt(size) + 100) / col("n_docs")
    sampled_df = top_n_per_group(
        randomized_df.where(col("ticket") < cutoff),
        ["window_id"],
        ["ticket", "article_id"],
        size,
        "draw",
    )
    return sampled_df.drop("ticket", "draw")


def get_earliest_members(windows: Windows, size: int) -> DataFrame:
    """Return the first ``size`` members of each window by time and id, with their ``head_rank``."""
    return top_n_per_group(
        windows.members,
        ["window_id"],
        ["published_at", "article_id"],
        size,
        "head_rank",
    )


def restrict_to_members(
    pairs: Comparisons, members: DataFrame, size: int
) -> Comparisons:
    """Restrict the window pairs to ``members``, which must hold ``size`` articles per window (or all, if fewer)."""
    side_sizes = {name: least(name, lit(size)) for name in ("n_a", "n_b")}
    index = pairs.index.view(pairs.index.frame.withColumns(side_sizes))
    return Comparisons.of_members(
        index, pairs.sizes.capped(size, index.n_rows), members
    )


def collect_sample_ids(sampled: Comparisons) -> DataFrame:
    """Collect the sorted ``ids_a`` and ``ids_b`` of comparisons sampled with :func:`restrict_to_members`."""
    agg_exprs = (
        f"sort_array(collect_list(article_id) FILTER (WHERE side = '{side}')) AS ids_{side}"
        for side in "ab"
    )
    return sampled.rows.groupBy(*sampled.keys).agg(*map(expr, agg_exprs))


def add_gaussian_noise(
    comparisons: Comparisons, rounds: int, noise: float, seed: int = SEED
) -> Comparisons:
    """Replicate each comparison per ``round_id``, adding independent Gaussian noise to side a only."""
    if rounds < 1:
        raise ValueError(f"rounds must be positive, not {rounds}")
    keys = (*comparisons.keys, "round_id")
    round_id = explode(sequence(lit(1), lit(rounds)))
    passthrough_cols = [*keys, "side", "article_id"]
    replicated_df = comparisons.rows.withColumn("round_id", round_id).select(
        *passthrough_cols, "embedding"
    )

    def add_noise(vectors: np.ndarray, row_seeds: np.ndarray) -> tuple[np.ndarray]:
        return (vectors + noise * gaussian_rows(row_seeds, vectors.shape[1]),)

    def maybe_add_noise(
        vectors: np.ndarray, draws: np.ndarray, is_noisy: bool
    ) -> np.ndarray:
        return add_noise(vectors, draws)[0] if is_noisy else vectors

    def derive_row_seed(article_id: Column) -> Column:
        return xxhash64(lit(seed), *keys, article_id)

    side_a_df = replicated_df.where("side = 'a'").withColumn(
        "draw", derive_row_seed(col("article_id"))
    )
    noisy_df = map_columns(
        side_a_df,
        add_noise,
        ["embedding", "draw"],
        "embedding array<double>",
        keep=passthrough_cols,
    )
    index = comparisons.index.view(
        comparisons.index.frame.withColumn("round_id", round_id), growth=rounds
    )
    sizes = replace(comparisons.sizes, total=rounds * comparisons.sizes.total)
    inputs = {
        "draws": transform("article_id", derive_row_seed),
        "is_noisy": col("side") == "a",
    }
    derivation = VectorDerivation(
        comparisons.rows.drop("n_a", "n_b"),
        (*comparisons.keys, "side"),
        inputs,
        maybe_add_noise,
    )
    return replace(
        Comparisons.of_rows(
            keys, index, sizes, noisy_df.union(replicated_df.where("side = 'b'"))
        ),
        recipe=derivation,
    )


def summarize_stability(scores: DataFrame, group_cols: list[str]) -> DataFrame:
    """Collect ``wkcs`` across :func:`add_gaussian_noise` rounds, with its mean and population standard deviation."""
    return scores.groupBy(*group_cols).agg(
        expr("sort_array(collect_list(struct(round_id, wkcs))).wkcs AS round_scores"),
        bround(avg("wkcs"), 4).alias("wkcs_mean"),
        bround(stddev_pop("wkcs"), 4).alias("wkcs_std"),
    )
