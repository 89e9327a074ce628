"""Kernel maximum mean discrepancy (MMD; Gretton et al., 2012) and its permutation test.

Random Fourier features replace pairwise kernel sums with sums over individual vectors, so every vector is used,
the cost is linear, and the same estimator applies to all sample sizes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, percentile_approx

from driftscope.functions.numbers import snap_to_zero
from driftscope.kernels.draws import sample_permutation_masks
from driftscope.kernels.features import FourierFeatures
from driftscope.kernels.transport import squared_distances
from driftscope.operators.arrays import MATRIX_TYPE
from driftscope.operators.chunks import (
    CHUNK_ROWS,
    added,
    assign_chunk,
    map_rows,
    pack_chunks,
    sum_rows,
    aggregate_embeddings,
    unpack_chunks,
)
from driftscope.operators.comparisons import SIDE_SIZE, Comparisons
from driftscope.operators.ordering import top_n_per_group
from driftscope.operators.sampling import SEED
from driftscope.runtime import store

BANDWIDTH = 2.0
FREQUENCIES = 2048
# Ranking permutations or individual articles needs a more accurate approximation than a single distance does.
FINE_FREQUENCIES = 8192
RESPLITS = 100
SIGNIFICANCE = 0.05

_BANDWIDTH_CHUNK_ROWS = 2048
_FEATURE_CHUNK_ROWS = 16_384


def approximate_mmd(
    comparisons: Comparisons, bandwidth: float = BANDWIDTH, seed: int = SEED
) -> DataFrame:
    """Estimate ``mmd`` as the squared distance between the sides' mean features, without shuffling embeddings."""

    def compute_squared_distance(
        weights: np.ndarray, totals: np.ndarray
    ) -> tuple[float]:
        return (((weights @ totals) ** 2).sum(),)

    terms = _mean_difference_terms(
        comparisons, FourierFeatures(bandwidth, FREQUENCIES, seed)
    )
    scores = map_rows(
        terms,
        compute_squared_distance,
        ["weight", "total"],
        "mmd double",
        keep=comparisons.sized_keys,
    )
    return scores.withColumn("mmd", snap_to_zero(col("mmd")))


def find_representative_articles(
    comparisons: Comparisons, count: int, bandwidth: float = BANDWIDTH, seed: int = SEED
) -> DataFrame:
    """Return the top ``count`` articles by ``contrast`` among those unique to each ``side``, with ``example_rank``.

    The contrast is the MMD witness function: an article's mean kernel similarity to its own side minus its mean
    similarity to the other side.
    """
    keys = comparisons.sized_keys
    features = FourierFeatures(bandwidth, FINE_FREQUENCIES, seed)

    def select_top_articles(
        ids: np.ndarray, vectors: np.ndarray, mean_diff: np.ndarray, side: str
    ) -> tuple[np.ndarray, np.ndarray]:
        contrasts = features.products(vectors, mean_diff if side == "a" else -mean_diff)
        top_indices = np.argsort(-contrasts, kind="stable")[:count]
        return ids[top_indices], contrasts[top_indices]

    terms = _mean_difference_terms(comparisons, features)
    side_keys = [*keys, "side"]
    mean_diffs = map_rows(
        terms,
        lambda weights, totals: (weights @ totals,),
        ["weight", "total"],
        f"gap {MATRIX_TYPE}",
        keys,
    )
    chunks = pack_chunks(
        comparisons.unshared_rows,
        side_keys,
        assign_chunk(expr(SIDE_SIZE), CHUNK_ROWS),
        comparisons.sizes.total,
    )
    chunks_with_diffs = store(mean_diffs).attach_skewed(chunks, keys, expr("n_a + n_b"))
    output_ddl = "article_id array<long>, contrast array<double>"
    top_per_chunk = map_rows(
        chunks_with_diffs,
        select_top_articles,
        ["article_id", "embedding", "gap", "side"],
        output_ddl,
        keep=side_keys,
    )
    candidates = unpack_chunks(top_per_chunk, side_keys, ["article_id", "contrast"])
    return top_n_per_group(
        candidates, side_keys, [desc("contrast"), "article_id"], count, "example_rank"
    )


def _mean_difference_terms(
    comparisons: Comparisons, features: FourierFeatures
) -> DataFrame:
    """Collect, per comparison, each cohort's feature sum (``total``) and its ``weight`` in mean(a) - mean(b)."""

    def sum_features(vectors: np.ndarray) -> tuple[np.ndarray]:
        return (features.sums(vectors, np.ones((1, len(vectors)))),)

    keys = comparisons.sized_keys
    sums = aggregate_embeddings(
        comparisons.articles,
        comparisons.cohort,
        sum_features,
        added,
        f"total {MATRIX_TYPE}",
    )
    terms = expr(
        "sort_array(collect_list(struct(if(side = 'a', 1 / n_a, -1 / n_b) AS weight, total))) AS terms"
    )
    return (
        comparisons.onto_sides(sums)
        .groupBy(*keys)
        .agg(terms)
        .select(*keys, "terms.weight", "terms.total")
    )


def compute_exact_mmd(
    comparisons: Comparisons, bandwidth: float = BANDWIDTH
) -> DataFrame:
    """Compute the biased ``mmd`` (self-pairs included) with the exact kernel. Each side must fit in one chunk."""
    if comparisons.sizes.most > CHUNK_ROWS:
        raise ValueError(
            f"the exact kernel takes sides of at most {CHUNK_ROWS} vectors"
        )

    def mean_kernel(a: np.ndarray, b: np.ndarray) -> float:
        return np.exp(squared_distances(a, b, precise=True) / -bandwidth).mean()

    def compute_mmd(a: np.ndarray, b: np.ndarray) -> tuple[float]:
        return (mean_kernel(a, a) + mean_kernel(b, b) - 2 * mean_kernel(a, b),)

    scores = map_rows(
        comparisons.whole(),
        compute_mmd,
        ["a", "b"],
        "mmd double",
        keep=comparisons.sized_keys,
    )
    return scores.withColumn("mmd", snap_to_zero(col("mmd")))


def median_bandwidth(vectors: DataFrame, n_rows: int) -> float:
    """Estimate the median pairwise squared distance among ``n_rows`` articles, falling back to 1 if it is 0.

    Distances are computed within random chunks, which covers all pairs if there is only one chunk. Each chunk
    emits evenly spaced quantiles of its distances, and their median estimates the overall median.
    """

    def compute_distance_quantiles(chunk: np.ndarray) -> tuple[np.ndarray]:
        distances = np.sort(
            squared_distances(chunk, chunk, precise=True)[
                np.tri(len(chunk), k=-1, dtype=bool)
            ]
        )
        if not len(distances):
            return (distances,)
        distances[distances < 1e-12 * distances[-1]] = 0
        return (
            np.interp(
                np.linspace(0, len(distances) - 1, 1001),
                np.arange(len(distances)),
                distances,
            ),
        )

    chunks = pack_chunks(
        vectors, [], assign_chunk(lit(max(n_rows, 1)), _BANDWIDTH_CHUNK_ROWS), n_rows
    )
    quantiles = map_rows(
        chunks,
        compute_distance_quantiles,
        ["embedding"],
        "distances array<double>",
        keep=[],
    )
    distances = quantiles.select(explode("distances").alias("distance"))
    return distances.agg(percentile_approx("distance", 0.5)).first()[0] or 1.0


def permutation_test(
    pairs: Comparisons,
    bandwidth: float,
    n_permutations: int = RESPLITS,
    seed: int = SEED,
) -> DataFrame:
    """Compute each pair's unbiased ``mmd`` and ``p_value``, the fraction of permutations scoring at least as high."""
    keys = pairs.sized_keys
    features = FourierFeatures(bandwidth, FINE_FREQUENCIES, seed)

    def sum_features(
        vectors: np.ndarray,
        on_a: np.ndarray,
        offset: int,
        pair: int,
        n_a: int,
        n_b: int,
    ) -> tuple:
        """Sum a chunk's features over the observed side a, then side a of each permutation, then all rows."""
        masks = sample_permutation_masks(
            offset, len(vectors), n_a, n_b, n_permutations, [seed, pair]
        )
        return (
            features.sums(
                vectors, np.vstack([on_a, masks, np.ones(len(vectors), bool)])
            ).astype(np.float32),
        )

    def compute_test_result(
        sums: np.ndarray, n_a: int, n_b: int
    ) -> tuple[float, float]:
        a = sums[:-1].astype(float)
        b = sums[-1] - a
        return _statistic_and_p_value(
            (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1), n_a, n_b
        )

    pooled = pairs.rows.withColumn("on_a", col("side") == "a")
    chunk = assign_chunk(expr("n_a + n_b"), _FEATURE_CHUNK_ROWS)
    chunks = pack_chunks(
        pooled, keys, chunk, pairs.sizes.total, ["article_id", "on_a", "embedding"]
    )
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("chunk")) - col(
        "count"
    )
    chunk_offsets = store(
        pooled.groupBy(*keys, chunk.alias("chunk")).count().withColumn("first", offset)
    )
    input_columns = ["embedding", "on_a", "first", *keys]
    max_chunks = 1 + 2 * pairs.sizes.most // _FEATURE_CHUNK_ROWS
    sums = sum_rows(
        chunk_offsets.attach(chunks, [*keys, "chunk"]),
        sum_features,
        input_columns,
        f"sums {MATRIX_TYPE}",
        keys,
        max_chunks,
    )
    results = map_rows(
        sums,
        compute_test_result,
        ["sums", "n_a", "n_b"],
        "mmd double, p_value double",
        keep=keys,
    )
    is_drift = (col("p_value") < SIGNIFICANCE).alias("is_drift")
    return results.select(
        *keys, lit(bandwidth).alias("bandwidth"), "mmd", "p_value", is_drift
    )


def _statistic_and_p_value(
    within_a: np.ndarray, within_b: np.ndarray, between: np.ndarray, n_a: int, n_b: int
) -> tuple[float, float]:
    """Return the observed (first) statistic and the fraction of permuted statistics that equal or exceed it."""
    n_a, n_b = float(n_a), float(n_b)
    statistics = (
        (within_a / n_a - 1) / (n_a - 1)
        + (within_b / n_b - 1) / (n_b - 1)
        - 2 * between / (n_a * n_b)
    )
    return statistics[0], np.mean(statistics[1:] >= statistics[0] - 1e-6 / (n_a + n_b))
