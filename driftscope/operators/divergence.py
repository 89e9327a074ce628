"""Histograms of two sides along one axis, and the Kullback-Leibler divergence between them."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    log,
    nvl,
    sequence,
    transform,
    try_element_at,
    when,
    zip_with,
)

from driftscope.functions.numbers import snap_to_zero
from driftscope.functions.vectors import total
from driftscope.runtime import store

BINS = 49
# Added to every bin's density to keep the divergence finite when a bin is empty on one side.
SMOOTHING = 1e-10

HISTOGRAM_SCHEMA = (
    "low double, width double, counts_a array<long>, counts_b array<long>"
)


def compute_histograms(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each side's ``value`` in equal-width bins over the joint range. ``keys`` must include both side sizes."""
    ranges = values.groupBy(*keys).agg(
        expr("min(value) AS low"), expr(f"(max(value) - min(value)) / {BINS} AS width")
    )
    values_with_range = store(ranges).attach_skewed(values, keys, expr("n_a + n_b"))
    binned = values_with_range.withColumn(
        "bin", expr(f"int(least((value - low) / if(width > 0, width, 1), {BINS - 1}))")
    )
    bin_counts = binned.groupBy(*keys, "low", "width", "side", "bin").count()

    def build_dense_counts(side: str) -> Column:
        counts_by_bin = expr(
            f"map_from_entries(collect_list(struct(bin, count)) FILTER (WHERE side = '{side}'))"
        )
        bin_indices = sequence(lit(0), lit(BINS - 1))
        return transform(
            bin_indices,
            lambda bin_index: nvl(try_element_at(counts_by_bin, bin_index), lit(0)),
        )

    return bin_counts.groupBy(*keys, "low", "width").agg(
        *(build_dense_counts(side).alias(f"counts_{side}") for side in "ab")
    )


def compute_local_histogram(
    a: np.ndarray, b: np.ndarray
) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Compute one row of :func:`compute_histograms` in memory, for two sides that fit in a single task."""
    low = min(a.min(), b.min())
    width = (max(a.max(), b.max()) - low) / BINS
    bins_a, bins_b = (
        np.minimum((side - low) / (width or 1), BINS - 1).astype(int) for side in (a, b)
    )
    return (
        low,
        width,
        np.bincount(bins_a, minlength=BINS),
        np.bincount(bins_b, minlength=BINS),
    )


def _smoothed_probability(count: Column, side: str) -> Column:
    """Normalize a bin's smoothed density. Numerator and denominator are scaled by the width, as it may be 0."""
    epsilon = SMOOTHING * col("width")
    return (count / col(f"n_{side}") + epsilon) / (1 + BINS * epsilon)


def kl_divergence() -> Column:
    """Return KL(a || b) in nats for a row of :func:`compute_histograms`, or 0 if the range has zero width."""

    def kl_term(count_a: Column, count_b: Column) -> Column:
        return _smoothed_probability(count_a, "a") * log(
            _smoothed_probability(count_a, "a") / _smoothed_probability(count_b, "b")
        )

    return when(
        col("width") > 0, snap_to_zero(total(zip_with("counts_a", "counts_b", kl_term)))
    ).otherwise(0.0)


def explode_histogram_bins(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode histograms into one row per bin, numbered from 1. Zero-width histograms are dropped."""
    bins = histograms.where("width > 0").selectExpr(
        "*", "posexplode(arrays_zip(counts_a, counts_b)) AS (place, counts)"
    )
    count_a = col("counts.counts_a")
    count_b = col("counts.counts_b")
    return bins.select(
        *keys,
        expr("place + 1 AS bin"),
        expr("low + place * width AS bin_low"),
        count_a.alias("count_a"),
        count_b.alias("count_b"),
        _smoothed_probability(count_a, "a").alias("p_a"),
        _smoothed_probability(count_b, "b").alias("p_b"),
    )
