"""Alert rules for series of drift scores.

Both rolling rules read the preceding scores from a ``history`` column, so the same expressions work for
batch (see :mod:`driftscope.operators.ordering`) and streaming data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, coalesce, col, expr, lit, max_by, size, when

from driftscope.functions.numbers import is_finite
from driftscope.functions.vectors import mean_and_stddev
from driftscope.operators.ordering import with_history, with_partitioned_history

FEED_KEYS = ("feed_id",)
FIXED_THRESHOLD = 2.0
MMD_THRESHOLD = 0.05
# Keeps the standard deviation positive when the baseline is constant.
MIN_STDDEV = 1e-6


def get_latest_records(log_df: DataFrame, keys: Sequence[str] = FEED_KEYS) -> DataFrame:
    """Return the latest record by ``computed_at`` for each series and pair, preserving any null values."""
    latest_cols = (
        max_by(name, "computed_at").alias(name)
        for name in log_df.columns
        if name not in (*keys, "pair")
    )
    return log_df.groupBy(*keys, "pair").agg(*latest_cols)


def get_current_scores(log_df: DataFrame, keys: Sequence[str] = FEED_KEYS) -> DataFrame:
    """Return the latest records, filtered to finite ``wkcs``. A failed rerun supersedes the earlier score."""
    return get_latest_records(log_df, keys).where(is_finite(col("wkcs")))


@dataclass(frozen=True)
class AdaptiveRule:
    """Alert when a score is more than ``multiplier`` standard deviations above the rolling mean.

    The window covers the previous ``baseline`` scores. The first score of a series is its own baseline and never alerts.
    """

    baseline: int = 5
    multiplier: float = 2.0

    def __post_init__(self) -> None:
        if self.baseline < 1 or self.multiplier < 0:
            raise ValueError(
                f"the baseline must be positive and the multiplier not negative: {self}"
            )

    def prepare(self, scores_df: DataFrame) -> DataFrame:
        return scores_df

    def decide(self, scores_df: DataFrame) -> DataFrame:
        """Replace ``history`` with the baseline statistics, ``adaptive_threshold``, ``alert`` and ``z_score``."""
        mean, stddev = mean_and_stddev(
            expr("if(size(history) > 0, history, array(wkcs))")
        )
        baseline_df = scores_df.withColumns(
            {"mean": mean, "spread": stddev + MIN_STDDEV}
        )
        threshold = col("mean") + self.multiplier * col("spread")
        alerts_df = baseline_df.withColumns(
            {
                "baseline_mean": bround("mean", 4),
                "baseline_std": bround("spread", 4),
                "adaptive_threshold": bround(threshold, 4),
                "alert": col("wkcs") > threshold,
            }
        )
        z_score = (col("wkcs") - col("baseline_mean")) / (
            col("baseline_std") + MIN_STDDEV
        )
        return alerts_df.withColumn("z_score", bround(z_score, 3)).drop(
            "history", "mean", "spread"
        )


@dataclass(frozen=True)
class LiveRule:
    """A more conservative rule for the live monitor, applied to scores rounded to 4 decimals.

    The first ``warm_up`` scores only get a nominal threshold, and a near-constant baseline suppresses alerts.
    """

    baseline: int = 4
    multiplier: float = 2.0
    warm_up: int = 2
    warm_up_factor: float = 1.5
    flat_deviation: float = 0.001

    def prepare(self, scores_df: DataFrame) -> DataFrame:
        return scores_df.withColumn("wkcs", bround("wkcs", 4))

    def decide(self, scores_df: DataFrame) -> DataFrame:
        """Replace ``history`` with ``threshold`` and ``alert``."""
        mean, stddev = mean_and_stddev(col("history"))
        baseline_df = scores_df.withColumns(
            {"deviation": stddev, "warm": size("history") >= self.warm_up}
        )
        rolling_threshold = mean + self.multiplier * col("deviation")
        threshold = when(col("warm"), rolling_threshold).otherwise(
            self.warm_up_factor * col("wkcs")
        )
        is_alert = (
            col("warm")
            & (col("wkcs") > col("threshold"))
            & (col("deviation") > self.flat_deviation)
        )
        alerts_df = baseline_df.withColumn(
            "threshold", bround(threshold, 4)
        ).withColumn("alert", is_alert)
        return alerts_df.drop("history", "deviation", "warm")


def feed_alerts(
    scores_df: DataFrame, rule: AdaptiveRule | LiveRule, keys: Sequence[str] = FEED_KEYS
) -> DataFrame:
    """Apply a rule to many series of any length, each with one row per ``pair``."""
    return rule.decide(
        with_partitioned_history(rule.prepare(scores_df), keys, rule.baseline)
    )


def series_alerts(
    scores_df: DataFrame, rule: AdaptiveRule | LiveRule, keys: Sequence[str] = ()
) -> DataFrame:
    """Apply a rule to series known to be short, such as those with one row per time window."""
    return rule.decide(with_history(rule.prepare(scores_df), keys, rule.baseline))


def exceeds_threshold(score: Column | str, threshold: float) -> Column:
    """Return whether a score is finite and strictly above a fixed threshold. The result is never null."""
    score = col(score) if isinstance(score, str) else score
    return coalesce(is_finite(score) & (score > threshold), lit(False))
