"""Evaluation of alert rules against ground-truth events identified by editors."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    transform,
)

from driftscope.functions.numbers import ratio_or_zero
from driftscope.functions.vectors import last_values, mean_and_stddev
from driftscope.operators.alerts import (
    FEED_KEYS,
    FIXED_THRESHOLD,
    MMD_THRESHOLD,
    MIN_STDDEV,
    AdaptiveRule,
    LiveRule,
    exceeds_threshold,
)
from driftscope.operators.ordering import with_partitioned_history

FEED_PAIR_KEYS = [*FEED_KEYS, "pair"]


def get_known_event_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct pairs with at least one event, flagged as ``known``."""
    return (
        events.select(*FEED_PAIR_KEYS)
        .dropna()
        .distinct()
        .withColumn("known", lit(True))
    )


def get_true_positives(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Return the pairs that triggered an alert and have a known event."""
    return (
        alerts.where("alert")
        .join(get_known_event_pairs(events), FEED_PAIR_KEYS, "left_semi")
        .select(*FEED_PAIR_KEYS)
    )


def precision_and_recall() -> dict[str, Column]:
    """Compute precision and recall from ``n_hits``, ``n_alerts`` and ``n_known``. A zero denominator gives 0."""
    return {
        "alert_precision": ratio_or_zero(col("n_hits"), col("n_alerts")),
        "alert_recall": ratio_or_zero(col("n_hits"), col("n_known")),
    }


def compute_detector_flags(scores: DataFrame) -> DataFrame:
    """Compute each score's alert flags for the ``adaptive``, ``live``, ``fixed`` and ``mmd`` rules in one pass."""
    adaptive, live = AdaptiveRule(), LiveRule()
    series = with_partitioned_history(scores, FEED_KEYS, adaptive.baseline).withColumn(
        "earlier", col("history")
    )
    flagged = adaptive.decide(series).withColumns(
        {
            "adaptive": col("alert"),
            "fixed": exceeds_threshold("wkcs", FIXED_THRESHOLD),
            "mmd": exceeds_threshold("mmd_score", MMD_THRESHOLD),
            "history": transform(
                last_values(col("earlier"), live.baseline),
                lambda score: bround(score, 4),
            ),
        }
    )
    return live.decide(live.prepare(flagged)).selectExpr(
        *FEED_PAIR_KEYS, "adaptive", "alert AS live", "fixed", "mmd"
    )


def evaluate_detectors(
    flags: DataFrame,
    keys: Sequence[str],
    detectors: Sequence[str],
    n_known: int | None = None,
) -> DataFrame:
    """Compute precision and recall for each series and detector.

    ``flags`` has one row per pair, with ``known`` and a flag for each detector. A known pair that was never scored
    must either have a row with null flags or be counted in ``n_known``. Series with no scored pairs are excluded.
    """
    outcome_counts = [
        _count_outcomes(col(name), lit(name).alias("detector")) for name in detectors
    ]
    series = flags.groupBy(*keys).agg(
        array(*outcome_counts).alias("tallies"), count(detectors[0]).alias("n_scored")
    )
    metrics = series.where("n_scored > 0").select(*keys, inline("tallies"))
    if n_known is not None:
        metrics = metrics.withColumn("n_known", lit(n_known))
    return metrics.withColumns(
        {name: bround(ratio, 3) for name, ratio in precision_and_recall().items()}
    )


def backtest(
    scores: DataFrame,
    events: DataFrame,
    baselines: Sequence[int],
    multipliers: Sequence[int],
) -> DataFrame:
    """Evaluate the adaptive rule across all feeds for every baseline length and multiplier in one pass."""
    baselines, multipliers = sorted(set(baselines)), sorted(set(multipliers))
    series = with_partitioned_history(
        scores.select(*FEED_PAIR_KEYS, "wkcs"), FEED_KEYS, max(baselines)
    )
    for size in baselines:
        mean, stddev = mean_and_stddev(last_values(col("history"), size))
        series = series.withColumns(
            {f"mean_{size}": mean, f"spread_{size}": stddev + MIN_STDDEV}
        )
    outcome_counts = [
        _count_outcomes(
            expr(f"wkcs > mean_{size} + {multiplier} * spread_{size}"),
            lit(size).alias("baseline_size"),
            lit(multiplier).alias("multiplier"),
        )
        for size, multiplier in product(baselines, multipliers)
    ]
    aggregated = series.join(get_known_event_pairs(events), FEED_PAIR_KEYS, "full").agg(
        array(*outcome_counts).alias("tallies")
    )
    return aggregated.select(inline("tallies")).withColumns(precision_and_recall())


def _count_outcomes(is_alert: Column, *labels: Column) -> Column:
    is_known = col("known")
    conditions = {
        "n_alerts": is_alert,
        "n_known": is_known,
        "n_hits": is_alert & is_known,
    }
    return struct(
        *labels,
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
