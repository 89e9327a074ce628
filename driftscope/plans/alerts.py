"""Jobs over the drift score log, which collects scores from the monitors of multiple feeds.

They use each pair's current score: its latest row in the log, provided that row has a finite ``wkcs``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from driftscope.operators import evaluation, reports
from driftscope.operators.alerts import (
    FEED_KEYS,
    FIXED_THRESHOLD,
    AdaptiveRule,
    LiveRule,
    get_current_scores,
    exceeds_threshold,
    feed_alerts,
)
from driftscope.plans.common import materialize_and_report
from driftscope.runtime import resolve_output_path
from driftscope.sources.tables import Inputs, read_score_log, read_table, write_csv


def adaptive_alerts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    baseline: int = 5,
    multiplier: float = 2.0
) -> DataFrame:
    """Flag scores that exceed their feed's rolling threshold, and write the alert table.

    The threshold is the mean of the previous ``baseline`` scores plus ``multiplier`` standard deviations. The score
    log may be Parquet or CSV. Logs the number of alerting pairs.
    """
    scores = _read_current_scores(spark, inputs).select(
        *FEED_KEYS, "pair", "window_start", "wkcs"
    )
    path = resolve_output_path(spark, output, "adaptive_alerts.csv")
    aggregates = {"n_pairs": F.count("*"), "n_alerts": count_if("alert")}
    alerts = materialize_and_report(
        "adaptive_alerts",
        feed_alerts(scores, AdaptiveRule(baseline, multiplier)),
        aggregates,
        path=path,
    )
    write_csv(alerts, path)
    return alerts


def live_threshold(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Apply the live monitor's rule to stored scores, including its warm-up and low-variance guard.

    The threshold is the mean of the previous four scores plus two standard deviations. A feed's first two scores
    never alert.
    """
    return feed_alerts(
        _read_current_scores(spark, inputs).select(*FEED_KEYS, "pair", "wkcs"),
        LiveRule(),
    )


def fixed_threshold(
    spark: SparkSession, inputs: Inputs, *, threshold: float = FIXED_THRESHOLD
) -> DataFrame:
    """Flag scores above a fixed threshold, which needs no history and so also covers a feed's first pairs."""
    scores = _read_current_scores(spark, inputs).select(
        *FEED_KEYS, "pair", "window_start", "wkcs"
    )
    return scores.withColumn("alert", exceeds_threshold("wkcs", threshold))


def alert_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the alerting pairs of all feeds with readable labels.

    Each row includes both windows' start dates, the month, the adaptive threshold and the z-score.
    """
    return reports.format_alerts(_compute_adaptive_alerts(spark, inputs))


def drift_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize each feed: mean score, highest- and lowest-scoring pairs, and pair and alert counts.

    Alerts use the adaptive rule. Ties are broken by the lowest pair number.
    """
    return reports.summarize_feeds(_compute_adaptive_alerts(spark, inputs))


def metric_series(
    spark: SparkSession,
    inputs: Inputs,
    *,
    metrics: Sequence[str] = ("wkcs", "wasserstein", "kl_divergence")
) -> DataFrame:
    """Unpivot the scores into one time series per feed and metric, for charts.

    Null and non-finite values are dropped.
    """
    return reports.unpivot_metrics(_read_current_scores(spark, inputs), metrics)


def metric_correlation(
    spark: SparkSession,
    inputs: Inputs,
    *,
    metrics: Sequence[str] = ("cosine", "wasserstein", "kl_divergence")
) -> DataFrame:
    """Compute the Pearson correlation between each metric and the composite score, per feed.

    The correlation is null if a feed has fewer than two finite values or either series is constant.
    """
    return reports.compute_metric_correlations(
        _read_current_scores(spark, inputs), metrics
    )


def recent_pairs(spark: SparkSession, inputs: Inputs, *, count: int = 10) -> DataFrame:
    """Return the latest scored pairs of each feed with their live alert status."""
    return reports.get_recent_pairs(_read_current_scores(spark, inputs), count)


def monitor_status(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each feed's progress, alert count, latest score and last update time.

    A feed is complete once every pair up to its highest has a current score. Alerts use the live rule.
    """
    return reports.get_monitor_status(read_score_log(spark, inputs))


def first_window_asof(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """As-of join each known event date to the feed's first scored window that starts on or after it.

    Events after the feed's last window are kept, with nulls in the joined columns.
    """
    return reports.join_first_window_asof(
        _read_current_scores(spark, inputs), read_table(spark, inputs, "known_events")
    )


def alert_hits(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the true positives: alerts that match a known event.

    Alerts use the adaptive rule and must match the event's feed and pair exactly.
    """
    return evaluation.get_true_positives(
        _compute_adaptive_alerts(spark, inputs),
        read_table(spark, inputs, "known_events"),
    )


def detector_precision_recall(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Evaluate the adaptive, live, fixed and MMD rules against the known events of each feed.

    The fixed rule alerts above 2 and the MMD rule above 0.05. Events in pairs that were never scored count as false
    negatives.
    """
    event_pairs = evaluation.get_known_event_pairs(
        read_table(spark, inputs, "known_events")
    )
    flags = evaluation.compute_detector_flags(_read_current_scores(spark, inputs)).join(
        event_pairs, evaluation.FEED_PAIR_KEYS, "full"
    )
    return evaluation.evaluate_detectors(
        flags, FEED_KEYS, ["adaptive", "live", "fixed", "mmd"]
    )


def threshold_backtest(
    spark: SparkSession,
    inputs: Inputs,
    *,
    baselines: Sequence[int] = (3, 5, 8),
    multipliers: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Backtest the adaptive rule against the known events over a grid of baseline lengths and multipliers.

    Returns one row per combination, with precision and recall across all feeds.
    """
    events = read_table(spark, inputs, "known_events")
    return evaluation.backtest(
        _read_current_scores(spark, inputs), events, baselines, multipliers
    )


def _read_current_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return get_current_scores(read_score_log(spark, inputs))


def _compute_adaptive_alerts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return feed_alerts(_read_current_scores(spark, inputs), AdaptiveRule())
