"""Reporting tables for drift dashboards: summaries, chart series, correlations and monitor status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    last,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from driftscope.functions.numbers import finite_or_null, is_finite, pearson
from driftscope.functions.times import format_month, pair_label, utc_date
from driftscope.operators.alerts import (
    FEED_KEYS,
    LiveRule,
    get_current_scores,
    feed_alerts,
    series_alerts,
)
from driftscope.operators.ordering import top_n_per_group


def summarize_feeds(alerts: DataFrame) -> DataFrame:
    """Return each feed's counts and its mean, maximum and minimum score. Ties go to the lowest pair number."""
    feeds = alerts.groupBy(*FEED_KEYS).agg(
        count("*").alias("n_pairs"),
        count_if("alert").alias("n_alerts"),
        avg("wkcs").alias("mean_wkcs"),
        F.max("wkcs").alias("max_wkcs"),
        expr("min(struct(-wkcs, pair, window_start, next_window_start)) AS peak"),
        expr("min(struct(wkcs, pair)) AS calmest"),
    )
    peak_cols = [
        f"peak.{name} AS peak_{name}"
        for name in ("pair", "window_start", "next_window_start")
    ]
    return feeds.selectExpr(
        "* EXCEPT (peak, calmest)",
        *peak_cols,
        "calmest.wkcs AS min_wkcs",
        "calmest.pair AS min_pair",
    )


def mark_peak(scores: DataFrame) -> DataFrame:
    """Flag the highest score of a series with one row per time window. Ties go to the lowest pair number."""
    return scores.withColumn(
        "is_peak", row_number().over(Window.orderBy(desc("wkcs"), "pair")) == 1
    )


def format_alerts(alerts: DataFrame) -> DataFrame:
    """Return the pairs that trigger an alert under the adaptive rule, with readable labels."""
    return alerts.where("alert").select(
        *FEED_KEYS,
        "pair",
        pair_label("window_start", "next_window_start").alias("window_label"),
        format_month("window_start").alias("alert_month"),
        "wkcs",
        "adaptive_threshold",
        "z_score",
    )


def diff_alerts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return pairs that were added or removed, or whose ``wkcs`` or ``alert`` changed, with old and new values."""
    keys = [*FEED_KEYS, "pair"]
    values = struct("wkcs", "alert")
    joined = old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), keys, "full"
    )
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'revised' END AS change_type"
    value_cols = (
        f"{version}.{name} AS {version}_{name}"
        for name in ("wkcs", "alert")
        for version in ("old", "new")
    )
    return joined.where("old IS DISTINCT FROM new").selectExpr(
        *keys, change_type, *value_cols
    )


def unpivot_metrics(scores: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot ``metrics`` into one dated row per score and metric, keeping only finite values."""
    dated = scores.withColumn("series_date", utc_date("window_start"))
    unpivoted = dated.unpivot(
        [*FEED_KEYS, "pair", "series_date"],
        list(dict.fromkeys(metrics)),
        "metric",
        "metric_value",
    )
    return unpivoted.where(is_finite(col("metric_value"))).select(
        *FEED_KEYS, "pair", "metric", "series_date", "metric_value"
    )


def compute_metric_correlations(
    scores: DataFrame, metrics: Sequence[str], keys: Sequence[str] = FEED_KEYS
) -> DataFrame:
    """Compute each metric's Pearson correlation with ``wkcs`` per series, ignoring non-finite metric values."""

    def correlate_metric(metric: str) -> Column:
        value = finite_or_null(col(metric))
        correlation = pearson(value, col("wkcs")).alias("correlation")
        return struct(
            lit(metric).alias("metric"), count(value).alias("n_pairs"), correlation
        )

    series = scores.groupBy(*keys).agg(
        array(*map(correlate_metric, dict.fromkeys(metrics))).alias("ratings")
    )
    return series.select(*keys, inline("ratings"))


def get_recent_pairs(
    scores: DataFrame, limit: int, rule: LiveRule = LiveRule()
) -> DataFrame:
    """Return each feed's last ``limit`` scores with their live status. Only these and their baselines are sorted."""
    recent_with_baseline = top_n_per_group(
        scores, FEED_KEYS, [desc("pair")], limit + rule.baseline, "from_end"
    )
    recent = series_alerts(recent_with_baseline, rule, FEED_KEYS).where(
        col("from_end") <= limit
    )
    status = when(col("alert"), "ALERT").otherwise("Normal").alias("status")
    return recent.select(
        *FEED_KEYS,
        "pair",
        "window_start",
        "next_window_start",
        "wkcs",
        "threshold",
        status,
    )


def get_monitor_status(score_log: DataFrame) -> DataFrame:
    """Return progress, live alert count, latest score and last update for every logged feed, even if unscored."""
    log_stats = score_log.groupBy(*FEED_KEYS).agg(
        F.max("pair").alias("total_pairs"), F.max("computed_at").alias("last_updated")
    )
    alerts = feed_alerts(get_current_scores(score_log), LiveRule())
    score_stats = alerts.groupBy(*FEED_KEYS).agg(
        count("*").alias("pairs_done"),
        count_if("alert").alias("n_alerts"),
        max_by("wkcs", "pair").alias("latest_wkcs"),
    )
    feeds = log_stats.join(score_stats, list(FEED_KEYS), "left").fillna(
        0, ["pairs_done", "n_alerts"]
    )
    status = expr("if(pairs_done = total_pairs, 'complete', 'running') AS status")
    return feeds.select(
        *FEED_KEYS,
        status,
        "pairs_done",
        "total_pairs",
        "n_alerts",
        "latest_wkcs",
        "last_updated",
    )


def join_first_window_asof(scores: DataFrame, events: DataFrame) -> DataFrame:
    """For each feed and ``event_date``, return the earliest score whose window starts on or after that UTC day.

    Scores and events are first aggregated to one row per feed and day, so the date range bounds each feed's partition.
    """
    dated_scores = scores.select(
        *FEED_KEYS,
        utc_date("window_start").alias("event_date"),
        struct("window_start", "pair", "wkcs").alias("score"),
    )
    event_dates = events.where("event_date IS NOT NULL").select(
        *FEED_KEYS, "event_date"
    )
    daily = (
        dated_scores.unionByName(event_dates, allowMissingColumns=True)
        .groupBy(*FEED_KEYS, "event_date")
        .agg(F.min("score").alias("score"), bool_or(isnull("score")).alias("has_event"))
    )
    next_score = last("score", ignorenulls=True).over(
        Window.partitionBy(*FEED_KEYS).orderBy(desc("event_date"))
    )
    matched = daily.withColumn("score", next_score).where("has_event")
    return matched.select(
        *FEED_KEYS, "event_date", "score.pair", "score.window_start", "score.wkcs"
    )
