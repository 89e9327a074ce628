"""DuckDB SQL equivalents of the score log jobs."""

from driftscope.plans.common_sql import round_half_even, utc_date


def _with_baseline(scores: str, baseline_size: int) -> str:
    """Add the rolling ``mean`` and ``deviation`` of preceding scores, summed in order so ties round consistently."""
    return f"""(
    SELECT *, list_reduce(history, lambda total, x: total + x) / len(history) AS mean,
        sqrt(list_reduce(history, lambda total, x: total + (x - mean) * (x - mean), 0::DOUBLE) / len(history))
            AS deviation
    FROM (
        SELECT *, count(*) OVER earlier AS n_earlier, coalesce(list(wkcs) OVER earlier, [wkcs]) AS history
        FROM {scores}
        WINDOW earlier AS (PARTITION BY feed_id ORDER BY pair ROWS BETWEEN {baseline_size} PRECEDING AND 1 PRECEDING)
    )
)"""


def live_rule_sql(scores: str) -> str:
    rounded = f"(SELECT * REPLACE ({round_half_even('wkcs', 4)} AS wkcs) FROM {scores})"
    return f"""(
    SELECT *, {round_half_even("if(n_earlier < 2, 1.5 * wkcs, mean + 2 * deviation)", 4)} AS threshold,
        n_earlier >= 2 AND wkcs > threshold AND deviation > 0.001 AS alert
    FROM {_with_baseline(rounded, 4)}
)"""


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce({numerator} / nullif({denominator}, 0), 0)"


SCORES_CTE = f"""
latest AS (
    SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY feed_id, pair ORDER BY computed_at DESC) = 1
),
scores AS (SELECT * FROM latest WHERE isfinite(wkcs)),
adaptive AS (
    SELECT *, {round_half_even("mean", 4)} AS baseline_mean, {round_half_even("deviation + 1e-6", 4)} AS baseline_std,
        {round_half_even("mean + 2 * (deviation + 1e-6)", 4)} AS adaptive_threshold,
        wkcs > mean + 2 * (deviation + 1e-6) AS alert,
        {round_half_even("(wkcs - baseline_mean) / (baseline_std + 1e-6)", 3)} AS z_score
    FROM {_with_baseline("scores", 5)}
),
live AS {live_rule_sql("scores")}"""

_KNOWN_EVENTS_CTE = "known AS (SELECT DISTINCT feed_id, pair, true AS is_known FROM known_events WHERE pair IS NOT NULL)"

ADAPTIVE_ALERTS = f"""
WITH {SCORES_CTE}
SELECT feed_id, pair, window_start, wkcs, baseline_mean, baseline_std, adaptive_threshold, alert, z_score
FROM adaptive"""

LIVE_THRESHOLD = (
    f"WITH {SCORES_CTE} SELECT feed_id, pair, wkcs, threshold, alert FROM live"
)

FIXED_THRESHOLD = f"WITH {SCORES_CTE} SELECT feed_id, pair, window_start, wkcs, wkcs > 2 AS alert FROM scores"

ALERT_REPORT = f"""
WITH {SCORES_CTE}
SELECT feed_id, pair, {utc_date("window_start")} || ' → ' || {utc_date("next_window_start")} AS window_label,
    strftime({utc_date("window_start")}, '%Y-%m') AS alert_month, wkcs, adaptive_threshold, z_score
FROM adaptive WHERE alert"""

DRIFT_SUMMARY = f"""
WITH {SCORES_CTE}
SELECT feed_id, count(*) AS n_pairs, count(*) FILTER (alert) AS n_alerts, avg(wkcs) AS mean_wkcs, max(wkcs) AS max_wkcs,
    first(pair ORDER BY wkcs DESC, pair) AS peak_pair,
    first(window_start ORDER BY wkcs DESC, pair) AS peak_window_start,
    first(next_window_start ORDER BY wkcs DESC, pair) AS peak_next_window_start,
    min(wkcs) AS min_wkcs, first(pair ORDER BY wkcs, pair) AS min_pair
FROM adaptive GROUP BY feed_id"""

METRIC_SERIES = f"""
WITH {SCORES_CTE}
SELECT * FROM (
    SELECT feed_id, pair, unnest(['wkcs', 'wasserstein', 'kl_divergence']) AS metric,
        {utc_date("window_start")} AS series_date, unnest([wkcs, wasserstein, kl_divergence]) AS metric_value
    FROM scores
)
WHERE isfinite(metric_value)"""

METRIC_CORRELATION = f"""
WITH {SCORES_CTE},
measures AS (
    SELECT feed_id, metric, if(isfinite(value), value, NULL) AS x, if(isfinite(value), wkcs, NULL) AS y
    FROM (
        SELECT *, unnest(['cosine', 'wasserstein', 'kl_divergence']) AS metric,
            unnest([cosine, wasserstein, kl_divergence]) AS value
        FROM scores
    )
)
SELECT feed_id, metric, count(x) AS n_pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM measures GROUP BY feed_id, metric"""

RECENT_PAIRS = f"""
WITH {SCORES_CTE}
SELECT feed_id, pair, window_start, next_window_start, wkcs, threshold, if(alert, 'ALERT', 'Normal') AS status
FROM live QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY pair DESC) <= 10"""

MONITOR_STATUS = f"""
WITH {SCORES_CTE}
SELECT feed_id, if(count(pair) = total_pairs, 'complete', 'running') AS status, count(pair) AS pairs_done, total_pairs,
    count(*) FILTER (alert) AS n_alerts, arg_max(wkcs, pair) AS latest_wkcs, last_updated
FROM (SELECT feed_id, max(pair) AS total_pairs, max(computed_at) AS last_updated FROM score_log GROUP BY feed_id)
LEFT JOIN live USING (feed_id)
GROUP BY feed_id, total_pairs, last_updated"""

FIRST_WINDOW_ASOF = f"""
WITH {SCORES_CTE}
SELECT e.feed_id, event_date, pair, window_start, wkcs
FROM (SELECT DISTINCT feed_id, event_date FROM known_events WHERE event_date IS NOT NULL) e
LEFT JOIN scores s ON s.feed_id = e.feed_id AND {utc_date("window_start")} >= event_date
QUALIFY row_number() OVER (PARTITION BY e.feed_id, event_date ORDER BY window_start, pair) = 1"""

ALERT_HITS = f"""
WITH {SCORES_CTE}
SELECT feed_id, pair FROM adaptive WHERE alert INTERSECT SELECT feed_id, pair FROM known_events"""

DETECTOR_PRECISION_RECALL = f"""
WITH {SCORES_CTE}, {_KNOWN_EVENTS_CTE},
flags AS (
    SELECT feed_id, pair, 'adaptive' AS detector, alert FROM adaptive
    UNION ALL SELECT feed_id, pair, 'live', alert FROM live
    UNION ALL SELECT feed_id, pair, 'fixed', wkcs > 2 FROM scores
    UNION ALL SELECT feed_id, pair, 'mmd', isfinite(mmd_score) AND mmd_score > 0.05 FROM scores
),
counts AS (
    SELECT feed_id, detector, count(*) FILTER (alert) AS n_alerts,
        (SELECT count(*) FROM known k WHERE k.feed_id = flags.feed_id) AS n_known,
        count(*) FILTER (alert AND is_known) AS n_hits
    FROM flags LEFT JOIN known USING (feed_id, pair) GROUP BY feed_id, detector
)
SELECT *, {round_half_even(_safe_divide("n_hits", "n_alerts"), 3)} AS alert_precision,
    {round_half_even(_safe_divide("n_hits", "n_known"), 3)} AS alert_recall
FROM counts"""

_BASELINES_SQL = " UNION ALL ".join(
    f"SELECT {size} AS baseline_size, * FROM {_with_baseline('scores', size)}"
    for size in (3, 5, 8)
)

THRESHOLD_BACKTEST = f"""
WITH {SCORES_CTE}, {_KNOWN_EVENTS_CTE},
baselines AS ({_BASELINES_SQL}),
settings AS (SELECT baseline_size, unnest([1, 2, 3]) AS multiplier FROM (SELECT unnest([3, 5, 8]) AS baseline_size)),
counts AS (
    SELECT s.baseline_size, multiplier, count(pair) AS n_alerts, (SELECT count(*) FROM known) AS n_known,
        count(is_known) AS n_hits
    FROM settings s
    LEFT JOIN (SELECT * FROM baselines LEFT JOIN known USING (feed_id, pair)) b
        ON b.baseline_size = s.baseline_size AND wkcs > mean + multiplier * (deviation + 1e-6)
    GROUP BY s.baseline_size, multiplier
)
SELECT *, {_safe_divide("n_hits", "n_alerts")} AS alert_precision, {_safe_divide("n_hits", "n_known")} AS alert_recall
FROM counts"""
