"""DuckDB SQL batch queries for the final results of the streaming jobs."""

from driftscope.plans.alerts_sql import live_rule_sql
from driftscope.plans.common_sql import (
    VALID_VECTORS_CTE,
    cosine_distance,
    assign_epoch_windows,
)
from driftscope.plans.messages_sql import DECODED_MESSAGES_CTE

STREAM_INGEST = f"WITH {DECODED_MESSAGES_CTE} SELECT * EXCLUDE (topic) FROM decoded WHERE topic = 'news-stream'"

STREAM_ARRIVAL_COUNTS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT window_start, window_end, msg_date, count(*) AS article_count
FROM {assign_epoch_windows("decoded", "broker_time")} WHERE topic = 'news-stream' GROUP BY ALL"""

STREAM_ALERTS = f"""
WITH accepted AS (
    SELECT * FROM score_log WHERE isfinite(wkcs)
    WINDOW earlier AS (PARTITION BY feed_id ORDER BY computed_at, pair ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(pair > max(pair) OVER earlier, true)
)
SELECT feed_id, pair, wkcs, threshold, alert FROM {live_rule_sql("accepted")}"""

STREAM_CENTROID_DRIFT = f"""
WITH {VALID_VECTORS_CTE},
means AS (
    SELECT window_start, dense_rank() OVER (ORDER BY window_start) AS place, dimension,
        count(*) AS n_docs, avg(value) AS mean
    FROM (
        SELECT window_start, unnest(embedding) AS value, generate_subscripts(embedding, 1) AS dimension
        FROM {assign_epoch_windows("usable", "published_at")}
    )
    GROUP BY window_start, dimension HAVING count(*) >= 10
)
SELECT a.window_start, b.window_start AS next_window_start, a.n_docs AS n_a, b.n_docs AS n_b,
    {cosine_distance("a.mean", "b.mean")} AS cosine
FROM means a JOIN means b ON b.place = a.place + 1 AND b.dimension = a.dimension
GROUP BY ALL"""
