"""DuckDB SQL equivalents of the batch message jobs."""

from driftscope.plans.common_sql import assign_epoch_windows, utc_date
from driftscope.plans.corpus_sql import PARSED_ARTICLES_CTE

DECODED_MESSAGES_CTE = r"""
payloads AS (
    SELECT *, TRY_CAST(TRY(decode(msg_value)) AS JSON) AS payload, if(topic = 'news-stream-live', 1000, 1000000) AS tick
    FROM news_messages
),
fields AS (
    SELECT *,
        if(json_type(payload, '$.id') LIKE '%BIGINT', TRY_CAST(payload ->> '$.id' AS BIGINT), NULL) AS msg_id,
        if(json_type(payload, '$.text') = 'VARCHAR', payload ->> '$.text', NULL) AS text,
        payload ->> '$.date' AS day,
        if(json_type(payload, '$.timestamp') LIKE '%BIGINT', TRY_CAST(payload ->> '$.timestamp' AS HUGEINT), NULL)
            * tick AS micros
    FROM payloads
),
decoded AS (
    SELECT topic, partition_id, msg_offset, broker_time, msg_id, text,
        if(regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day NOT LIKE '0000%', TRY_CAST(day AS DATE), NULL) AS msg_date,
        make_timestamptz(CAST(if(micros BETWEEN 0 AND 253402300799999999, micros, NULL) AS BIGINT)) AS event_time
    FROM fields
)"""

MESSAGE_DECODE = f"WITH {DECODED_MESSAGES_CTE} SELECT * FROM decoded"

MESSAGE_BOUNDED_SCAN = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT partition_id, msg_offset, row_number() OVER (ORDER BY broker_time, partition_id, msg_offset) AS read_order,
    msg_id, msg_date, left(text, 200) AS snippet
FROM decoded WHERE topic = 'news-stream' QUALIFY read_order <= 1000"""

BATCH_PROFILE = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, partition_id, batch_no, count(*) AS n_messages, count(*) = 200 AS is_full,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    min(msg_date) AS min_date, max(msg_date) AS max_date
FROM (
    SELECT *, (row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 199) // 200 AS batch_no
    FROM decoded
)
GROUP BY topic, partition_id, batch_no"""

LATENESS_CTE = f"""
{DECODED_MESSAGES_CTE},
watched AS (SELECT *, max(event_time) OVER (PARTITION BY topic ORDER BY broker_time) AS newest FROM decoded),
judged AS (SELECT *, newest >= window_end + to_minutes(60) AS is_late FROM {assign_epoch_windows("watched", "event_time")})"""

LATE_MESSAGE_AUDIT = f"""
WITH {LATENESS_CTE}
SELECT topic, window_start, window_end, count(*) AS n_messages, count(*) FILTER (is_late) AS n_late
FROM judged GROUP BY ALL"""

PUBLISH_ARTICLES = f"""
WITH {PARSED_ARTICLES_CTE},
numbered AS (
    SELECT row_number() OVER (ORDER BY published_at, article_id) - 1 AS msg_id, left(text, 500) AS text,
        CAST({utc_date("published_at")} AS VARCHAR) AS msg_date, epoch_ms(published_at) AS millis
    FROM clean
),
sent AS (
    SELECT 'news-stream' AS topic, msg_id, msg_date AS msg_key, text, msg_date, millis // 1000 AS msg_timestamp
    FROM numbered
    UNION ALL
    SELECT 'news-stream-live', msg_id, NULL, text, msg_date, millis FROM numbered
)
SELECT *, CAST(to_json({{id: msg_id, text: text, date: msg_date, timestamp: msg_timestamp}}) AS VARCHAR) AS msg_value
FROM sent"""
