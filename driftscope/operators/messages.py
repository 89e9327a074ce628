"""Encode articles as broker messages, decode them, and audit the broker's log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    substring,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from driftscope.functions.messages import (
    LIVE_TOPIC,
    MICROS_PER_UNIT,
    encode_payload,
    parse_payload,
    payload_columns,
)
from driftscope.functions.numbers import floor_div
from driftscope.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE, format_date
from driftscope.operators.ordering import with_row_index
from driftscope.operators.windows import WindowConfig
from driftscope.runtime import materialize, store

RECORD_ID = ("topic", "partition_id", "msg_offset")
ARRIVAL_ORDER = ("broker_time", "partition_id", "msg_offset")
MAX_MESSAGE_CHARS = 500
MAX_SNIPPET_CHARS = 200


def encode(articles: DataFrame, time_units: Mapping[str, str]) -> DataFrame:
    """Build one message per clean article and topic in ``time_units``, with a zero-based ``msg_id`` in time order.

    Text is truncated to 500 characters. Messages are keyed by date, except on the live topic, where the key is null.
    """
    truncated = articles.select(
        "article_id",
        "published_at",
        substring("text", 1, MAX_MESSAGE_CHARS).alias("text"),
    )
    indexed = with_row_index(truncated, [], ["published_at", "article_id"], "msg_id")
    day = format_date("published_at")

    def build_message(topic: str) -> Column:
        timestamp = floor_div(
            unix_micros("published_at"), MICROS_PER_UNIT[time_units[topic]]
        )
        return struct(
            lit(topic).alias("topic"),
            when(lit(topic != LIVE_TOPIC), day).cast("binary").alias("msg_key"),
            encode_payload(col("msg_id"), col("text"), day, timestamp).alias(
                "msg_value"
            ),
        )

    return indexed.select(
        "msg_id", day.alias("day"), inline(array(*map(build_message, time_units)))
    )


def decode(records: DataFrame) -> DataFrame:
    """Parse each record's payload into ``msg_id``, ``text``, ``msg_date`` and ``event_time``, where present."""
    # Wrap the parse in a generator so it runs once. Otherwise every downstream filter on a field would repeat it.
    parsed = records.withColumn(
        "parsed", explode(array(parse_payload(col("msg_value"))))
    )
    fields = payload_columns(col("parsed"), col("topic"))
    return parsed.select(
        *RECORD_ID,
        "broker_time",
        *(column.alias(name) for name, column in fields.items()),
    )


def preview_records(records: DataFrame, limit: int) -> DataFrame:
    """Decode only the first ``limit`` records to arrive, and return them with their read order and a text snippet."""
    decoded = decode(records.orderBy(*ARRIVAL_ORDER).limit(limit))
    return decoded.select(
        "partition_id",
        "msg_offset",
        row_number()
        .over(Window.partitionBy("topic").orderBy(*ARRIVAL_ORDER))
        .cast("long")
        .alias("read_order"),
        "msg_id",
        "msg_date",
        substring("text", 1, MAX_SNIPPET_CHARS).alias("snippet"),
    )


def profile_batches(messages: DataFrame, batch_size: int) -> DataFrame:
    """Return the offset and date range of each batch of ``batch_size`` consecutive records in a topic partition."""
    partition_keys = ["topic", "partition_id"]
    indexed = with_row_index(
        materialize(messages.select(*RECORD_ID, "msg_date")),
        partition_keys,
        ["msg_offset"],
    )
    return indexed.groupBy(
        *partition_keys, (floor_div(col("position"), batch_size) + 1).alias("batch_no")
    ).agg(
        count("*").alias("n_messages"),
        (count("*") == batch_size).alias("is_full"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min("msg_date").alias("min_date"),
        F.max("msg_date").alias("max_date"),
    )


def epoch_window(time_col: str, config: WindowConfig = WindowConfig()) -> Column:
    """Return a sliding ``window`` aligned to the Unix epoch, since a stream has no earliest timestamp to anchor to."""
    return window(time_col, f"{config.size_days} days", f"{config.step_days} days")


def audit_late_messages(
    messages: DataFrame, lateness_minutes: int, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Count total and late messages per topic and event-time window.

    A window closes on arrival of the first message that is ``lateness_minutes`` past its end; messages arriving from
    then on are late. Close times are derived from one row per topic and window step, which avoids sorting messages.
    """
    step_micros = config.step_days * MICROS_PER_DAY
    close_after_micros = (
        config.size_days * MICROS_PER_DAY + lateness_minutes * MICROS_PER_MINUTE
    )
    timestamped = materialize(
        messages.select("topic", "broker_time", "event_time")
    ).where("event_time IS NOT NULL")
    windowed = timestamped.select(
        "topic", "broker_time", epoch_window("event_time", config)
    ).selectExpr(
        "topic",
        "broker_time",
        "window.start AS window_start",
        "window.end AS window_end",
    )

    last_closed = timestamp_micros(
        floor_div(unix_micros("event_time") - close_after_micros, step_micros)
        * step_micros
    )
    close_events = timestamped.select(
        "topic",
        last_closed.alias("window_start"),
        col("broker_time").alias("closed_at"),
    )
    window_stats = (
        close_events.unionByName(
            windowed.select("topic", "window_start", "window_end"),
            allowMissingColumns=True,
        )
        .groupBy("topic", "window_start")
        .agg(
            F.min("closed_at").alias("closed_at"),
            count("window_end").alias("n_messages"),
        )
    )
    closed_at = F.min("closed_at").over(
        Window.partitionBy("topic").orderBy(desc("window_start"))
    )
    close_times = store(
        window_stats.withColumn("closed_at", closed_at).where("n_messages > 0")
    )

    joined = close_times.attach_skewed(
        windowed, ["topic", "window_start"], col("n_messages")
    )
    return joined.groupBy("topic", "window_start", "window_end", "n_messages").agg(
        count_if(col("broker_time") >= col("closed_at")).alias("n_late")
    )
