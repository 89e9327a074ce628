"""Batch jobs that publish articles as messages and inspect the broker's log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json

from driftscope.functions.messages import ARTICLE_TOPIC, LIVE_TOPIC, get_time_unit
from driftscope.operators import corpus, messages
from driftscope.reporting import log_metrics
from driftscope.runtime import observe_metrics, resolve_output_path, spread
from driftscope.sources.brokers import open_broker
from driftscope.sources.tables import Inputs, read_table

LATENESS_MINUTES = 60


def publish_articles(
    spark: SparkSession,
    inputs: Inputs,
    *,
    broker: str | None = None,
    topics: Sequence[str] = (ARTICLE_TOPIC, LIVE_TOPIC),
    time_unit: str | None = None,
) -> DataFrame:
    """Publish the corpus in time order to a directory or a ``kafka://`` address, and read the topics back.

    Messages are keyed by date except on the live topic. If ``time_unit`` is omitted, each topic uses its default.
    """
    target_broker = open_broker(
        spark, broker or resolve_output_path(spark, None, "topics")
    )
    time_units = {topic: time_unit or get_time_unit(topic) for topic in topics}
    encoded_df = messages.encode(
        corpus.clean(read_table(spark, inputs, "articles")), time_units
    )
    metrics = {
        "n_messages": F.count("*"),
        "first_date": F.min("day"),
        "last_date": F.max("day"),
    }
    encoded_df, observation = observe_metrics(encoded_df, metrics)
    target_broker.publish(encoded_df)
    log_metrics("publish_articles", topics=list(time_units), **observation.get)

    payload = from_json(
        col("msg_value").cast("string"),
        "id long, text string, date string, timestamp long",
    )
    return (
        target_broker.read(topics)
        .withColumn("payload", payload)
        .selectExpr(
            "topic",
            "payload.id AS msg_id",
            "string(msg_key) AS msg_key",
            "payload.text",
            "payload.date AS msg_date",
            "payload.timestamp AS msg_timestamp",
            "string(msg_value) AS msg_value",
        )
    )


def message_decode(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse the JSON messages of all topics into typed columns. Malformed payloads yield nulls instead of errors.

    Timestamps are in milliseconds on the live topic and in seconds on all others. An invalid field is set to null
    without affecting the other fields.
    """
    return messages.decode(
        spread(read_table(spark, inputs, "news_messages"), *messages.RECORD_ID)
    )


def message_bounded_scan(
    spark: SparkSession,
    inputs: Inputs,
    *,
    topic: str = ARTICLE_TOPIC,
    count: int = 1000,
) -> DataFrame:
    """Preview the first ``count`` records of a topic.

    Records are taken in arrival order, including malformed ones, and their text is truncated to a snippet.
    """
    return messages.preview_records(
        read_table(spark, inputs, "news_messages").where(col("topic") == topic), count
    )


def batch_profile(spark: SparkSession, inputs: Inputs, *, size: int = 200) -> DataFrame:
    """Compute the message count and article date range for each batch of consecutive messages.

    Messages are batched in offset order within each topic partition. Only the last batch can be partial.
    """
    return messages.profile_batches(message_decode(spark, inputs), size)


def late_message_audit(
    spark: SparkSession, inputs: Inputs, *, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Count the messages that each event-time window could drop under the given allowed lateness.

    A message is late for a window if, on arrival, its topic's maximum event time is at least ``lateness_minutes``
    past the window's end.
    """
    return messages.audit_late_messages(message_decode(spark, inputs), lateness_minutes)
