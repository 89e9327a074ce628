"""Message brokers backed by a Kafka cluster or by a Parquet directory that emulates one.

Both return records with the schema of the ``news_messages`` table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, unix_micros

from driftscope.sources.journal import Journal, read_folder_or_empty
from driftscope.sources.tables import SCHEMAS

RECORD_SCHEMA = SCHEMAS["news_messages"]
KAFKA_SCHEME = "kafka://"
FILES_PER_BATCH = 32


@dataclass(frozen=True)
class FolderBroker:
    """Broker backed by a Parquet directory. Each micro-batch reads at most ``batch_limit`` files."""

    spark: SparkSession
    path: str
    batch_limit: int = FILES_PER_BATCH
    partitions: int = 3

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages. Messages with the same key go to the same partition, with offsets in ``msg_id`` order."""
        existing_df = read_folder_or_empty(self.spark, self.path, RECORD_SCHEMA)
        base_offset = existing_df.selectExpr("nvl(max(msg_offset) + 1, 0)").first()[0]
        records_df = messages_df.selectExpr(
            "topic",
            f"pmod(nvl2(msg_key, xxhash64(msg_key), msg_id), {self.partitions}) AS partition_id",
            f"msg_id + {base_offset} AS msg_offset",
            "current_timestamp() AS broker_time",
            "msg_key",
            "msg_value",
        )
        records_df.write.mode("append").parquet(self.path)

    def read(self, topics: Sequence[str]) -> DataFrame:
        return read_folder_or_empty(self.spark, self.path, RECORD_SCHEMA).where(
            col("topic").isin(*topics)
        )

    def subscribe(
        self, topic: str, starting_offsets: str, checkpoint_dir: str
    ) -> DataFrame:
        """Stream the topic from its ``earliest`` record, or after its ``latest`` record as of the first run."""
        reader = self.spark.readStream.schema(RECORD_SCHEMA).option(
            "maxFilesPerTrigger", self.batch_limit
        )
        records_df = reader.parquet(self.path).where(col("topic") == topic)
        if starting_offsets == "earliest":
            return records_df
        if starting_offsets != "latest":
            raise ValueError(
                f"a stream starts from 'earliest' or 'latest', not {starting_offsets!r}"
            )
        journal = Journal(self.spark, f"{checkpoint_dir}/start")
        start_entry = journal.last()
        if start_entry is None:
            (max_broker_micros,) = (
                self.read([topic]).selectExpr("max(unix_micros(broker_time))").first()
            )
            start_entry = journal.append(None, newest=max_broker_micros)
        return (
            records_df
            if start_entry["newest"] is None
            else records_df.where(unix_micros("broker_time") > start_entry["newest"])
        )


@dataclass(frozen=True)
class KafkaBroker:
    """Broker backed by a Kafka cluster. Each micro-batch reads at most ``batch_limit`` records.

    Requires Spark's Kafka connector.
    """

    spark: SparkSession
    servers: str
    batch_limit: int = 1_000_000

    def publish(self, messages_df: DataFrame) -> None:
        """Send messages. Kafka only guarantees ordering per producer, so one task sends all messages for a key."""
        partition_key = coalesce("msg_key", col("msg_id").cast("string").cast("binary"))
        sorted_df = messages_df.repartition(
            "topic", partition_key
        ).sortWithinPartitions("msg_id")
        writer = sorted_df.selectExpr(
            "topic", "msg_key AS key", "msg_value AS value"
        ).write.format("kafka")
        writer.options(**self._options()).save()

    def read(self, topics: Sequence[str]) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka")
            .options(**self._options(subscribe=",".join(topics)))
            .load()
        )

    def subscribe(
        self, topic: str, starting_offsets: str, checkpoint_dir: str
    ) -> DataFrame:
        options = self._options(
            subscribe=topic,
            startingOffsets=starting_offsets,
            maxOffsetsPerTrigger=str(self.batch_limit),
        )
        return from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def _options(self, **options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **options}


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.selectExpr(
        "topic",
        "bigint(partition) AS partition_id",
        "offset AS msg_offset",
        "timestamp AS broker_time",
        "key AS msg_key",
        "value AS msg_value",
    )


def open_broker(
    spark: SparkSession, address: str, batch_limit: int | None = None
) -> FolderBroker | KafkaBroker:
    """Return a ``KafkaBroker`` for a ``kafka://host:port,host:port`` address, or a ``FolderBroker`` otherwise."""
    broker_kwargs = {} if batch_limit is None else {"batch_limit": batch_limit}
    if address.startswith(KAFKA_SCHEME):
        return KafkaBroker(spark, address.removeprefix(KAFKA_SCHEME), **broker_kwargs)
    return FolderBroker(spark, address, **broker_kwargs)
