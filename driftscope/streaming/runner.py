"""Run a streaming query with its source, output and checkpoint locations, and trigger."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from driftscope.operators.messages import ARRIVAL_ORDER, decode
from driftscope.runtime import is_local, resolve_output_path, session_settings
from driftscope.sources.brokers import FILES_PER_BATCH, open_broker
from driftscope.sources.tables import SCHEMAS, Inputs, read_table
from driftscope.streaming.replay import stage_replay

_STORED_ROW_BYTES = 50
_POLL_INTERVAL_SECONDS = 0.25


@dataclass(frozen=True)
class StreamOptions:
    """Options for a streaming job. Rerunning with the same ``output`` and ``checkpoint`` resumes the job.

    ``source`` is a Parquet directory or, for messages, a ``kafka://`` URI. If it is unset, the job's stored input
    table is replayed. ``batch_limit`` caps the micro-batch size: in files for a directory, otherwise in records.

    Without ``trigger_seconds``, the job processes all available data and stops. With it, the job triggers at that
    interval, for ``run_seconds`` or until it is stopped. ``checkpoint`` defaults to a directory in ``output``.
    """

    source: str | None = None
    output: str | None = None
    checkpoint: str | None = None
    batch_limit: int | None = None
    trigger_seconds: float | None = None
    run_seconds: float | None = None


class StreamJob:
    """A single run of the streaming job ``name``, which writes its results to the ``output`` directory."""

    def __init__(
        self, spark: SparkSession, inputs: Inputs, name: str, options: StreamOptions
    ) -> None:
        if options.checkpoint and not options.output:
            raise ValueError(
                "a job that resumes from a checkpoint needs the output folder of its earlier runs"
            )
        self.spark = spark
        self.inputs = inputs
        self.options = options
        self.output = resolve_output_path(spark, options.output, name)
        self.checkpoint = options.checkpoint or f"{self.output}_checkpoint"

    def messages(self, topic: str, starting_offsets: str = "earliest") -> DataFrame:
        """Return a stream of decoded records from ``topic``."""
        source = self.options.source
        batch_limit = self.options.batch_limit
        if source is None:
            records_df = read_table(self.spark, self.inputs, "news_messages").where(
                col("topic") == topic
            )
            source, batch_limit = self._replay(records_df, ARRIVAL_ORDER)
        return decode(
            open_broker(self.spark, source, batch_limit).subscribe(
                topic, starting_offsets, self.checkpoint
            )
        )

    def table(
        self, name: str, order: Sequence[str], batch_rows: int | None = None
    ) -> DataFrame:
        """Read an input table as a stream. A replay delivers its rows in ``order``.

        Unless ``batch_limit`` is set, a batch holds about ``batch_rows`` rows, estimated by file size for a directory.
        """
        source = self.options.source
        max_files = self.options.batch_limit
        if source is None:
            source, max_files = self._replay(
                read_table(self.spark, self.inputs, name), order, batch_rows
            )
        if batch_rows and not max_files:
            rate_limit = {"maxBytesPerTrigger": batch_rows * _STORED_ROW_BYTES}
        else:
            rate_limit = {"maxFilesPerTrigger": max_files or FILES_PER_BATCH}
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**rate_limit)
            .parquet(source)
        )

    def run(
        self, writer: DataStreamWriter, until: Callable[[], bool] = lambda: False
    ) -> None:
        """Run the query with the configured options, stopping early once ``until`` returns True."""
        if self.options.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{round(self.options.trigger_seconds * 1000)} milliseconds"
            )
        # These queries emit nothing when state expires, so eviction can wait for the next batch with data.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if is_local(self.spark):
            # Every batch commits each state partition, and AQE cannot coalesce the default 200 partitions.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with session_settings(self.spark, settings):
            query = writer.option(
                "checkpointLocation", f"{self.checkpoint}/query"
            ).start()
        deadline = time.monotonic() + (self.options.run_seconds or math.inf)
        try:
            while (
                not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                and time.monotonic() < deadline
            ):
                if until():
                    query.processAllAvailable()
                    break
        finally:
            query.stop()

    def _replay(
        self, log_df: DataFrame, order: Sequence[str], batch_rows: int | None = None
    ) -> tuple[str, int]:
        path = f"{self.checkpoint}/replay"
        return path, stage_replay(
            log_df, order, path, self.options.batch_limit or batch_rows
        )
