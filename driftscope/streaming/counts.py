"""Running message counts per sliding window and article date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by
from pyspark.sql.streaming import DataStreamWriter

from driftscope.operators.messages import epoch_window
from driftscope.sources.journal import read_folder_or_empty

_COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, msg_date date, article_count long, batch long"


def count_by_window(
    messages_df: DataFrame, time_col: str, lateness_minutes: int
) -> DataFrame:
    """Count messages per ``time_col`` window and ``msg_date``, evicting state for windows behind the watermark."""
    valid_df = messages_df.where(col(time_col).isNotNull()).withWatermark(
        time_col, f"{lateness_minutes} minutes"
    )
    counts_df = valid_df.groupBy(epoch_window(time_col), "msg_date").count()
    return counts_df.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "msg_date",
        "count AS article_count",
    )


def write_changes(counts_df: DataFrame, path: str) -> DataStreamWriter:
    """Write each micro-batch's updated counts to its own partition, which is overwritten if the batch is retried."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return counts_df.writeStream.outputMode("update").foreachBatch(write_batch)


def read_latest_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest count written by :func:`write_changes` for each window and date."""
    grouped = read_folder_or_empty(spark, path, _COUNTS_SCHEMA).groupBy(
        "window_start", "window_end", "msg_date"
    )
    return grouped.agg(max_by("article_count", "batch").alias("article_count"))
