"""Embeddings partitioned by time window, so that reads can use partition pruning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftscope.sources.tables import write_parquet

COLUMNS = ("window_id", "article_id", "window_start", "window_end", "embedding")
SCHEMA = "article_id long, window_start timestamp, window_end timestamp, embedding array<float>, window_id long"


def write_windows(windowed_df: DataFrame, path: str) -> int:
    """Overwrite the store with one Parquet partition per window and return the number of rows written."""
    # Rebalancing writes a small window to a single file and splits a large one across tasks.
    return write_parquet(
        windowed_df.select(*COLUMNS).hint("rebalance", "window_id"), path, "window_id"
    )["n_rows"]


def read_windows(
    spark: SparkSession, path: str, window_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the given windows, or all windows by default."""
    df = spark.read.schema(SCHEMA).parquet(path).select(*COLUMNS)
    return df if window_ids is None else df.where(col("window_id").isin(*window_ids))
