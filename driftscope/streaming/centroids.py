"""Centroid distances updated as embeddings arrive, with no cutoff for late data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from driftscope.operators.centroids import (
    consecutive_distances,
    dimension_sums,
    mean_vectors,
)
from driftscope.operators.messages import epoch_window
from driftscope.operators.windows import WindowConfig
from driftscope.sources.versioned import VersionedTable

DISTANCE_SCHEMA = "window_start timestamp, next_window_start timestamp, n_a long, n_b long, cosine double"


def maintain_distances(
    df: DataFrame, table: VersionedTable, config: WindowConfig = WindowConfig()
) -> DataStreamWriter:
    """Maintain a running sum per window and dimension, and write the distances to ``table`` after each micro-batch."""

    def write_distances(sums_df: DataFrame, _batch_id: int) -> None:
        centroids_df = mean_vectors(sums_df, ["window_start"]).where(
            col("n_docs") >= config.min_docs
        )
        table.overwrite(consecutive_distances(centroids_df, keys=()).drop("pair"))

    windowed_df = df.select(
        epoch_window("published_at", config)["start"].alias("window_start"), "embedding"
    )
    return (
        dimension_sums(windowed_df, ["window_start"])
        .writeStream.outputMode("complete")
        .foreachBatch(write_distances)
    )
