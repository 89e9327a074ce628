"""Stage a stored log for backfill, so that a stream replays it in its original order."""

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame

from driftscope.runtime import ROWS_PER_TASK, estimate_num_partitions
from driftscope.sources.journal import FileSystemDirectory, Journal

# Split even a short log into multiple batches, so that a trial run exercises state across batches.
MIN_BATCHES = 2
_MIN_ROWS_PER_FILE = 10_000


def stage_replay(
    log_df: DataFrame, order: Sequence[str], path: str, batch_rows: int | None = None
) -> int:
    """Stage ``log_df`` as files that a stream reads in ``order``, and return the number of files per batch.

    Batches are capped at roughly ``batch_rows`` rows, by default ``ROWS_PER_TASK`` per core. A fully staged log is
    reused, so that a restarted stream finds the files referenced by its checkpoint.
    """
    spark = log_df.sparkSession
    journal = Journal(spark, f"{path}/_staged")
    if staging_record := journal.last():
        return staging_record["files_per_batch"]

    n_rows = log_df.count()
    cores = spark.sparkContext.defaultParallelism
    batches = max(
        MIN_BATCHES, math.ceil(n_rows / (batch_rows or cores * ROWS_PER_TASK))
    )
    files_per_batch = min(
        n_rows // batches // _MIN_ROWS_PER_FILE + 1,
        estimate_num_partitions(spark, n_rows // batches),
    )
    log_df.repartitionByRange(batches * files_per_batch, *order).write.mode(
        "overwrite"
    ).parquet(path)

    # The file source reads by modification time, but tasks finish in any order, so reset the times in partition order.
    directory = FileSystemDirectory(spark, path)
    file_names = sorted(directory.names(), key=lambda name: int(name.split("-")[1]))
    for epoch_millis, name in enumerate(
        file_names, start=int(time.time() * 1000) - len(file_names)
    ):
        directory.set_modified(name, epoch_millis)
    journal.append(None, files_per_batch=files_per_batch)
    return files_per_batch
