"""Order-dependent columns over groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    flatten,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from driftscope.functions.numbers import floor_div
from driftscope.functions.vectors import last_values
from driftscope.runtime import materialize, store

PAIRS_PER_SEGMENT = 16_384


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    index_col: str = "position",
) -> DataFrame:
    """Add a zero-based row index within each group. ``order_by`` must order the group's rows without ties.

    Range partitioning splits large groups. Rows are indexed within their partition, then offset by the group's row
    count in earlier partitions. The shuffle is materialized because its range bounds come from a random sample.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed = materialize(
        partitioned.withColumns(
            {"run": spark_partition_id(), index_col: monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(*keys, "run").agg(
        count("*").alias("run_rows"), F.min(index_col).alias("run_first")
    )
    rows_before = F.sum("run_rows").over(
        Window.partitionBy(*keys).orderBy("run")
    ) - col("run_rows")
    offsets = store(
        partition_stats.select(
            *keys, "run", "run_rows", (rows_before - col("run_first")).alias("shift")
        )
    )
    joined = offsets.attach_skewed(indexed, [*keys, "run"], col("run_rows"))
    return joined.select(*df.columns, (col(index_col) + col("shift")).alias(index_col))


def with_history(scores: DataFrame, keys: Sequence[str], lookback: int) -> DataFrame:
    """Add ``history``: up to ``lookback`` values of ``wkcs`` preceding each ``pair`` of a series, oldest first.

    Each series is processed by a single task, so use this for bounded series, such as one row per time window.
    """
    window_spec = Window.partitionBy(*keys).orderBy("pair").rowsBetween(-lookback, -1)
    return scores.withColumn("history", collect_list("wkcs").over(window_spec))


def with_partitioned_history(
    scores: DataFrame, keys: Sequence[str], lookback: int
) -> DataFrame:
    """Add ``history`` like :func:`with_history`, for series of any length.

    Series are partitioned into segments by pair number. Only the trailing values of earlier segments are carried over.
    """
    segment_keys = [*keys, "stretch"]
    segmented = scores.withColumn("stretch", floor_div(col("pair"), PAIRS_PER_SEGMENT))
    reverse_rank = F.row_number().over(
        Window.partitionBy(*segment_keys).orderBy(desc("pair"))
    )
    tail_rows = segmented.select(
        *segment_keys, "pair", "wkcs", reverse_rank.alias("from_end")
    ).where(col("from_end") <= lookback)
    tails = tail_rows.groupBy(*segment_keys).agg(
        sort_array(collect_list(struct("pair", "wkcs")))["wkcs"].alias("tail")
    )
    earlier_tails = collect_list("tail").over(
        Window.partitionBy(*keys).orderBy("stretch").rowsBetween(-lookback, -1)
    )
    carryover = tails.select(
        *segment_keys, flatten(earlier_tails).alias("inherited")
    ).where("size(inherited) > 0")

    joined = with_history(
        segmented.join(carryover, segment_keys, "left"), segment_keys, lookback
    )
    history = coalesce(last_values(concat("inherited", "history"), lookback), "history")
    return joined.select(*scores.columns, history.alias("history"))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)
