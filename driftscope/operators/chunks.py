"""Distributed matrix operations on groups of any size.

A group of vectors, such as a window, is only loaded into a single task if its measured size allows it. Groups are
either packed into bounded chunks (:func:`pack_chunks`, :func:`map_rows`) or aggregated map-side and then merged
with a tree reduction (:func:`aggregate_embeddings`, :func:`merge_partial_aggregates`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    collect_list,
    expr,
    inline,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftscope.operators.arrays import (
    from_cell,
    release_memory,
    to_arrow,
    to_cells,
    to_matrix,
    to_numpy,
)
from driftscope.runtime import estimate_num_partitions

CHUNK_ROWS = 4096
MERGE_FAN_IN = 512
ARTICLE_FIELDS = ("article_id", "embedding")
_ROWS_PER_OUTPUT_BATCH = 32


def assign_chunk(size: Column, chunk_rows: int) -> Column:
    """Hash-partition a group of ``size`` articles into chunks of up to roughly ``chunk_rows`` rows."""
    return pmod(xxhash64("article_id"), ceil(size / chunk_rows))


def group_by_chunk(df: DataFrame, keys: Sequence[str], n_rows: int) -> GroupedData:
    """Group about ``n_rows`` rows by keys that bound the group size, with enough partitions for expensive work."""
    # Partition by a hash of the keys: using the keys directly causes a second shuffle if one of them is a constant.
    hashed_df = df.withColumn("place", xxhash64(*keys))
    return hashed_df.repartition(
        estimate_num_partitions(df.sparkSession, n_rows), "place"
    ).groupBy("place", *keys)


def collect_sorted(
    fields: Sequence[str] = ARTICLE_FIELDS, only: Column | None = None
) -> Column:
    """Collect a group's rows into an array sorted by ``fields``, so the result is independent of input order."""
    row_struct = struct(*fields)
    return sort_array(
        collect_list(row_struct if only is None else when(only, row_struct))
    )


def pack_chunks(
    df: DataFrame,
    keys: Sequence[str],
    chunk_id: Column,
    n_rows: int,
    fields: Sequence[str] = ARTICLE_FIELDS,
) -> DataFrame:
    """Return one row per group and chunk, collecting each of ``fields`` into an array (a matrix for ``embedding``)."""
    grouped = group_by_chunk(df.withColumn("chunk", chunk_id), [*keys, "chunk"], n_rows)
    packed_df = grouped.agg(collect_sorted(fields).alias("packed"))
    return packed_df.select(*keys, "chunk", *(f"packed.{name}" for name in fields))


def unpack_chunks(
    chunks_df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Explode chunks into individual rows. Inverse of :func:`pack_chunks`."""
    return chunks_df.select(*keys, inline(arrays_zip(*fields)))


def map_rows(
    frame: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[str],
    output_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to the ``input_cols`` of each row (a packed chunk), passing arrays as NumPy arrays.

    The result has the ``keep`` columns, followed by the returned tuple as the columns declared in ``output_ddl``.
    """
    schema = result_schema(frame, keep, output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_OUTPUT_BATCH):
                batch_slice = batch.slice(start, _ROWS_PER_OUTPUT_BATCH)
                results = [
                    func(*map(from_cell, row))
                    for row in zip(*(batch_slice[name] for name in input_cols))
                ]
                yield _result_batch(
                    [batch_slice[name] for name in keep], results, arrow_schema
                )

    return _map_batches(
        frame.select(*dict.fromkeys([*keep, *input_cols])), map_partition, schema
    )


def map_columns(
    frame: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[str],
    output_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each batch of single-article rows. Vectorized counterpart of :func:`map_rows`.

    ``func`` takes and returns one array per column, with vector columns represented as matrices.
    """
    schema = result_schema(frame, keep, output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = map(
                to_arrow, func(*(to_numpy(batch[name]) for name in input_cols))
            )
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in keep), *results], schema=arrow_schema
            )

    return _map_batches(
        frame.select(*dict.fromkeys([*keep, *input_cols])), map_partition, schema
    )


def aggregate_embeddings(
    df: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[np.ndarray], tuple],
    merge_fn: Callable[[tuple, tuple], tuple],
    output_ddl: str,
) -> DataFrame:
    """Aggregate each group's embeddings. Only partial aggregates are shuffled, never the vectors."""

    def compute_partials(group_batch: pa.RecordBatch) -> list[tuple]:
        return [aggregate_fn(to_matrix(group_batch["embedding"]))]

    sorted_df = df.select(*keys, "embedding").sortWithinPartitions(*keys)
    partials_df = _reduce_runs(
        sorted_df, keys, compute_partials, merge_fn, result_schema(df, keys, output_ddl)
    )
    return merge_partial_aggregates(
        partials_df.withColumn("chunk", spark_partition_id()), keys, merge_fn
    )


def sum_rows(
    chunks_df: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[str],
    output_ddl: str,
    keys: Sequence[str],
    max_chunks: int,
) -> DataFrame:
    """Apply ``func`` as in :func:`map_rows` and sum per group, combining map-side because results can be large."""

    def compute_partials(group_batch: pa.RecordBatch) -> Iterator[tuple]:
        return (
            func(*map(from_cell, row))
            for row in zip(*(group_batch[name] for name in input_cols))
        )

    sorted_df = chunks_df.sortWithinPartitions(*keys, "chunk").select(
        *dict.fromkeys([*keys, *input_cols])
    )
    partials_df = _reduce_runs(
        sorted_df,
        keys,
        compute_partials,
        added,
        result_schema(chunks_df, keys, output_ddl),
    )
    return merge_partial_aggregates(
        partials_df.withColumn("chunk", spark_partition_id()), keys, added, max_chunks
    )


def merge_partial_aggregates(
    partials_df: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[tuple, tuple], tuple],
    max_chunks: int | None = None,
) -> DataFrame:
    """Merge each group's partial aggregates two at a time, in ``chunk`` order.

    If ``max_chunks`` is unknown or exceeds ``MERGE_FAN_IN``, an extra merge level spreads large groups across tasks.
    """
    value_cols = [name for name in partials_df.columns if name not in (*keys, "chunk")]

    def read_partials(group_batch: pa.RecordBatch) -> Iterator[tuple]:
        return (
            tuple(map(from_cell, row))
            for row in zip(*(group_batch[name] for name in value_cols))
        )

    def merge_level(frame: DataFrame, group_cols: list[str]) -> DataFrame:
        sorted_df = frame.repartition(*group_cols).sortWithinPartitions(
            *group_cols, "chunk"
        )
        return _reduce_runs(
            sorted_df,
            group_cols,
            read_partials,
            merge_fn,
            frame.select(*group_cols, *value_cols).schema,
        )

    if max_chunks is None or max_chunks > MERGE_FAN_IN:
        branches_df = merge_level(
            partials_df.withColumn("branch", expr(f"chunk DIV {MERGE_FAN_IN}")),
            [*keys, "branch"],
        )
        partials_df = branches_df.withColumnRenamed("branch", "chunk")
    return merge_level(partials_df, list(keys))


def added(left: tuple, right: tuple) -> tuple:
    """Merge two partial aggregates by element-wise addition."""
    return tuple(
        left_value + right_value for left_value, right_value in zip(left, right)
    )


def _reduce_runs(
    frame: DataFrame,
    keys: Sequence[str],
    partials_fn: Callable[[pa.RecordBatch], Iterable[tuple]],
    merge_fn: Callable[[tuple, tuple], tuple],
    schema: StructType,
) -> DataFrame:
    """Reduce consecutive rows with equal, non-null keys to one row, holding one batch in memory at a time."""
    arrow_schema = to_arrow_schema(schema)

    def split_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_changed = reduce(
                pc.or_, (pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys)
            )
            starts = [0, *(np.flatnonzero(key_changed) + 1)]
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                yield tuple(batch[key][start] for key in keys), batch.slice(
                    start, end - start
                )

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aggregates = (
            (
                key,
                reduce(
                    merge_fn,
                    (
                        partial
                        for _, group_batch in group
                        for partial in partials_fn(group_batch)
                    ),
                ),
            )
            for key, group in groupby(split_by_key(batches), key=itemgetter(0))
        )
        for output_rows in batched(aggregates, _ROWS_PER_OUTPUT_BATCH):
            key_rows, results = zip(*output_rows)
            yield _result_batch(
                [pa.array(column) for column in zip(*key_rows)], results, arrow_schema
            )

    return _map_batches(frame, reduce_partition, schema)


def _map_batches(
    frame: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: StructType
) -> DataFrame:
    """Run ``mapInArrow`` and release unused worker memory at the end of each task."""

    def apply_and_release(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return frame.mapInArrow(apply_and_release, schema)


def result_schema(frame: DataFrame, keep: Sequence[str], output_ddl: str) -> StructType:
    """Build a nullable schema from the ``keep`` columns of ``frame``, followed by those declared in ``output_ddl``."""
    return StructType(
        [*(frame.schema[name] for name in keep), *StructType.fromDDL(output_ddl)]
    ).toNullable()


def _result_batch(
    passthrough_cols: list[pa.Array], results: Sequence[tuple], schema: pa.Schema
) -> pa.RecordBatch:
    result_cols = [
        to_cells(values, data_type)
        for values, data_type in zip(
            zip(*results), schema.types[len(passthrough_cols) :], strict=True
        )
    ]
    return pa.RecordBatch.from_arrays([*passthrough_cols, *result_cols], schema=schema)
