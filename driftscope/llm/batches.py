"""Utilities for processing text in size-bounded Arrow batches and indexing ragged arrays."""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

BATCH_BYTES = 2**19
# Per-row overhead added to the text size, so that batches of empty strings are also bounded.
_ROW_BYTES = 16


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and the position within that segment for each element of a ragged array."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_by_bytes(max_bytes: int, *columns: pa.Array) -> list[slice]:
    """Split rows of non-null text into slices of similar byte size, each exceeding ``max_bytes`` by at most one row."""
    offsets = lengths_to_offsets(
        sum(pc.binary_length(column).to_numpy().astype(np.int64) for column in columns)
        + _ROW_BYTES
    )
    split_points = np.linspace(0, offsets[-1], math.ceil(offsets[-1] / max_bytes) + 1)
    return [
        slice(*bounds)
        for bounds in pairwise(
            np.unique(np.searchsorted(offsets, split_points)).tolist()
        )
    ]


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to whole texts in batches of about ``max_bytes``. Nulls are passed as empty strings.

    Only the text and the result are transferred to and from Python; all other columns stay in the JVM.
    """

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[rows]) for rows in slice_by_bytes(max_bytes, texts)]
        )
        release_memory()
        return results

    return arrow_udf(apply_in_batches, return_type)(null_to_empty(text))


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle workers alive, and each would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def null_to_empty(text: Column) -> Column:
    return coalesce(text.cast("string"), lit(""))


def cache_per_worker[Value](
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Return a getter that calls ``factory`` once per Python worker and caches the result across tasks.

    ``factory`` is broadcast with its closure, so it must only capture objects of bounded size, such as a model.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get():
        cache = broadcast.value
        if "built" not in cache:
            cache.update(built=cloudpickle.loads(cache["recipe"])(), recipe=None)
        return cache["built"]

    return get
