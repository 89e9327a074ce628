"""Checkpointing, size-aware joins and partition sizing."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any
from urllib.parse import urlparse

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    StringType,
    StructType,
)

BROADCAST_BYTES = 32 * 2**20
# Target rows per CPU-heavy task. The task count is capped so that a shuffle never has too many partitions to track.
ROWS_PER_TASK = 250_000
MOST_TASKS = 200_000
# A join key with more rows than this is salted across several tasks.
HOT_KEY_ROWS = 1_000_000
# Target size of Arrow batches sent to Python. A worker holds several copies of a batch and does not free that memory.
PYTHON_BATCH_BYTES = 4 * 2**20

_STEPS_AT_ONCE = 8
_SETTINGS_LOCK = threading.RLock()
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_LOCK = threading.Lock()
# Acts as a reference count: a session appears once for each running step that uses the batch size limit.
_batch_limit_sessions: list[SparkSession] = []


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None or urlparse(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="driftscope-"))
    return sc.getCheckpointDir()


def resolve_output_path(spark: SparkSession, folder: str | None, name: str) -> str:
    """Return the output path for ``name`` under ``folder``, or under a new shared run directory if none is given."""
    folder = folder or f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"
    return f"{folder.rstrip('/')}/{name}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    with _limit_arrow_batch_bytes(frame.sparkSession):
        return _reset_size_estimate(frame.checkpoint())


@contextmanager
def _limit_arrow_batch_bytes(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batch size in bytes, since a single row can hold a whole chunk of vectors.

    A limit set by the caller is preserved. The limit is a session setting, so concurrent steps share it and the
    last one to finish unsets it.
    """
    with _BATCH_LOCK:
        manages_limit = (
            spark in _batch_limit_sessions
            or spark.conf.get(_BATCH_SETTING, None) is None
        )
        if manages_limit:
            spark.conf.set(_BATCH_SETTING, str(PYTHON_BATCH_BYTES))
            _batch_limit_sessions.append(spark)
    try:
        yield
    finally:
        if manages_limit:
            with _BATCH_LOCK:
                _batch_limit_sessions.remove(spark)
                if spark not in _batch_limit_sessions:
                    spark.conf.unset(_BATCH_SETTING)


def _reset_size_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Reset the size estimate of a checkpointed DataFrame once it reaches 2**64 bytes.

    A checkpoint inherits Spark's size estimate, and every join multiplies the estimates of its two sides. Over a
    chain of checkpoints, the estimate would grow to millions of digits and stall query planning.
    """
    query_execution = checkpointed_df._jdf.queryExecution()
    spark = checkpointed_df.sparkSession
    if query_execution.analyzed().stats().sizeInBytes() < 2**64:
        return checkpointed_df
    jdf = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), checkpointed_df._jdf.schema(), False
    )
    return DataFrame(jdf, spark)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the context. Lost blocks are recomputed from lineage."""
    frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings that have no per-query option, restoring them on exit."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table with its measured size and the metrics observed while it was written."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    figures: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES

    def view(self, frame: DataFrame, growth: int = 1) -> MaterializedTable:
        """Wrap a DataFrame derived from this table, assuming at most ``growth`` similarly sized rows per input row."""
        return replace(
            self,
            frame=frame,
            n_rows=self.n_rows * growth,
            n_bytes=self.n_bytes * growth,
        )

    def attach(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join this table to ``df`` with a broadcast join if its measured size allows, or a sort-merge join otherwise.

        The strategy is hinted explicitly because Spark's size estimates ignore string and array lengths.
        """
        return df.join(
            self.frame.hint("broadcast" if self.is_small else "merge"), list(keys), how
        )

    def attach_skewed(
        self, df: DataFrame, keys: Sequence[str], max_rows_per_key: Column
    ) -> DataFrame:
        """Inner join this table to ``df`` on potentially skewed keys.

        ``max_rows_per_key`` is evaluated on this table and is an upper bound on the rows of ``df`` with each key.
        If this table is too large to broadcast, each hot key is salted in proportion to that bound.
        """
        if self.is_small:
            return self.attach(df, keys)
        skewed_groups = self.frame.where(max_rows_per_key > HOT_KEY_ROWS).groupBy(*keys)
        hot_keys = store(
            skewed_groups.agg(
                ceil(F.max(max_rows_per_key) / HOT_KEY_ROWS).alias("salts")
            )
        )

        def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
            return (
                hot_keys.attach(side_df, keys, "left")
                .withColumn("salt", expr(salt_expr))
                .drop("salts")
            )

        # A row's salt is derived from its partition ID, which is stable across task retries.
        replicated_df = add_salt(
            self.frame, "explode(sequence(0, nvl(salts, 1) - 1))"
        ).hint("merge")
        return (
            add_salt(df, "spark_partition_id() % nvl(salts, 1)")
            .join(replicated_df, [*keys, "salt"])
            .drop("salt")
        )


def store(frame: DataFrame, **figures: Column) -> MaterializedTable:
    """Materialize ``frame``, computing its size and the aggregate metrics in ``figures`` in the same pass."""
    row_size_sql = " + ".join(
        _value_size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    figures |= {"n_rows": count("*"), "n_bytes": expr(f"nvl(sum({row_size_sql}), 0)")}
    frame, observation = observe_metrics(frame, figures)
    frame = materialize(frame)
    metrics = observation.get
    return MaterializedTable(frame, metrics["n_rows"], metrics["n_bytes"], metrics)


def iterate_until_converged(
    state: MaterializedTable,
    step: Callable[[MaterializedTable, int], DataFrame],
    max_iterations: int,
) -> MaterializedTable:
    """Update each group's state row with ``step`` for iterations 0, 1, ... until its ``settled`` column is true.

    A converged group is excluded from later iterations, so its result does not depend on the other groups.
    """
    converged_dfs = []
    n_rows = state.n_rows
    n_bytes = 0
    for iteration in range(max_iterations):
        state = store(step(state, iteration), n_open=count_if(~col("settled")))
        converged_dfs.append(state.frame.where("settled"))
        n_bytes = max(n_bytes, state.n_bytes)
        if not state.figures["n_open"]:
            return MaterializedTable(
                reduce(DataFrame.union, converged_dfs), n_rows, n_bytes, {}
            )
        state = state.view(state.frame.where("NOT settled"))
    raise ArithmeticError(f"some groups had not settled after {max_iterations} steps")


def observe_metrics(
    frame: DataFrame, figures: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the named aggregates during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        frame.observe(
            observation, *(metric.alias(name) for name, metric in figures.items())
        ),
        observation,
    )


def _value_size_sql(value_expr: str, kind: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of a value in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"(16L + nvl(octet_length({value_expr}), 0))"
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType):
        return f"(16L + 4L * nvl(array_size({value_expr}), 0))"
    if isinstance(kind, ArrayType):
        return f"nvl(aggregate({value_expr}, 16L, (total, item) -> total + {_value_size_sql('item', kind.elementType)}), 8)"
    if isinstance(kind, StructType):
        return " + ".join(
            _value_size_sql(f"{value_expr}.`{field.name}`", field.dataType)
            for field in kind
        )
    return "8L"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that short jobs do not leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(_STEPS_AT_ONCE) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def estimate_num_partitions(
    spark: SparkSession, amount: int, per_task: int | None = None
) -> int:
    """Estimate the partition count for CPU-heavy work, which AQE would size by shuffle bytes alone.

    ``amount`` is a row count, unless ``per_task`` specifies the workload per task in another unit.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        min(math.ceil(amount / (per_task or ROWS_PER_TASK)), MOST_TASKS),
    )


def spread(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition ``df`` by ``key_cols`` to use all cores. Skip the shuffle if it has more partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, *key_cols)
    )
