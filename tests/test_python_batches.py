"""Test that Arrow batches sent to Python workers stay within a few megabytes, even for large synthetic rows."""

from threading import Event

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftscope import runtime

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MEGABYTE = 2**20


def measure_max_batch_size(df: DataFrame) -> int:
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    return runtime.store(
        df.coalesce(1).mapInArrow(get_batch_sizes, "size long"), most=F.max("size")
    ).figures["most"]


def make_matrix_df(spark) -> DataFrame:
    return spark.range(24).selectExpr(
        f"binary(repeat(string(id % 10), {MEGABYTE})) AS matrix"
    )


def test_arrow_batch_size_is_limited_for_large_rows(spark):
    assert measure_max_batch_size(make_matrix_df(spark)) < 8 * MEGABYTE
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_user_configured_batch_limit_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "12m")
    assert (
        8 * MEGABYTE < measure_max_batch_size(make_matrix_df(session)) < 16 * MEGABYTE
    )
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "12m"


def test_batch_limit_applies_until_last_concurrent_step_finishes(spark):
    first_started = Event()
    second_started = Event()
    first_finished = Event()

    def run_first_step() -> None:
        with runtime._limit_arrow_batch_bytes(spark):
            first_started.set()
            assert second_started.wait(10)
        first_finished.set()

    def run_second_step() -> str | None:
        assert first_started.wait(10)
        with runtime._limit_arrow_batch_bytes(spark):
            second_started.set()
            assert first_finished.wait(10)
            return spark.conf.get(MAX_BATCH_BYTES_KEY, None)

    assert runtime.run_concurrently(spark, run_first_step, run_second_step)[1] == str(
        runtime.PYTHON_BATCH_BYTES
    )
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
