"""Fixtures for the shared Spark session and the input table directories used to test jobs."""

import logging
import os
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from driftscope.session import build_session
from driftscope.sources.tables import SCHEMAS
from tests.made_up import make_edge_case_tables, write_tables
from tests.support import STANDALONE_JOBS, to_pandas


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        nargs="+",
        default=["sf0.01", "awkward"],
        help="folders in TEST_DATA_DIR, or 'awkward'",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables", metafunc.config.getoption("tables"), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results are defined in UTC, so a time zone with a half-hour offset and DST must not change them.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def tables(request, awkward) -> str:
    return (
        awkward
        if request.param == "awkward"
        else str(Path(os.environ["TEST_DATA_DIR"], request.param))
    )


@pytest.fixture(scope="session")
def results(spark):
    """Run each module's jobs concurrently and cache the results, since small jobs mostly wait on stages."""

    @cache
    def run_module_jobs(module: str, folder: str) -> dict:
        jobs = [job for job in STANDALONE_JOBS.values() if job.__module__ == module]
        with ThreadPoolExecutor(4) as pool:
            return {
                job: pool.submit(lambda job=job: to_pandas(job(spark, folder)))
                for job in jobs
            }

    return lambda job, folder: run_module_jobs(job.__module__, folder)[job].result()


@pytest.fixture
def run(results, tables):
    """Return a function that runs a job with its default options, cached per input directory."""
    return lambda job: results(job, tables).copy()


@pytest.fixture
def sql(tables):
    """Yield a function that runs a DuckDB query against the input tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)

        def run_query(query: str) -> pd.DataFrame:
            return to_pandas(connection.sql(query).to_arrow_table())

        yield run_query


@pytest.fixture
def reports(caplog):
    """Return a function that lists the metrics a job logged from the test's own thread."""
    caplog.set_level(logging.INFO, "driftscope")
    thread_id = threading.get_ident()
    return lambda job: [
        record.figures
        for record in caplog.records
        if (getattr(record, "job", None), record.thread) == (job, thread_id)
    ]
