"""Corpus fixtures for testing the training-data jobs."""

import os
from pathlib import Path

import duckdb
import pytest

from tests.llm.made_up import SCHEMAS, make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def given() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture(params=["given", "odd"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def corpus_sql(corpus):
    """Yield a function that runs a DuckDB query against the corpus and returns its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
        yield lambda query: connection.sql(query).to_arrow_table().to_pylist()
