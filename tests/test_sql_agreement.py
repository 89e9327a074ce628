"""Check that every job with a reference SQL query returns the same result as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from driftscope.cli import JOBS
from tests.support import assert_frames_close


def iter_jobs_with_sql():
    for name, job in JOBS.items():
        module_name = f"{job.__module__}_sql"
        if statement := find_spec(module_name) and getattr(
            import_module(module_name), name.upper(), None
        ):
            yield pytest.param(job, statement, id=name)


@pytest.mark.parametrize(("job", "statement"), list(iter_jobs_with_sql()))
def test_job_matches_reference_sql(run, sql, job, statement):
    expected, actual = sql(statement), run(job)
    assert list(actual) == list(expected)
    assert len(expected) > 0
    assert_frames_close(actual, expected, embedding=1e-7)
