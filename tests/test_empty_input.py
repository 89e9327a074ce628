"""Test that jobs handle empty tables and inputs too small to form a window pair."""

import numpy as np
import pytest

from driftscope.cli import JOBS
from driftscope.plans import briefings, detectors, drift, impact, storage
from tests.made_up import make_vector_rows, write_tables
from tests.support import STANDALONE_JOBS

SUMMARY_ROW_COUNTS = {
    "corpus_profile": 1,
    "threshold_backtest": 9,
    "impact_correlation": 5,
    "alert_table_history": 2,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name", [name for name in STANDALONE_JOBS if name != "embed_text_neural"]
)
def test_jobs_handle_empty_tables(results, empty, name):
    assert len(results(JOBS[name], empty)) == SUMMARY_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "job",
    [drift.drift_alert_run, drift.reference_drift, detectors.mmd_permutation_test],
)
def test_single_window_yields_no_pairs(spark, tmp_path, job):
    assert job(
        spark,
        write_tables(tmp_path, article_vectors=make_vector_rows(range(40), np.eye(64))),
    ).isEmpty()


@pytest.mark.parametrize(
    "job", [drift.drift_scores, drift.first_axis_drift, detectors.mmd_permutation_test]
)
def test_single_window_too_large_for_one_task_yields_no_pairs(spark, tmp_path, job):
    rows = make_vector_rows(np.linspace(0, 31, 4500), np.ones((4500, 64)))
    assert job(spark, write_tables(tmp_path, article_vectors=rows)).isEmpty()


def test_jobs_handle_empty_upstream_outputs(spark, empty, tmp_path):
    for job in (
        drift.drift_alert_run,
        storage.alert_table_snapshot,
        storage.live_drift_feed,
    ):
        job(spark, empty, output=str(tmp_path))
    assert impact.alert_retraining_study(
        spark, empty, alerts=f"{tmp_path}/drift_alerts.csv"
    ).isEmpty()
    assert storage.alert_version_diff(
        spark, empty, table=f"{tmp_path}/alert_table"
    ).isEmpty()
    assert briefings.live_feed_monitor(
        spark, empty, feed=f"{tmp_path}/live_feed", run_seconds=60
    ).isEmpty()
