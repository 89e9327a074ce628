"""Tests for versioned tables, upserts, incremental refreshes and the live feed, including failure recovery."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from driftscope.operators.drift import FIRST_AXIS_SCORING
from driftscope.operators.windows import WindowConfig
from driftscope.plans import drift, storage
from driftscope.plans.common import read_vectors
from driftscope.sources.feed import LiveFeed
from driftscope.sources.journal import Journal
from driftscope.sources.tables import read_table
from driftscope.sources.versioned import VersionedTable
from driftscope.streaming.incremental import IncrementalDriftStore, upsert_scores
from tests import brute_force
from tests.made_up import day, make_vector_rows, write_tables
from tests.support import assert_frames_close, to_pandas


def test_history_lists_each_run(run, sql):
    def count_finite_pairs(condition: str) -> int:
        latest_scores_sql = f"SELECT arg_max_null(wkcs, computed_at) FROM score_log WHERE {condition} GROUP BY feed_id, pair"
        return len(
            sql(
                f"SELECT * FROM ({latest_scores_sql}) latest(wkcs) WHERE isfinite(wkcs)"
            )
        )

    history = run(storage.alert_table_history)
    row_counts = [
        count_finite_pairs("computed_at < '2023-10-01 00:00:00+00'"),
        count_finite_pairs("true"),
    ]
    assert_frames_close(
        history,
        pd.DataFrame({"version": [0, 1], "operation": "WRITE", "n_rows": row_counts}),
    )
    assert history["committed_at"].is_monotonic_increasing


def test_failed_write_adds_no_version_and_preserves_existing_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.overwrite(spark.range(0))
    table.overwrite(spark.range(3))
    with pytest.raises(Exception, match="stopped midway"):
        table.overwrite(
            spark.range(8).selectExpr(
                "if(id = 7, raise_error('stopped midway'), id) AS id"
            )
        )
    reopened_table = VersionedTable(spark.newSession(), str(tmp_path))
    assert to_pandas(reopened_table.history())["n_rows"].tolist() == [0, 3]
    assert (reopened_table.read().count(), reopened_table.read(0).count()) == (3, 0)


def test_journal_returns_last_record_at_every_length(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    record = None
    for _ in range(19):
        assert journal.last() == record
        record = journal.append(record, note="next")


def test_commit_on_stale_base_version_fails(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    base_commit = table.overwrite(spark.range(1))
    table.commit(spark.range(2), base_commit, "MERGE")
    with pytest.raises(FileExistsError):
        table.commit(spark.range(3), base_commit, "MERGE")
    assert table.read().count() == 2


def test_upsert_is_order_independent_and_idempotent(spark, results, awkward, tmp_path):
    score_log_df = read_table(spark, awkward, "score_log")
    table = VersionedTable(spark, str(tmp_path))
    is_recent = col("computed_at") > day(200)
    for condition in (is_recent, ~is_recent, ~is_recent):
        upsert_scores(table, score_log_df.where(condition))
    assert_frames_close(to_pandas(table.read()), results(storage.score_upsert, awkward))


def test_incremental_refresh_matches_full_recompute_after_each_load(run, tables):
    vectors = brute_force.usable_vectors(tables)
    expected = []
    for load_no, cutoff in enumerate(["2023-07-01", "2024-01-01", "2200-01-01"], 1):
        series = brute_force.drift_series(
            brute_force.build_windows(vectors[vectors["embedded_at"] < cutoff]), 1
        )
        if len(series):
            expected.append(
                series.assign(
                    load_no=load_no, alert=brute_force.adaptive_alerts(series["wkcs"])
                )
            )
    refreshed = run(storage.incremental_drift_refresh)
    assert_frames_close(refreshed, pd.concat(expected)[list(refreshed)])


def test_load_rescores_only_affected_pairs_and_retries_idempotently(
    spark, awkward, tmp_path
):
    def interrupt(_series):
        raise InterruptedError

    def open_store(finalize=lambda series: series) -> IncrementalDriftStore:
        return IncrementalDriftStore(
            spark, str(tmp_path), WindowConfig(), FIRST_AXIS_SCORING, finalize
        )

    vectors = read_vectors(spark, awkward)
    is_late = col("published_at").between(day(1), day(5))
    open_store().add(vectors.where(~is_late), 0)
    with pytest.raises(InterruptedError):
        open_store(interrupt).add(vectors.where(is_late), 1)
    with pytest.raises(ValueError, match="load 1 must be finished"):
        open_store().add(vectors, 2)
    with pytest.raises(ValueError, match="other settings"):
        IncrementalDriftStore(
            spark,
            str(tmp_path),
            WindowConfig(size_days=60),
            FIRST_AXIS_SCORING,
            interrupt,
        ).add(vectors, 1)
    for _ in range(2):
        open_store().add(vectors.where(is_late), 1)
    commit = open_store().scores.commits.last()
    assert (commit["number"], commit["n_rescored"]) == (1, 1)
    assert_frames_close(
        to_pandas(open_store().scores.read()), brute_force.stored_drift(awkward, 1)
    )


def test_completed_feed_contains_reduced_scores_and_live_alerts(run):
    feed = run(storage.live_drift_feed)
    assert_frames_close(
        feed, run(drift.reduced_drift_scores).drop(columns=["n_a", "n_b", "is_peak"])
    )
    assert_frames_close(feed, brute_force.live_alerts(feed["wkcs"]), threshold=5.01e-5)
    assert feed["computed_at"].is_monotonic_increasing


def test_feed_interrupted_mid_step_publishes_each_pair_exactly_once(
    spark, results, awkward, tmp_path, monkeypatch
):
    expected = results(storage.live_drift_feed, awkward).drop(columns="computed_at")
    feed = LiveFeed(spark, f"{tmp_path}/live_feed")
    original_record = LiveFeed._record

    def interrupt_after_first_step(self, last, pairs_done, total_pairs):
        if pairs_done > 4:
            raise InterruptedError
        return original_record(self, last, pairs_done, total_pairs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LiveFeed, "_record", interrupt_after_first_step)
        storage.live_drift_feed(spark, awkward, output=str(tmp_path), pairs_per_step=4)
    assert (feed.status()["status"], feed.status()["total_pairs"]) == (
        "running",
        len(expected),
    )
    assert_frames_close(to_pandas(feed.read()), expected.head(4))

    assert_frames_close(
        to_pandas(
            storage.live_drift_feed(
                spark, awkward, output=str(tmp_path), pairs_per_step=99
            )
        ),
        expected,
    )
    assert feed.status()["status"] == "complete"
    assert_frames_close(to_pandas(feed.alerts()), expected[expected["alert"]])
    lines = [
        line
        for file in tmp_path.glob("live_feed/pairs/**/*.json")
        for line in file.read_text().splitlines()
    ]
    assert (
        sorted(json.loads(line)["pair"] for line in lines) == expected["pair"].tolist()
    )


def test_feed_appends_new_pairs_and_rejects_changes_to_published_pairs(spark, tmp_path):
    def publish(first_day: int, last_day: int, **options: int) -> list[int]:
        days = range(first_day, last_day + 1)
        tables = write_tables(
            tmp_path / str(len(days)),
            article_vectors=make_vector_rows(days, np.ones((len(days), 64))),
        )
        return to_pandas(
            storage.live_drift_feed(spark, tables, output=str(tmp_path), **options)
        )["pair"].tolist()

    assert publish(0, 45) == [1]
    with pytest.raises(ValueError, match="other windows or settings"):
        publish(-20, 45)
    with pytest.raises(ValueError, match="other windows or settings"):
        publish(0, 50, axes=5)
    assert publish(0, 60) == [1, 2]


def test_load_skips_partitions_between_late_and_new_vectors(spark, tmp_path):
    days = [*range(300), 1, 284]
    tables = write_tables(
        tmp_path,
        article_vectors=make_vector_rows(
            days, np.random.default_rng(0).random((302, 64))
        ),
    )
    vectors = read_vectors(spark, tables)
    store = IncrementalDriftStore(
        spark,
        f"{tmp_path}/ledger",
        WindowConfig(),
        FIRST_AXIS_SCORING,
        lambda series: series,
    )
    store.add(vectors.where("article_id < 300"), 0)
    # Corrupt the unaffected partitions so that the load fails if it opens any of their files.
    for partition_dir in sorted(tmp_path.glob("ledger/vectors/step=*"))[4:15]:
        for file in partition_dir.rglob("*.parquet"):
            file.write_bytes(b"damaged")
    store.add(vectors.where("article_id >= 300"), 1)
    assert store.scores.commits.last()["n_rescored"] == 2
    assert_frames_close(
        to_pandas(store.scores.read()), brute_force.stored_drift(tables, 1)
    )


def test_version_diff_lists_changes_without_modifying_table(spark, tmp_path):
    def collect_diff(**versions: int) -> list[tuple]:
        return sorted(
            map(
                tuple,
                storage.alert_version_diff(
                    spark, {}, table=str(tmp_path), **versions
                ).collect(),
            )
        )

    old_rows = [
        (1, 1, 0.5, False),
        (1, 2, 0.5, False),
        (1, 3, 0.5, False),
        (1, 4, 0.5, True),
    ]
    new_rows = [
        (1, 1, 0.5, False),
        (1, 2, 0.6, False),
        (1, 3, 0.5, True),
        (2, 4, 0.5, True),
    ]
    with pytest.raises(FileNotFoundError, match="no version"):
        collect_diff()
    table = VersionedTable(spark, str(tmp_path))
    for rows in (old_rows, new_rows):
        table.overwrite(
            spark.createDataFrame(rows, ["feed_id", "pair", "wkcs", "alert"])
        )
    files_before = sorted(tmp_path.rglob("*"))
    assert collect_diff() == [
        (1, 2, "revised", 0.5, 0.6, False, False),
        (1, 3, "revised", 0.5, 0.5, False, True),
        (1, 4, "removed", 0.5, None, True, None),
        (2, 4, "added", None, 0.5, None, True),
    ]
    assert collect_diff(old=1) == []
    with pytest.raises(FileNotFoundError, match="not 2"):
        collect_diff(new=2)
    assert storage.alert_table_history(spark, {}, table=str(tmp_path)).count() == 2
    assert sorted(tmp_path.rglob("*")) == files_before
