"""Tests for table I/O, partition pruning, predicate pushdown and broker sources."""

import pytest

from driftscope.operators.messages import decode
from driftscope.plans import alerts, corpus, drift
from driftscope.sources.brokers import (
    RECORD_SCHEMA,
    FolderBroker,
    KafkaBroker,
    from_kafka,
    open_broker,
)
from driftscope.sources.tables import read_csv, read_table, write_csv
from driftscope.sources.window_store import read_windows, write_windows
from tests import brute_force
from tests.made_up import day
from tests.support import assert_frames_close, get_physical_plan, to_pandas


def test_alerts_match_for_csv_and_parquet_input(
    spark, results, awkward, tmp_path, reports
):
    score_log_df = read_table(spark, awkward, "score_log")
    write_csv(
        score_log_df.select(*reversed(score_log_df.columns)), f"{tmp_path}/log.csv"
    )
    result = alerts.adaptive_alerts(
        spark, {"score_log": f"{tmp_path}/log.csv"}, output=str(tmp_path)
    )
    expected = results(alerts.adaptive_alerts, awkward)
    assert to_pandas(result).equals(expected)
    assert to_pandas(
        read_csv(spark, f"{tmp_path}/adaptive_alerts.csv", result.schema)
    ).equals(expected)
    assert reports("adaptive_alerts")[0]["n_alerts"] == expected["alert"].sum()


def test_adaptive_alerts_accepts_drift_scores_csv(spark, awkward, tmp_path):
    scores = to_pandas(drift.drift_scores(spark, awkward, output=str(tmp_path)))
    actual = to_pandas(
        alerts.adaptive_alerts(spark, {"score_log": f"{tmp_path}/drift_scores.csv"})
    )
    assert_frames_close(
        actual,
        scores[["pair", "wkcs"]].assign(
            feed_id=0, alert=brute_force.adaptive_alerts(scores["wkcs"])
        ),
    )


def test_missing_table_error_includes_table_name(spark):
    with pytest.raises(ValueError, match="known_events"):
        read_table(spark, {"score_log": "somewhere"}, "known_events")


def test_window_store_prunes_partitions_and_overwrite_removes_stale_windows(
    spark, awkward, tmp_path
):
    windows_df = corpus.embed_windows(spark, awkward)
    path = f"{tmp_path}/store"
    write_windows(windows_df, path)
    write_windows(windows_df.where("window_id <= 4"), path)
    assert sorted(
        partition_dir.name for partition_dir in (tmp_path / "store").glob("window_id=*")
    ) == [f"window_id={i}" for i in range(1, 5)]
    # Corrupt window 1 so that reading windows 2 and 3 succeeds only if its partition is never opened.
    next((tmp_path / "store" / "window_id=1").glob("*.parquet")).write_bytes(
        b"not parquet"
    )
    assert_frames_close(
        to_pandas(read_windows(spark, path, [2, 3])),
        to_pandas(windows_df.where("window_id IN (2, 3)")),
    )
    assert to_pandas(corpus.stored_window_drift(spark, {}, store=path, pair=2))[
        "pair"
    ].tolist() == [2]


def test_time_slices_push_down_filter_and_have_no_gaps_or_overlap(
    spark, awkward, reports
):
    cutoff = "2023-03-31T22:30:05"
    before_df, after_df = (
        corpus.time_slice(spark, awkward, start=start, end=end)
        for start, end in (("2000-01-01", cutoff), (cutoff, "2100-01-01"))
    )
    assert "GreaterThanOrEqual(published" in get_physical_plan(before_df)
    assert to_pandas(before_df.union(after_df)).equals(
        to_pandas(corpus.corpus_clean(spark, awkward))
    )
    (counts,) = reports("corpus_clean")
    assert counts["n_kept"] == before_df.count() + after_df.count()
    assert (
        counts["n_kept"] + counts["n_dropped"]
        == read_table(spark, awkward, "articles").count()
    )


def test_from_kafka_matches_record_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records = from_kafka(
        spark.createDataFrame(
            [(None, b'{"id": 5}', "news-stream", 1, 9, day(0))], schema
        )
    )
    assert records.dtypes == spark.createDataFrame([], RECORD_SCHEMA).dtypes
    assert decode(records).select("partition_id", "msg_offset", "msg_id").first() == (
        1,
        9,
        5,
    )


def test_open_broker_selects_implementation_by_uri_scheme(spark):
    assert open_broker(spark, "kafka://one:9092,two:9092", 200) == KafkaBroker(
        spark, "one:9092,two:9092", 200
    )
    assert open_broker(spark, "hdfs:///topics") == FolderBroker(spark, "hdfs:///topics")
