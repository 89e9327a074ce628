"""Tests for streaming jobs: batch parity, restart recovery and late data handling."""

from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from driftscope.plans import messages, messages_sql, streams, streams_sql
from driftscope.sources.tables import SCHEMAS
from driftscope.streaming.runner import StreamOptions
from tests import brute_force
from tests.made_up import (
    make_edge_case_tables,
    payload,
    make_record_row,
    make_score_row,
    write_table,
)
from tests.support import (
    get_drift_tolerances,
    assert_frames_close,
    with_window_dates,
    to_pandas,
)

LIVE_TOPIC = "news-stream-live"


def send_live_message(source_dir: Path, offset: int, written: float) -> None:
    record = make_record_row(
        offset, payload(0, written, per_second=1000), offset, LIVE_TOPIC
    )
    write_table(source_dir / f"{offset}.parquet", "news_messages", [record])


def test_window_counts_are_between_on_time_and_total_counts(run, sql):
    bounds = sql(f"""
        WITH {messages_sql.LATENESS_CTE}
        SELECT window_start, window_end, msg_date, count(*) FILTER (NOT is_late) AS punctual, count(*) AS sent
        FROM judged WHERE topic = '{LIVE_TOPIC}' GROUP BY ALL""")
    counts = bounds.merge(
        run(streams.stream_window_counts), how="outer", validate="1:1"
    ).fillna({"article_count": 0})
    assert counts["article_count"].between(counts["punctual"], counts["sent"]).all()


def test_stream_drift_matches_batch_over_all_messages(run, sql, tables):
    valid_messages = sql(streams_sql.STREAM_INGEST).dropna(subset=["text", "msg_date"])
    embedded = valid_messages.assign(
        published_at=pd.to_datetime(valid_messages["msg_date"], utc=True),
        embedding=brute_force.embed(valid_messages["text"], tables),
    )
    scores = run(streams.stream_drift)
    expected = with_window_dates(
        brute_force.drift_series(brute_force.build_windows(embedded, min_docs=5), 20)
    )
    assert_frames_close(
        scores,
        expected.assign(alert=scores["wkcs"] > 2),
        **get_drift_tolerances(expected, 4),
    )


@pytest.mark.parametrize(
    ("job", "table", "time"),
    [
        (streams.stream_ingest, "news_messages", "broker_time"),
        (streams.stream_arrival_counts, "news_messages", "broker_time"),
        (streams.stream_drift, "news_messages", "broker_time"),
        (streams.stream_alerts, "score_log", "computed_at"),
        (streams.stream_centroid_drift, "article_vectors", "embedded_at"),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, results, awkward, tmp_path, job, table, time
):
    time_index = [column.split()[0] for column in SCHEMAS[table].split(",")].index(time)
    rows = make_edge_case_tables()[table]
    cutoff = sorted(row[time_index] for row in rows)[len(rows) * 2 // 3]
    options = StreamOptions(
        source=f"{tmp_path}/inbox",
        output=f"{tmp_path}/output",
        checkpoint=f"{tmp_path}/checkpoint",
    )

    write_table(
        tmp_path / "inbox" / "first.parquet",
        table,
        [row for row in rows if row[time_index] < cutoff],
    )
    job(spark, awkward, stream=options)
    # Delete the commit log to simulate a failure after the output was written, forcing Spark to replay the batch.
    for commit_file in (tmp_path / "checkpoint" / "query" / "commits").iterdir():
        commit_file.unlink()
    job(spark, awkward, stream=options)
    write_table(
        tmp_path / "inbox" / "second.parquet",
        table,
        [row for row in rows if row[time_index] >= cutoff],
    )
    assert_frames_close(
        to_pandas(job(spark, awkward, stream=options)), results(job, awkward)
    )


def test_closed_windows_drop_late_data_and_open_windows_keep_counting(spark, tmp_path):
    options = StreamOptions(source=f"{tmp_path}/inbox", output=f"{tmp_path}/output")
    for offset, event_day in enumerate([0, 100, 100, 0, 100]):
        send_live_message(tmp_path / "inbox", offset, event_day)
        counts = streams.stream_window_counts(spark, {}, stream=options)
    counts_by_date = (
        to_pandas(counts).groupby("msg_date")["article_count"].agg(list).to_dict()
    )
    assert counts_by_date == {date(2023, 3, 1): [1, 1], date(2023, 6, 9): [3, 3]}


def test_starting_from_latest_skips_only_backlog(spark, tmp_path):
    options = StreamOptions(source=f"{tmp_path}/inbox", output=f"{tmp_path}/output")
    for offset in range(2):
        send_live_message(tmp_path / "inbox", offset, written=offset)
        counts = streams.stream_window_counts(
            spark, {}, starting="latest", stream=options
        )
    assert set(to_pandas(counts)["msg_date"]) == {date(2023, 3, 2)}


def test_published_articles_are_ingested_with_processing_time_trigger(
    spark, awkward, tmp_path
):
    sent = to_pandas(
        messages.publish_articles(
            spark, awkward, broker=f"{tmp_path}/topics", topics=["news-stream"]
        )
    )
    options = StreamOptions(
        source=f"{tmp_path}/topics", trigger_seconds=0.5, run_seconds=8
    )
    received = to_pandas(streams.stream_ingest(spark, {}, stream=options))
    assert_frames_close(received.sort_values("msg_id"), sent[["msg_id", "text"]])
    for _, group in received.groupby("msg_date"):
        assert (
            group["partition_id"].nunique() == 1
            and group["event_time"].is_monotonic_increasing
        )


def test_alerts_are_independent_of_micro_batch_size(spark, results, awkward):
    alerts_df = streams.stream_alerts(
        spark, awkward, stream=StreamOptions(batch_limit=12)
    )
    assert_frames_close(to_pandas(alerts_df), results(streams.stream_alerts, awkward))


def test_state_for_consecutive_feed_ids_is_distributed_across_partitions(
    spark, tmp_path
):
    write_table(
        tmp_path / "inbox" / "scores.parquet",
        "score_log",
        [make_score_row(feed_id, 1, 0.5) for feed_id in range(63)],
    )
    streams.stream_alerts(
        spark,
        {},
        stream=StreamOptions(source=f"{tmp_path}/inbox", output=str(tmp_path)),
    )
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/stream_alerts_checkpoint/query"
    )
    partition_sizes = [
        size for _, size in state_df.groupBy("partition_id").count().collect()
    ]
    assert (
        sum(partition_sizes) == 63
        and len(partition_sizes) > min(spark.sparkContext.defaultParallelism, 63) / 2
    )
