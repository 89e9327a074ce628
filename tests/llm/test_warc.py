import io
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException

from driftscope import runtime
from driftscope.llm import queries_sql
from driftscope.llm.queries import archive_round_trip, read_input
from driftscope.llm.seekable import FrameReader, FrameWriter
from driftscope.llm.warc import (
    ArchiveLayout,
    fetch_records,
    read_archive,
    read_index,
    write_archive,
)
from driftscope.llm.warc_records import parse_records
from tests.llm.made_up import read_rows, collect_rows, to_multiset


@pytest.fixture(scope="module")
def archive(spark, given, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("an archive") / "warc")
    write_archive(
        read_input(spark, given, "pages"),
        archive_dir,
        ArchiveLayout(frame_bytes=5000, bundle_bytes=400_000),
    )
    return archive_dir


def test_round_trip_matches_sql(spark, corpus, corpus_sql):
    assert to_multiset(collect_rows(archive_round_trip(spark, corpus))) == to_multiset(
        corpus_sql(queries_sql.ARCHIVE_ROUND_TRIP)
    )


def test_revisit_records_are_unchanged_with_broadcast_disabled(spark, odd, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(runtime, "HOT_KEY_ROWS", 2)
    revisits = (
        archive_round_trip(spark, odd)
        .where("record_type = 'revisit'")
        .orderBy("page_id")
        .collect()
    )
    assert [(row.page_id, row.refers_to) for row in revisits] == [
        (None, 10),
        (0, 10),
        (0, 10),
        (1, 10),
        (4, 5),
    ]


def test_read_archive_preserves_page_bytes_and_ignores_orphaned_files(
    spark, given, archive
):
    Path(archive, "bundles", "_left-by-a-lost-executor").write_bytes(b"half a bundle")
    expected = [
        row | {"payload": row["html"].encode()} for row in read_rows(given, "pages")
    ]
    columns = "page_id", "url", "payload"
    assert to_multiset(
        collect_rows(read_archive(spark, archive)), *columns
    ) == to_multiset(expected, *columns)


def test_bundles_are_readable_by_standard_zstd_decoder(spark, archive):
    bundle_paths = sorted(Path(archive, "bundles").glob("*.warc.zst"))
    streams = (
        zstandard.ZstdDecompressor().stream_reader(
            path.read_bytes(), read_across_frames=True
        )
        for path in bundle_paths
    )
    records = [
        record for stream in streams for record in parse_records(stream.readall())
    ]
    assert len(bundle_paths) > 1
    assert to_multiset(records, "record_id", "page_id") == to_multiset(
        collect_rows(read_index(spark, archive)), "record_id", "page_id"
    )


def test_fetches_records_by_frame_and_offset(spark, archive):
    index_df = read_index(spark, archive).where("offset > 0 OR page_id = 7")
    expected = collect_rows(
        read_archive(spark, archive).join(index_df, "record_id", "left_semi")
    )
    assert len(expected) > 1
    assert to_multiset(collect_rows(fetch_records(index_df, archive))) == to_multiset(
        expected
    )


def test_write_archive_fails_if_archive_exists(spark, given, archive):
    with pytest.raises(AnalysisException):
        write_archive(read_input(spark, given, "pages"), archive)


def test_corruption_is_detected_and_isolated_to_one_frame():
    stream = io.BytesIO()
    writer = FrameWriter(stream, frame_bytes=10, level=3)
    assert [
        writer.add(record) for record in (b"first", b"next", b"longer than a frame")
    ] == [(0, 0), (0, 5), (1, 0)]
    writer.finish()
    # Deliberately corrupt the first frame.
    reader = FrameReader(io.BytesIO(stream.getvalue().replace(b"first", b"frost")))
    assert reader.frame(1) == b"longer than a frame"
    with pytest.raises(ValueError, match="frame 0"):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(stream.getvalue()[:-1]))
