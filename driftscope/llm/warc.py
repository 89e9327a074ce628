"""Read and write web archives as seekable Zstandard bundles of WARC records, with payload deduplication.

An archive is a directory containing ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record ID to its
bundle, frame and offset within the frame. Tasks write bundles in parallel and Spark commits the index. Readers
rely only on the index, so they never see orphaned files from failed or duplicate task attempts.

Bundle I/O uses PyArrow, which supports shared mounts, HDFS, S3, Google Cloud Storage and Azure.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, octet_length, sha1, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftscope.llm.batches import null_to_empty
from driftscope.llm.seekable import FrameReader, FrameWriter
from driftscope.llm.warc_records import RECORD_SCHEMA, format_record, parse_records
from driftscope.runtime import MOST_TASKS, materialize, store
from driftscope.sources.journal import FileSystemDirectory

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
_FRAMES_PER_TASK = 128
_BATCH_ROWS = 256

Row = dict[str, Any]


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive size and compression settings.

    ``frame_bytes`` is an uncompressed size and ``bundle_bytes`` is a compressed size. Payloads smaller than
    ``revisit_bytes`` are not deduplicated.
    """

    frame_bytes: int = 2**20
    bundle_bytes: int = 2**30
    level: int = 3
    revisit_bytes: int = 1000


def write_archive(
    pages_df: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    date: datetime | None = None,
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``, dated ``date`` (default: now).

    Among pages with the same payload, the one with the largest ID is written as a response and the rest as revisits.
    Rows tied for the largest ID are all responses, null IDs sort lowest, and duplicate rows produce duplicate
    records. Null ``html`` becomes an empty payload. An empty ``url`` reads back as null, and characters that are not
    valid in a URI read back percent-encoded. Other columns are ignored, and empty input produces an empty archive.
    """
    root_uri = FileSystemDirectory(pages_df.sparkSession, path).uri
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    index_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        for first_row in rows:
            yield pa.RecordBatch.from_pylist(
                _write_bundle(root_uri, chain([first_row], rows), layout, warc_date),
                index_schema,
            )

    _deduplicate_payloads(pages_df, layout.revisit_bytes).mapInArrow(
        write_partition, INDEX_SCHEMA
    ).write.parquet(f"{root_uri}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records in an archive. Revisits have a null ``payload`` and the original record ID in ``refers_to``.

    Work is partitioned by frame range, so multiple tasks can read a large bundle in parallel.
    """

    def read_frame_ranges(
        reader: FrameReader, range_starts: Iterable[Row]
    ) -> Iterator[bytes]:
        for start in range_starts:
            yield from map(
                reader.frame,
                range(
                    start["frame"], min(start["frame"] + _FRAMES_PER_TASK, len(reader))
                ),
            )

    range_starts_df = read_index(spark, path).where(
        f"offset = 0 AND frame % {_FRAMES_PER_TASK} = 0"
    )
    frame_ranges = store(range_starts_df.select("bundle", "frame"))
    n_tasks = min(max(frame_ranges.n_rows, 1), MOST_TASKS)
    return _read(
        frame_ranges.frame.repartitionByRange(n_tasks, "bundle", "frame"),
        path,
        read_frame_ranges,
    )


def fetch_records(record_ids_df: DataFrame, path: str) -> DataFrame:
    """Look up records by ``record_id``. Only the frames that contain a match are read, once each."""

    def extract_records(reader: FrameReader, entries: Iterable[Row]) -> Iterator[bytes]:
        for frame_index, frame_entries in groupby(entries, itemgetter("frame")):
            frame = reader.frame(frame_index)
            yield b"".join(
                frame[entry["offset"] : entry["offset"] + entry["length"]]
                for entry in frame_entries
            )

    distinct_ids = store(record_ids_df.select("record_id").distinct())
    entries_df = distinct_ids.attach(
        read_index(record_ids_df.sparkSession, path), ["record_id"], "left_semi"
    )
    return _read(entries_df.repartition("bundle", "frame"), path, extract_records)


def _deduplicate_payloads(pages_df: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` or a reference to the ``original``, matching duplicates by digest only."""
    payload = null_to_empty(pages_df["html"]).cast("binary")
    hashed_df = pages_df.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha1(payload).alias("payload_digest"),
        octet_length(payload).alias("n_bytes"),
    )
    candidates_df = materialize(
        hashed_df.where(col("n_bytes") >= revisit_bytes).drop("payload")
    )
    digests_df = candidates_df.groupBy("payload_digest").agg(
        expr("max(struct(page_id, url)) original"), expr("count(*) n")
    )
    duplicates_df = store(digests_df.where("n > 1")).attach_skewed(
        candidates_df, ["payload_digest"], col("n")
    )
    revisits = store(
        duplicates_df.where("page_id IS DISTINCT FROM original.page_id")
        .drop("n")
        .hint("rebalance")
    )

    join_key = struct("page_id", "payload_digest").alias("key")
    responses_df = revisits.view(revisits.frame.select(join_key)).attach(
        hashed_df.select("*", join_key), ["key"], "left_anti"
    )
    return responses_df.drop("key").unionByName(
        revisits.frame, allowMissingColumns=True
    )


def _write_bundle(
    root_uri: str, pages: Iterator[Row], layout: ArchiveLayout, warc_date: str
) -> list[Row]:
    """Write pages until the bundle is full, and return their index entries.

    The completed file is moved to a content-addressed name, so a retry overwrites it instead of creating a duplicate.
    """
    filesystem, bundle_dir = _resolve_bundle_dir(root_uri)
    filesystem.create_dir(bundle_dir)
    temp_path = f"{bundle_dir}/_{uuid.uuid4().hex}"
    entries = []
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        writer = FrameWriter(stream, layout.frame_bytes, layout.level)
        for page in pages:
            record_id, record = format_record(page, warc_date)
            frame_index, offset = writer.add(record)
            entries.append(
                dict(
                    record_id=record_id,
                    page_id=page["page_id"],
                    frame=frame_index,
                    offset=offset,
                    length=len(record),
                )
            )
            if stream.tell() >= layout.bundle_bytes:
                break
        bundle_name = f"{hashlib.sha1(writer.finish() + entries[0]['record_id'].encode()).hexdigest()}.warc.zst"
    filesystem.move(temp_path, f"{bundle_dir}/{bundle_name}")
    return [entry | {"bundle": bundle_name} for entry in entries]


def _read(
    entries_df: DataFrame,
    path: str,
    extract_fn: Callable[[FrameReader, Iterable[Row]], Iterable[bytes]],
) -> DataFrame:
    """Parse the records that ``extract_fn`` returns for the index entries, opening each bundle once per task."""
    root_uri = FileSystemDirectory(entries_df.sparkSession, path).uri
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, bundle_dir = _resolve_bundle_dir(root_uri)
        for bundle_name, bundle_entries in groupby(
            _iter_rows(batches), itemgetter("bundle")
        ):
            with filesystem.open_input_file(f"{bundle_dir}/{bundle_name}") as file:
                for raw_records in extract_fn(FrameReader(file), bundle_entries):
                    yield pa.RecordBatch.from_pylist(
                        list(parse_records(raw_records)), schema
                    )

    return entries_df.sortWithinPartitions("bundle", "frame").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _resolve_bundle_dir(root_uri: str) -> tuple[pafs.FileSystem, str]:
    scheme, path = f"{root_uri}/bundles".split(":", 1)
    if scheme == "file":
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
