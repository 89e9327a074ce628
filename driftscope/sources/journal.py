"""Small, sequentially numbered records written atomically to a directory on any Hadoop file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class FileSystemDirectory:
    """Hadoop file system operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, as Spark resolves it."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, skipping hidden ones as Spark does. Empty if the directory is missing."""
        entries = (
            self._system.listStatus(self._path)
            if self._system.exists(self._path)
            else []
        )
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName())[0] not in "._"
        )

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._child(f"_{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, target_path):
            raise FileExistsError(f"another writer made {target_path.toString()} first")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._system.setTimes(self._child(name), epoch_millis, -1)
        if (
            self._system.getFileStatus(self._child(name)).getModificationTime()
            != epoch_millis
        ):
            raise OSError(
                f"the file system of {self._path.toString()} cannot set modification times"
            )

    def _child(self, name: str) -> Any:
        return self._new_path(self._path, name)


class Journal:
    """A single-writer, append-only log of JSON records, each with a zero-based ``number`` and a ``time``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._folder = FileSystemDirectory(spark, path)

    def get(self, number: int) -> dict[str, Any]:
        return json.loads(self._folder.read(_file_name(number)))

    def last(self) -> dict[str, Any] | None:
        """Return the latest record, or None if the journal is empty.

        Uses binary search because a stream's journal soon grows too large to list on every batch.
        """

        def is_missing(number: int) -> bool:
            return not self._folder.has(_file_name(number))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        count = bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing)
        return self.get(count - 1) if count else None

    def append(self, previous: dict[str, Any] | None, **fields: Any) -> dict[str, Any]:
        """Append a record after ``previous``. Fails if another record has been appended in the meantime."""
        now = datetime.now(UTC).isoformat(timespec="microseconds")
        number, timestamp = (
            (previous["number"] + 1, max(now, previous["time"]))
            if previous
            else (0, now)
        )
        record = fields | {"number": number, "time": timestamp}
        self._folder.create(_file_name(number), json.dumps(record).encode())
        return record

    def read(self, fields_ddl: str) -> DataFrame:
        """Read all records with ``number``, ``time`` and the columns declared in ``fields_ddl``."""
        return read_folder_or_empty(
            self.spark, self.path, f"number long, time timestamp, {fields_ddl}", "json"
        )


def read_folder_or_empty(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read an incrementally written directory, or return an empty DataFrame before the first write."""
    if not FileSystemDirectory(spark, path).names():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(file_format).load(path)


def _file_name(number: int) -> str:
    return f"{number:012d}.json"
