"""Versioned result tables with atomic commits and full version history."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftscope.sources.journal import Journal
from driftscope.sources.tables import write_parquet


class VersionedTable:
    """Stores each version in its own Parquet directory, which becomes visible once committed to the journal.

    An interrupted write leaves orphan files that are invisible to readers. Files are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.commits = Journal(spark, f"{path}/commits")

    def overwrite(self, df: DataFrame) -> dict[str, Any]:
        """Commit ``df`` as the next version."""
        return self.commit(df, self.commits.last(), "WRITE")

    def commit(
        self,
        df: DataFrame,
        base: dict[str, Any] | None,
        operation: str,
        **metadata: Any,
    ) -> dict[str, Any]:
        """Commit ``df`` as the version after the ``base`` commit. Fails if another writer has committed first."""
        data_dir = f"data/{uuid.uuid4().hex}"
        n_rows = write_parquet(df, f"{self.path}/{data_dir}")["n_rows"]
        schema = df.schema.jsonValue()
        return self.commits.append(
            base,
            operation=operation,
            n_rows=n_rows,
            folder=data_dir,
            schema=schema,
            **metadata,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        commit = self.commits.last()
        if commit is None:
            raise FileNotFoundError(f"the table at {self.path} has no version yet")
        if version is not None:
            if not 0 <= version <= commit["number"]:
                raise FileNotFoundError(
                    f"the table at {self.path} has versions 0 to {commit['number']}, not {version}"
                )
            commit = self.commits.get(version)
        return self.spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            f"{self.path}/{commit['folder']}"
        )

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if nothing has been committed yet."""
        return (
            self.read()
            if self.commits.last()
            else self.spark.createDataFrame([], schema)
        )

    def history(self) -> DataFrame:
        commits_df = self.commits.read("operation string, n_rows long")
        return commits_df.selectExpr(
            "number AS version", "time AS committed_at", "operation", "n_rows"
        )


class DeltaTable:
    """Delta Lake implementation of ``overwrite``, ``read`` and ``history``. The session needs the Delta package."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def overwrite(self, df: DataFrame) -> None:
        df.write.format("delta").mode("overwrite").option(
            "overwriteSchema", "true"
        ).save(self.path)

    def read(self, version: int | None = None) -> DataFrame:
        options = {} if version is None else {"versionAsOf": version}
        return self.spark.read.format("delta").options(**options).load(self.path)

    def history(self) -> DataFrame:
        commits_df = self.spark.sql(
            f"DESCRIBE HISTORY delta.`{self.path.replace('`', '``')}`"
        )
        n_rows_expr = "bigint(operationMetrics.numOutputRows) AS n_rows"
        return commits_df.selectExpr(
            "version", "timestamp AS committed_at", "operation", n_rows_expr
        )


TABLE_FORMATS = {"parquet": VersionedTable, "delta": DeltaTable}
