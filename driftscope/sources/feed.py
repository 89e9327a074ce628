"""JSON feed that publishes the results and progress of a scoring run to monitors."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, greatest, lit

from driftscope.sources.journal import Journal, read_folder_or_empty

SCHEMA = (
    "pair long, window_start date, next_window_start date, wasserstein double, kl_divergence double, wkcs double, "
    "threshold double, alert boolean, computed_at timestamp"
)
COLUMNS = [field.split()[0] for field in SCHEMA.split(",")]


class LiveFeed:
    """Stores JSON records under ``pairs``, partitioned by batch and alert flag, and a journal under ``status``.

    A batch is published once its status record is committed. A restart overwrites only an unpublished batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self._pairs = spark, f"{path}/pairs"
        self._journal = Journal(spark, f"{path}/status")
        self._identities, self._settings = [], {}

    def status(self) -> dict[str, Any] | None:
        """Return the latest ``status``, ``pairs_done``, ``total_pairs`` and ``time``, or None if no run has started."""
        return self._journal.last()

    def announce(self, pair_keys: Sequence[tuple], settings: dict[str, Any]) -> int:
        """Record the start of a run over the given pairs and return the number already published.

        Published pairs are immutable because monitors have acted on them. A run that would change one is rejected.
        """
        latest, self._identities, self._settings = self.status(), pair_keys, settings
        pairs_done = latest["pairs_done"] if latest else 0
        if pairs_done and (latest.get("settings"), latest.get("digest")) != (
            settings,
            self._digest(pairs_done),
        ):
            raise ValueError(
                f"the pairs at {self._pairs} were made from other windows or settings; start a new feed"
            )
        return self._record(latest, pairs_done, len(pair_keys))

    def publish(self, pairs_df: DataFrame, pairs_done: int) -> None:
        """Publish the next batch of pairs, up to pair number ``pairs_done``, with a ``computed_at`` timestamp."""
        latest = self.status()
        now = greatest(current_timestamp(), lit(latest["time"]).cast("timestamp"))
        df = pairs_df.withColumn("computed_at", now).select(
            *COLUMNS, expr("if(alert, 'alerts', 'normal') AS list")
        )
        writer = (
            df.sortWithinPartitions("list", "pair")
            .write.partitionBy("list")
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "static").json(
            f"{self._pairs}/after={latest['pairs_done']}"
        )
        self._record(latest, pairs_done, latest["total_pairs"])

    def updates(self) -> DataFrame:
        """Return the status records as a stream. The feed must already have started."""
        return self.spark.readStream.schema(
            "number long, pairs_done long, total_pairs long"
        ).json(self._journal.path)

    def read(self) -> DataFrame:
        return self._published().select(*COLUMNS)

    def alerts(self) -> DataFrame:
        return self._published().where("list = 'alerts'").select(*COLUMNS)

    def _published(self) -> DataFrame:
        latest = self.status()
        pairs_df = read_folder_or_empty(
            self.spark, self._pairs, f"{SCHEMA}, after long, list string", "json"
        )
        return pairs_df.where(col("after") < (latest["pairs_done"] if latest else 0))

    def _record(
        self, previous: dict[str, Any] | None, pairs_done: int, total_pairs: int
    ) -> int:
        status = "complete" if pairs_done >= total_pairs else "running"
        provenance = {"settings": self._settings, "digest": self._digest(pairs_done)}
        self._journal.append(
            previous,
            status=status,
            pairs_done=pairs_done,
            total_pairs=total_pairs,
            **provenance,
        )
        return pairs_done

    def _digest(self, n_pairs: int) -> str:
        return hashlib.sha256(
            json.dumps(self._identities[:n_pairs]).encode()
        ).hexdigest()
