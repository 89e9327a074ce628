"""Read-only monitoring of a live feed from a separate job."""

import json
import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from driftscope.operators.attribution import NO_TOPICS
from driftscope.reporting import log_metrics
from driftscope.runtime import store
from driftscope.sources.feed import LiveFeed
from driftscope.sources.versioned import VersionedTable

STATE_SCHEMA = (
    "pair long, window_start date, next_window_start date, wkcs double, threshold double, alert boolean, "
    "total_pairs long, status string, n_alerts long, last_updated timestamp, top_driver string"
)
RECENT_PAIRS = 10


class FeedMonitor:
    """Maintains one row per published pair in ``state`` and records progress in each version's commit metadata.

    ``explain`` returns the ``top_driver`` for each given pair that has one. A feed has only one row per time window,
    so it is sorted in a single partition.
    """

    def __init__(
        self,
        feed: LiveFeed,
        state: VersionedTable,
        explain: Callable[[list[int]], DataFrame],
    ) -> None:
        self.feed = feed
        self.state = state
        self.explain = explain

    def await_start(self, poll_seconds: float, timeout_seconds: float | None) -> bool:
        """Poll for the feed's first status record and return whether it arrived before the timeout."""
        deadline = time.monotonic() + (
            math.inf if timeout_seconds is None else timeout_seconds
        )
        while (
            not (started := self.feed.status() is not None)
            and time.monotonic() < deadline
        ):
            time.sleep(poll_seconds)
        return started

    def is_finished(self) -> bool:
        last_commit = self.state.commits.last()
        status = self.feed.status()
        return (
            bool(last_commit)
            and status["status"] == "complete"
            and last_commit["update"] == status["number"]
        )

    def advance(self, updates_df: DataFrame) -> None:
        """Merge the pairs published by a batch of status records into ``state``. Replaying a batch is a no-op."""
        update = updates_df.orderBy(desc("number")).first()
        base = self.state.commits.last()
        if update is None or base and base["update"] >= update.number:
            return
        new_df = self._explained(
            base["pairs_done"] + 1 if base else 1, update.pairs_done
        )
        state_df = self.state.read_or_empty(STATE_SCHEMA)
        progress_cols = {
            "total_pairs": lit(update.total_pairs).cast("long"),
            "status": when(col("pair") == update.total_pairs, "complete").otherwise(
                "running"
            ),
            "n_alerts": count_if("alert").over(Window.orderBy("pair")),
        }
        is_recent = col("pair") > update.pairs_done - RECENT_PAIRS
        recent_pair = when(is_recent, struct("pair", "wkcs", "threshold", "alert"))
        materialized = store(
            state_df.unionByName(new_df, allowMissingColumns=True)
            .withColumns(progress_cols)
            .select(state_df.columns),
            alerts=sort_array(collect_list(when(col("alert"), col("pair")))),
            recent=to_json(sort_array(collect_list(recent_pair))),
        )
        metadata = {
            "status": (
                "complete" if update.pairs_done >= update.total_pairs else "running"
            ),
            "pairs_done": update.pairs_done,
            "total_pairs": update.total_pairs,
            "alerts": list(materialized.figures["alerts"]),
            "recent": json.loads(materialized.figures["recent"]),
        }
        self.state.commit(
            materialized.frame, base, "MERGE", update=update.number, **metadata
        )
        log_metrics("live_feed_monitor", **metadata)

    def _explained(self, first_pair: int, last_pair: int) -> DataFrame:
        published_df = self.feed.read().withColumnRenamed("computed_at", "last_updated")
        pairs_df = published_df.where(col("pair").between(first_pair, last_pair))
        if alert_pairs := [
            row.pair for row in pairs_df.where("alert").select("pair").collect()
        ]:
            top_driver = when(col("alert"), coalesce("top_driver", lit(NO_TOPICS)))
            return pairs_df.join(self.explain(alert_pairs), "pair", "left").withColumn(
                "top_driver", top_driver
            )
        return pairs_df
