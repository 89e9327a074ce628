"""Incremental updates to stored results, from a scheduled job or streaming micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, unix_micros

from driftscope.functions.numbers import finite_or_null, floor_div
from driftscope.functions.times import MICROS_PER_DAY
from driftscope.functions.vectors import EMBEDDING_DIM
from driftscope.operators.alerts import (
    FEED_KEYS,
    LiveRule,
    get_latest_records,
    series_alerts,
)
from driftscope.operators.comparisons import compare_selected_pairs, compare_consecutive
from driftscope.operators.drift import (
    DRIFT_METRICS,
    ScoringConfig,
    with_window_dates,
    round_scores,
    score,
)
from driftscope.operators.windows import Period, TimeSpan, WindowConfig, Windows
from driftscope.reporting import log_metrics
from driftscope.runtime import observe_metrics
from driftscope.sources.feed import LiveFeed
from driftscope.sources.journal import FileSystemDirectory
from driftscope.sources.tables import write_parquet
from driftscope.sources.versioned import VersionedTable

_VECTOR_COLUMNS = ("article_id", "published_at", "embedding")
_VECTOR_SCHEMA = "article_id long, published_at timestamp, embedding array<float>"
# Vectors are append-only, so a pair of windows with unchanged start times and sizes still contains the same rows.
_PAIR_KEYS = ["window_start", "next_window_start", "n_a", "n_b"]


def upsert_scores(table: VersionedTable, updates_df: DataFrame) -> None:
    """Upsert logged scores, keeping the latest row per feed and pair. Idempotent and independent of arrival order."""
    metrics = (finite_or_null(col(name)).alias(name) for name in DRIFT_METRICS)
    df = updates_df.select(
        *FEED_KEYS,
        "pair",
        "window_start",
        "window_end",
        "next_window_start",
        *metrics,
        "computed_at",
    )
    base = table.commits.last()
    table.commit(
        get_latest_records(table.read(base["number"]).unionByName(df) if base else df),
        base,
        "MERGE",
    )


class IncrementalDriftStore:
    """An append-only store of vectors, with a versioned table of scores for all its window pairs.

    ``postprocess`` transforms the full score series before it is committed, for example to add alerts. Vectors are
    partitioned by publication time step, then by load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_config: WindowConfig,
        scoring: ScoringConfig,
        postprocess: Callable[[DataFrame], DataFrame],
        width: int = EMBEDDING_DIM,
    ) -> None:
        self.spark = spark
        self.path = path
        self.rule = window_config
        self.scoring = scoring
        self.finish = postprocess
        self.width = width
        self._step_micros = window_config.step_days * MICROS_PER_DAY
        self.scores = VersionedTable(spark, f"{path}/scores")

    def add(self, vectors_df: DataFrame, load_id: int) -> None:
        """Store a load of valid vectors and rescore the affected pairs. Load IDs are sequential, starting at 0.

        Load n produces version n of the scores. A committed load is skipped, and an incomplete one is reprocessed.
        """
        base = self.scores.commits.last()
        settings = asdict(self.rule) | asdict(self.scoring) | {"width": self.width}
        if base and base["settings"] != settings:
            raise ValueError(
                f"the scores at {self.path} were made with other settings: {base['settings']}"
            )
        expected_load_id = base["number"] + 1 if base else 0
        if load_id < expected_load_id:
            return
        if load_id > expected_load_id:
            raise ValueError(
                f"load {expected_load_id} must be finished before load {load_id}"
            )

        windows = self._extend_windows(
            vectors_df, load_id, TimeSpan(**base["span"]) if base else TimeSpan()
        )
        pairs_df = compare_consecutive(windows).index.frame
        existing_df = (
            self.scores.read(base["number"]).select(*_PAIR_KEYS, *DRIFT_METRICS)
            if base
            else None
        )
        changed_df = (
            pairs_df.join(existing_df, _PAIR_KEYS, "left_anti") if base else pairs_df
        )
        comparisons = compare_selected_pairs(windows, changed_df, self._vectors)
        scores_df = score(comparisons, self.scoring)
        if base:
            scores_df = scores_df.unionByName(pairs_df.join(existing_df, _PAIR_KEYS))
        result_df = self.finish(scores_df.select("pair", *_PAIR_KEYS, *DRIFT_METRICS))
        metadata = {
            "n_rescored": comparisons.index.n_rows,
            "span": asdict(windows.span),
            "settings": settings,
        }
        commit = self.scores.commit(result_df, base, "MERGE", **metadata)
        log_metrics(
            "drift_refresh",
            load=load_id,
            n_pairs=commit["n_rows"],
            n_rescored=commit["n_rescored"],
        )

    def _extend_windows(
        self, vectors_df: DataFrame, load_id: int, previous_span: TimeSpan
    ) -> Windows:
        """Write a load and update the window sizes. Earlier loads are recounted only if the window boundaries shift."""
        step_col = floor_div(unix_micros("published_at"), self._step_micros).alias(
            "step"
        )
        load_df = vectors_df.select(
            *_VECTOR_COLUMNS, step_col, lit(load_id).alias("load")
        ).hint("rebalance", "step")
        load_df, observation = observe_metrics(
            load_df, TimeSpan.figures() | {"steps": collect_set("step")}
        )
        writer = (
            load_df.write.partitionBy("step", "load")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(f"{self.path}/vectors")
        span = previous_span.union(TimeSpan.from_figures(observation.get))

        if previous_span.n_rows and previous_span.first == span.first:
            stored_df = self._read(
                f"step={step}/load={load_id}" for step in observation.get["steps"]
            )
            combined_df = span.window_sizes(stored_df, self.rule).union(
                self._sizes(load_id - 1)
            )
            sizes_df = combined_df.groupBy("window_start").agg(
                F.sum("n_docs").alias("n_docs")
            )
        else:
            stored_df = self._vectors([(span.first, span.last + 1)])
            sizes_df = span.window_sizes(stored_df, self.rule)
        write_parquet(sizes_df, f"{self.path}/sizes/{load_id}")
        return Windows.from_sizes(stored_df, self.rule, span, self._sizes(load_id))

    def _vectors(self, periods: list[Period]) -> DataFrame:
        """Read the ``step`` partitions that overlap ``periods``. The rest are pruned without listing their files."""

        def overlaps_periods(partition_name: str) -> bool:
            step_start = int(partition_name.removeprefix("step=")) * self._step_micros
            return any(
                start < step_start + self._step_micros and step_start < end
                for start, end in periods
            )

        return self._read(
            filter(
                overlaps_periods,
                FileSystemDirectory(self.spark, f"{self.path}/vectors").names(),
            )
        )

    def _read(self, partitions: Iterable[str]) -> DataFrame:
        if paths := [f"{self.path}/vectors/{partition}" for partition in partitions]:
            return self.spark.read.schema(_VECTOR_SCHEMA).parquet(
                *paths, recursiveFileLookup=True
            )
        return self.spark.createDataFrame([], _VECTOR_SCHEMA)

    def _sizes(self, load_id: int) -> DataFrame:
        return self.spark.read.schema("window_start timestamp, n_docs long").parquet(
            f"{self.path}/sizes/{load_id}"
        )


def backfill_feed(
    feed: LiveFeed,
    windows: Windows,
    scoring: ScoringConfig,
    pairs_per_batch: int,
    rule: LiveRule = LiveRule(),
) -> None:
    """Score the feed's unpublished pairs in ordered batches, publishing each batch as it completes."""
    pairs_df = compare_consecutive(windows).index.frame
    key_exprs = (
        "unix_micros(window_start)",
        "unix_micros(next_window_start)",
        "n_a",
        "n_b",
    )
    pair_keys = sorted(map(tuple, pairs_df.selectExpr(*key_exprs).collect()))
    settings = {
        "windows": asdict(windows.rule),
        "scoring": asdict(scoring),
        "alerts": asdict(rule),
    }
    total_pairs = len(pair_keys)
    for pairs_done in range(
        feed.announce(pair_keys, settings), total_pairs, pairs_per_batch
    ):
        last_pair = min(pairs_done + pairs_per_batch, total_pairs)
        comparisons = compare_selected_pairs(
            windows, pairs_df.where(col("pair").between(pairs_done + 1, last_pair))
        )
        new_scores_df = with_window_dates(round_scores(score(comparisons, scoring)))
        baseline_df = (
            feed.read()
            .where(col("pair") > pairs_done - rule.baseline)
            .select("pair", "wkcs")
        )
        decisions_df = series_alerts(
            new_scores_df.unionByName(baseline_df, allowMissingColumns=True), rule
        )
        feed.publish(decisions_df.where(col("pair") > pairs_done), last_pair)
