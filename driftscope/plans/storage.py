"""Jobs that keep stored results up to date as new input arrives."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from driftscope.functions.times import parse_time_literal
from driftscope.operators.alerts import (
    FEED_KEYS,
    AdaptiveRule,
    get_current_scores,
    feed_alerts,
    series_alerts,
)
from driftscope.operators.drift import FIRST_AXIS_SCORING, ScoringConfig
from driftscope.operators.reports import diff_alerts
from driftscope.operators.windows import WindowConfig, filter_valid_vectors
from driftscope.plans.common import vector_width, read_vector_windows
from driftscope.reporting import log_metrics
from driftscope.runtime import resolve_output_path
from driftscope.sources.feed import LiveFeed
from driftscope.sources.tables import Inputs, read_score_log, read_table
from driftscope.sources.versioned import TABLE_FORMATS, DeltaTable, VersionedTable
from driftscope.streaming.incremental import (
    IncrementalDriftStore,
    backfill_feed,
    upsert_scores,
)

EARLIER_RUNS = ("2023-10-01",)
DELIVERY_CUTS = ("2023-07-01", "2024-01-01")


def alert_table_snapshot(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    earlier_runs: Sequence[str] = EARLIER_RUNS,
    table_format: str = "parquet",
) -> DataFrame:
    """Write an alert table version for each earlier run and for the current run, and return the latest snapshot.

    An earlier run includes only scores logged before its timestamp. ``table_format`` is ``parquet`` or ``delta``.
    """
    latest_df = _publish_alerts(
        spark, inputs, output, earlier_runs, table_format
    ).read()
    log_metrics("alert_table_snapshot", n_rows=latest_df.count())
    return latest_df


def alert_table_history(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    earlier_runs: Sequence[str] = EARLIER_RUNS,
    table_format: str = "parquet",
    table: str | None = None,
) -> DataFrame:
    """Return the version history of the alert table for auditing.

    If ``table`` is given, it is read without modification. Otherwise, a version is first written for each earlier
    run and for the current run.
    """
    if table is not None:
        return TABLE_FORMATS[table_format](spark, table).history()
    return _publish_alerts(spark, inputs, output, earlier_runs, table_format).history()


def alert_version_diff(
    spark: SparkSession,
    inputs: Inputs,
    *,
    table: str,
    old: int = 0,
    new: int | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Return the scores and alerts added, removed or revised between two versions of a published ``table``.

    ``new`` defaults to the latest version. A changed alert flag counts as a revision even if the score is unchanged.
    The table is not modified, and a missing table or version raises an error. Logs the version history and the row
    counts of both versions.
    """
    alert_table = TABLE_FORMATS[table_format](spark, table)
    old_df = alert_table.read(old)
    new_df = alert_table.read(new)
    history = [
        version.asDict()
        for version in alert_table.history().orderBy("version").collect()
    ]
    log_metrics(
        "alert_version_diff",
        history=history,
        n_old=old_df.count(),
        n_new=new_df.count(),
    )
    return diff_alerts(old_df, new_df)


def score_upsert(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    cuts: Sequence[str] = DELIVERY_CUTS,
) -> DataFrame:
    """Upsert the score log into a table of the latest score per pair, in batches split at the ``cuts`` timestamps.

    The latest record replaces the entire row, with non-finite metrics stored as null. Each batch creates a table
    version. Upserts are idempotent and independent of batch order.
    """
    table = VersionedTable(spark, resolve_output_path(spark, output, "latest_scores"))
    for batch_df in _split_by_time(read_score_log(spark, inputs), "computed_at", cuts):
        upsert_scores(table, batch_df)
    return table.read()


def incremental_drift_refresh(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    cuts: Sequence[str] = DELIVERY_CUTS,
    window: WindowConfig = WindowConfig(),
    alert: AdaptiveRule = AdaptiveRule(),
) -> DataFrame:
    """Load vectors incrementally, rescore only the affected pairs, and return the table snapshot after each batch.

    Batches are split on ``embedded_at`` at the ``cuts`` timestamps. Every version matches a full first-axis
    recomputation with adaptive alerts. A rerun with the same ``output`` skips completed batches and retries an
    incomplete one.
    """

    def with_alerts(scores_df: DataFrame) -> DataFrame:
        return series_alerts(scores_df, alert)

    embedding_dim = vector_width(spark)
    drift_store = IncrementalDriftStore(
        spark,
        resolve_output_path(spark, output, "drift_ledger"),
        window,
        FIRST_AXIS_SCORING,
        with_alerts,
        embedding_dim,
    )
    snapshots = []
    for batch_id, batch_df in enumerate(
        _split_by_time(
            read_table(spark, inputs, "article_vectors"), "embedded_at", cuts
        )
    ):
        drift_store.add(filter_valid_vectors(batch_df, embedding_dim), batch_id)
        snapshots.append(
            drift_store.scores.read(batch_id).withColumn("load_no", lit(batch_id + 1))
        )
    return reduce(DataFrame.union, snapshots).select(
        "load_no",
        "pair",
        "window_start",
        "next_window_start",
        "n_a",
        "n_b",
        "wkcs",
        "alert",
    )


def live_drift_feed(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    axes: int = 30,
    pairs_per_step: int = 16,
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Score window pairs in order and publish them with live alerts to a feed that is readable during the run.

    The feed contains JSON records, a separate list of alerts, and the run status. A restart resumes from the first
    missing pair, and fails if the input or settings no longer produce the pairs already published.
    """
    path = resolve_output_path(spark, output, "live_feed")
    feed = LiveFeed(spark, path)
    backfill_feed(
        feed,
        read_vector_windows(spark, inputs, window),
        ScoringConfig(axes),
        pairs_per_step,
    )
    log_metrics("live_drift_feed", **feed.status(), path=path)
    return feed.read()


def _publish_alerts(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None,
    earlier_runs: Sequence[str],
    table_format: str,
) -> VersionedTable | DeltaTable:
    table = TABLE_FORMATS[table_format](
        spark, resolve_output_path(spark, output, "alert_table")
    )
    score_log_df = read_score_log(spark, inputs)
    for as_of_df in [
        *(
            score_log_df.where(col("computed_at") < parse_time_literal(time))
            for time in earlier_runs
        ),
        score_log_df,
    ]:
        alerts_df = feed_alerts(get_current_scores(as_of_df), AdaptiveRule())
        table.overwrite(
            alerts_df.select(*FEED_KEYS, "pair", "window_start", "wkcs", "alert")
        )
    return table


def _split_by_time(df: DataFrame, time: str, cuts: Sequence[str]) -> list[DataFrame]:
    """Split ``df`` at ``cuts`` into half-open ranges of the ``time`` column. The first and last are unbounded."""
    boundary_conditions = [
        lit(True),
        *(col(time) >= parse_time_literal(cutoff) for cutoff in cuts),
        lit(False),
    ]
    return [
        df.where(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(boundary_conditions)
    ]
