"""Jobs that produce alerts with topic attribution from raw articles, a saved run or a live feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, when

from driftscope.operators.alerts import AdaptiveRule, series_alerts
from driftscope.operators.attribution import listed_topics
from driftscope.operators.comparisons import compare_consecutive, compare_stored_windows
from driftscope.operators.drift import with_window_dates, round_scores, score
from driftscope.operators.sampling import SEED
from driftscope.operators.topics import TOPICS, centred_topics
from driftscope.operators.windows import WindowConfig
from driftscope.plans.common import (
    SERIES_SCHEMA,
    NeuralModel,
    score_topics_with_keywords,
    build_embedded_windows,
)
from driftscope.plans.topics import drift_attribution
from driftscope.reporting import log_metrics
from driftscope.runtime import materialize, resolve_output_path, store
from driftscope.sources.feed import LiveFeed
from driftscope.sources.tables import Inputs, read_csv, write_csv
from driftscope.sources.versioned import VersionedTable
from driftscope.sources.window_store import read_windows, write_windows
from driftscope.streaming.monitor import STATE_SCHEMA, FeedMonitor
from driftscope.streaming.runner import StreamJob, StreamOptions


def corpus_alert_briefing(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    saved_run: str | None = None,
    pairs: Sequence[int] | None = None,
    size_days: int = 14,
    step_days: int = 7,
    baseline: int = 8,
    multiplier: float = 3.0,
    n_topics: int = TOPICS,
    seed: int = SEED,
    neural: NeuralModel = NeuralModel(),
) -> DataFrame:
    """Generate alerts with topic attribution from raw articles, using the same window and alert settings throughout.

    Returns one row per pair. Alerting pairs, or the given ``pairs``, also include topic centroids, scores, keywords
    and the top driver. Per-window embeddings, scores and alerts are written to ``output``.

    ``saved_run`` is the output directory of an earlier run. If set, its windows, embeddings and scores are reused
    unchanged, so trying other alert settings or pairs does not recompute them.
    """
    rule = AdaptiveRule(baseline, multiplier)
    folder = output or resolve_output_path(spark, None, "briefing")
    if saved_run is None:
        _embed_and_score(
            spark, inputs, folder, WindowConfig(size_days, step_days), neural
        )
    run_dir = saved_run or folder
    scores = read_csv(
        spark,
        f"{run_dir}/drift_scores.csv",
        f"{SERIES_SCHEMA}, n_a long, n_b long, wkcs double",
    )
    alerts = store(
        series_alerts(scores, rule),
        alerting=collect_set(when(col("alert"), col("pair"))),
    )
    write_csv(alerts.frame, f"{folder}/drift_alerts.csv")
    alerting_pairs = sorted(alerts.figures["alerting"])
    log_metrics(
        "corpus_alert_briefing",
        n_pairs=alerts.n_rows,
        alerting=alerting_pairs,
        path=folder,
    )

    selected_pairs = alerting_pairs if pairs is None else list(pairs)
    members = read_windows(
        spark,
        f"{run_dir}/window_embeddings",
        [*selected_pairs, *(pair + 1 for pair in selected_pairs)],
    )
    assignments, centroids = centred_topics(
        compare_stored_windows(members).where(col("pair").isin(selected_pairs)),
        n_topics,
        seed,
    )
    topics = listed_topics(
        centroids, score_topics_with_keywords(assignments, "topic_id", inputs)
    )
    series = with_window_dates(alerts.frame).select(
        "pair", "window_start", "next_window_start", "n_a", "n_b", "wkcs", "alert"
    )
    return series.join(topics, "pair", "left")


def live_feed_monitor(
    spark: SparkSession,
    inputs: Inputs,
    *,
    feed: str,
    output: str | None = None,
    seed: int = SEED,
    poll_seconds: float = 1.0,
    run_seconds: float | None = None,
) -> DataFrame:
    """Monitor the ``feed`` that a ``live_drift_feed`` job is writing, and attribute each alert to a topic.

    The monitor waits for the feed to start and stops once it is complete; either wait times out after
    ``run_seconds``. After each micro-batch it logs the status, the alerts so far and the last ten pairs, and saves
    its state as one row per pair. Rerunning with the same ``output`` resumes from that state.
    """
    source = LiveFeed(spark, feed)

    def get_top_drivers(pairs: list[int]) -> DataFrame:
        window_config = WindowConfig(**source.status()["settings"]["windows"])
        attribution_df = drift_attribution(
            spark, inputs, pairs=pairs, seed=seed, window=window_config
        )
        return attribution_df.where("topic_rank = 1").selectExpr(
            "pair", "topic_words AS top_driver"
        )

    options = StreamOptions(
        output=output, trigger_seconds=poll_seconds, run_seconds=run_seconds
    )
    job = StreamJob(spark, inputs, "live_feed_monitor", options)
    monitor = FeedMonitor(source, VersionedTable(spark, job.output), get_top_drivers)
    if monitor.await_start(poll_seconds, run_seconds):
        writer = source.updates().writeStream.foreachBatch(
            lambda batch_df, _batch_id: monitor.advance(batch_df)
        )
        job.run(writer, until=monitor.is_finished)
    return monitor.state.read_or_empty(STATE_SCHEMA)


def _embed_and_score(
    spark: SparkSession,
    inputs: Inputs,
    folder: str,
    rule: WindowConfig,
    neural: NeuralModel,
) -> None:
    windows = build_embedded_windows(spark, inputs, neural, rule)
    windows = windows.with_docs(materialize(windows.docs))
    n_vectors = write_windows(windows.members, f"{folder}/window_embeddings")
    write_csv(
        materialize(round_scores(score(compare_consecutive(windows)))).orderBy("pair"),
        f"{folder}/drift_scores.csv",
    )
    log_metrics(
        "corpus_alert_briefing", n_articles=windows.span.n_rows, n_vectors=n_vectors
    )
