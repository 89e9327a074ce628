"""Streaming jobs. :class:`~driftscope.streaming.runner.StreamOptions` sets their sources, sinks and checkpoints."""

from pyspark.sql import DataFrame, SparkSession

from driftscope.functions.messages import ARTICLE_TOPIC, LIVE_TOPIC
from driftscope.functions.times import MICROS_PER_DAY
from driftscope.operators.alerts import FIXED_THRESHOLD, exceeds_threshold
from driftscope.operators.drift import ScoringConfig, with_window_dates, round_scores
from driftscope.operators.windows import WindowConfig, filter_valid_vectors
from driftscope.plans.common import (
    NeuralModel,
    series_summary_metrics,
    build_text_encoder,
    vector_width,
)
from driftscope.plans.messages import LATENESS_MINUTES
from driftscope.reporting import log_metrics
from driftscope.sources.journal import read_folder_or_empty
from driftscope.sources.tables import Inputs
from driftscope.sources.versioned import VersionedTable
from driftscope.streaming.alerts import (
    DECISION_SCHEMA,
    SCORES_PER_BATCH,
    compute_live_decisions,
)
from driftscope.streaming.centroids import DISTANCE_SCHEMA, maintain_distances
from driftscope.streaming.counts import (
    read_latest_counts,
    count_by_window,
    write_changes,
)
from driftscope.streaming.incremental import IncrementalDriftStore
from driftscope.streaming.runner import StreamJob, StreamOptions

STREAM_WINDOWS = WindowConfig(min_docs=5)
STREAM_SCORING = ScoringConfig(axes=20)
_STREAM_SCORES_SCHEMA = (
    "pair long, window_start timestamp, next_window_start timestamp, n_a long, n_b long, "
    "wasserstein double, kl_divergence double, wkcs double, alert boolean"
)


def stream_ingest(
    spark: SparkSession,
    inputs: Inputs,
    *,
    topic: str = ARTICLE_TOPIC,
    sink: str = "parquet",
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Parse every record of a topic and append it exactly once to ``sink`` (a file format or ``console``)."""
    job = StreamJob(spark, inputs, "stream_ingest", stream)
    messages_df = job.messages(topic).drop("topic")
    job.run(messages_df.writeStream.format(sink).option("path", job.output))
    return read_folder_or_empty(spark, job.output, messages_df.schema.toDDL(), sink)


def stream_window_counts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    topic: str = LIVE_TOPIC,
    starting: str = "earliest",
    lateness_minutes: int = LATENESS_MINUTES,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain running counts per sliding event-time window and article date, from the earliest or latest offset.

    Each micro-batch emits only the updated counts. Messages for a window that is past the allowed lateness are
    dropped.
    """
    job = StreamJob(spark, inputs, "stream_window_counts", stream)
    job.run(
        write_changes(
            count_by_window(
                job.messages(topic, starting), "event_time", lateness_minutes
            ),
            job.output,
        )
    )
    return read_latest_counts(spark, job.output)


def stream_arrival_counts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    topic: str = ARTICLE_TOPIC,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Monitor ingestion with running counts per sliding arrival-time window and article date.

    Records without a parseable date, including malformed records, are counted under a null date.
    """
    job = StreamJob(spark, inputs, "stream_arrival_counts", stream)
    job.run(
        write_changes(
            count_by_window(job.messages(topic), "broker_time", lateness_minutes=1),
            job.output,
        )
    )
    return read_latest_counts(spark, job.output)


def stream_drift(
    spark: SparkSession,
    inputs: Inputs,
    *,
    topic: str = ARTICLE_TOPIC,
    neural: NeuralModel = NeuralModel(),
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Embed a topic's messages as they arrive and maintain a table of drift scores with fixed-threshold alerts.

    Late messages are never dropped: each micro-batch rescores the pairs whose windows received new data.
    """

    def with_alerts(df: DataFrame) -> DataFrame:
        return round_scores(df).withColumn(
            "alert", exceeds_threshold("wkcs", FIXED_THRESHOLD)
        )

    job = StreamJob(spark, inputs, "stream_drift", stream)
    encoder = build_text_encoder(spark, inputs, neural)
    drift_store = IncrementalDriftStore(
        spark,
        job.output,
        STREAM_WINDOWS,
        STREAM_SCORING,
        with_alerts,
        vector_width(spark),
    )
    articles_df = job.messages(topic).selectExpr(
        "xxhash64(partition_id, msg_offset) AS article_id",
        f"timestamp_micros(unix_date(msg_date) * {MICROS_PER_DAY}) AS published_at",
        "text",
    )
    job.run(
        articles_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: drift_store.add(
                encoder(batch_df.dropna()), batch_id
            )
        )
    )
    scores_df = with_window_dates(
        drift_store.scores.read_or_empty(_STREAM_SCORES_SCHEMA)
    )
    metrics = series_summary_metrics()
    log_metrics(
        "stream_drift",
        **dict(zip(metrics, scores_df.agg(*metrics.values()).first())),
        path=job.output,
    )
    return scores_df


def stream_alerts(
    spark: SparkSession, inputs: Inputs, *, stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Evaluate live alerts for each feed as scores arrive. Each decision is appended once and never updated.

    Recomputed and out-of-order scores, whose pair number does not exceed the feed's high-water mark, are ignored.
    """
    job = StreamJob(spark, inputs, "stream_alerts", stream)
    scores_df = job.table(
        "score_log",
        order=["computed_at", "pair", "feed_id"],
        batch_rows=SCORES_PER_BATCH,
    )
    job.run(
        compute_live_decisions(scores_df)
        .writeStream.format("parquet")
        .option("path", job.output)
    )
    return read_folder_or_empty(spark, job.output, DECISION_SCHEMA)


def stream_centroid_drift(
    spark: SparkSession, inputs: Inputs, *, stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Update the cosine distance between window centroids, a lightweight drift signal, as embeddings arrive.

    Windows are aligned to the Unix epoch and never expire, so late vectors are still included.
    """
    job = StreamJob(spark, inputs, "stream_centroid_drift", stream)
    distance_table = VersionedTable(spark, job.output)
    vectors_df = job.table("article_vectors", order=["embedded_at", "article_id"])
    job.run(
        maintain_distances(
            filter_valid_vectors(vectors_df, vector_width(spark)), distance_table
        )
    )
    return distance_table.read_or_empty(DISTANCE_SCHEMA)
