"""Jobs that compare windows with a kernel two-sample detector."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col

from driftscope.operators.alerts import (
    MMD_THRESHOLD,
    AdaptiveRule,
    exceeds_threshold,
    series_alerts,
)
from driftscope.operators.comparisons import compare_to_first, compare_pairs_by_number
from driftscope.operators.discrepancy import (
    RESPLITS,
    approximate_mmd,
    compute_exact_mmd,
    median_bandwidth,
    permutation_test,
    find_representative_articles,
)
from driftscope.operators.evaluation import evaluate_detectors
from driftscope.operators.sampling import (
    SEED,
    get_earliest_members,
    restrict_to_members,
)
from driftscope.operators.windows import WindowConfig, Windows
from driftscope.plans.common import load_or_compute_scores, read_vector_windows
from driftscope.reporting import log_metrics
from driftscope.runtime import materialize, resolve_output_path, spread, store
from driftscope.sources.tables import Inputs, read_table, write_csv


def mmd_scores(
    spark: SparkSession, inputs: Inputs, *, window: WindowConfig = WindowConfig()
) -> DataFrame:
    """Detect drift from the first window using maximum mean discrepancy (MMD) over all vectors.

    Pair p compares window p + 1 with window 1 using the RBF kernel exp(-squared distance / 2). An MMD above 0.05
    triggers an alert.
    """
    return _compute_mmd_against_first(
        read_vector_windows(spark, inputs, window)
    ).withColumn("alert", exceeds_threshold("mmd", MMD_THRESHOLD))


def mmd_head_scores(
    spark: SparkSession,
    inputs: Inputs,
    *,
    size: int = 50,
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Detect drift early by comparing the earliest ``size`` articles of each window with those of the first window.

    The MMD is computed exactly and rounded to 4 decimals. An unrounded value above 0.05 triggers an alert.
    """
    windows = read_vector_windows(spark, inputs, window)
    scores = compute_exact_mmd(
        restrict_to_members(
            compare_to_first(windows), get_earliest_members(windows, size), size
        )
    )
    return scores.withColumns(
        {
            "mmd_score": bround("mmd", 4),
            "alert": exceeds_threshold("mmd", MMD_THRESHOLD),
        }
    ).drop("mmd")


def mmd_permutation_test(
    spark: SparkSession,
    inputs: Inputs,
    *,
    resplits: int = RESPLITS,
    seed: int = SEED,
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Test whether each later window could come from the same distribution as the first.

    The kernel bandwidth is the median squared distance within window 1. ``p_value`` is the fraction of random
    permutations of the pooled windows with an MMD at least as large as observed. Values below 0.05 indicate drift.
    """
    windows = read_vector_windows(spark, inputs, window)
    bandwidth = median_bandwidth(windows.first_members, windows.first_size)
    return permutation_test(compare_to_first(windows), bandwidth, resplits, seed)


def detector_comparison(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    known_pairs: Sequence[int] = (6, 9, 14, 15),
    scores: str | None = None,
    window: WindowConfig = WindowConfig(),
    alert: AdaptiveRule = AdaptiveRule(),
) -> DataFrame:
    """Compare the composite score and MMD detectors, and evaluate both against window pairs with known events.

    Writes one row per pair with 0/1 flags, and logs each detector's alerts, precision and recall.
    Pass the CSV output of an earlier drift job as ``scores`` to avoid recomputing the drift scores.
    """
    windows = read_vector_windows(spark, inputs, window)
    alerts = series_alerts(load_or_compute_scores(windows, scores), alert)
    comparison = materialize(
        alerts.join(
            _compute_mmd_against_first(windows).select("pair", "mmd"), "pair"
        ).select(
            "pair",
            "wkcs",
            col("alert").cast("int").alias("wkcs_alert"),
            bround("mmd", 4).alias("mmd_score"),
            exceeds_threshold("mmd", MMD_THRESHOLD).cast("int").alias("mmd_alert"),
            col("pair").isin(*known_pairs).cast("int").alias("known_event"),
        )
    )
    path = resolve_output_path(spark, output, "detector_comparison.csv")
    write_csv(comparison, path)
    flags = comparison.selectExpr(
        "wkcs_alert = 1 AS wkcs", "mmd_alert = 1 AS mmd", "known_event = 1 AS known"
    )
    detector_metrics = evaluate_detectors(
        flags, (), ["wkcs", "mmd"], n_known=len(set(known_pairs))
    )
    log_metrics(
        "detector_comparison",
        detectors=[row.asDict() for row in detector_metrics.collect()],
        path=path,
    )
    return comparison


def drift_examples(
    spark: SparkSession,
    inputs: Inputs,
    *,
    count: int = 10,
    pairs: Sequence[int] | None = None,
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Find representative articles that explain the drift in the given ``pairs`` (default: all).

    Side a lists the ``count`` articles most similar to the earlier window and least similar to the later one; side b
    lists the reverse. Articles in both windows are excluded. ``text`` is null if the article is missing.
    """
    selected_pairs = compare_pairs_by_number(
        read_vector_windows(spark, inputs, window), pairs
    )
    examples = store(
        find_representative_articles(
            replace(
                selected_pairs, articles=spread(selected_pairs.articles, "article_id")
            ),
            count,
        )
    )
    articles = read_table(spark, inputs, "articles").select("article_id", "text")
    examples_with_text = examples.frame.join(
        examples.attach(articles, ["article_id"], "left_semi"), "article_id", "left"
    )
    return examples_with_text.select(
        "pair", "side", "example_rank", "article_id", "contrast", "text"
    )


def _compute_mmd_against_first(windows: Windows) -> DataFrame:
    return approximate_mmd(
        compare_to_first(windows.with_docs(spread(windows.docs, "article_id")))
    )
