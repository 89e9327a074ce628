"""Jobs that score drift between the time windows of the stored vectors."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from driftscope.functions.times import pair_label
from driftscope.operators.alerts import AdaptiveRule, series_alerts
from driftscope.operators.centroids import (
    consecutive_distances,
    distances_from_first,
    window_centroids,
)
from driftscope.operators.comparisons import compare_to_first, compare_consecutive
from driftscope.operators.divergence import explode_histogram_bins, kl_divergence
from driftscope.operators.drift import (
    FIRST_AXIS_SCORING,
    DRIFT_METRICS,
    ScoringConfig,
    with_window_dates,
    compute_first_axis_histograms,
    round_scores,
    score,
)
from driftscope.operators.reports import mark_peak, compute_metric_correlations
from driftscope.operators.sampling import (
    SEED,
    add_gaussian_noise,
    collect_sample_ids,
    restrict_to_members,
    sample_members,
    summarize_stability,
)
from driftscope.operators.transport import compute_cost_scale
from driftscope.operators.windows import TimeSpan, WindowConfig, Windows
from driftscope.plans.common import (
    materialize_and_report,
    series_summary_metrics,
    read_vectors,
    read_window_pairs,
    read_vector_windows,
)
from driftscope.reporting import log_metrics
from driftscope.runtime import materialize, resolve_output_path, spread
from driftscope.sources.tables import Inputs, read_table, write_csv

REDUCED_AXES = 30


def drift_scores(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    axes: int = 50,
    transport_weight: float = 0.6,
    divergence_weight: float = 0.4,
    size_days: int = 30,
    step_days: int = 15,
) -> DataFrame:
    """Score drift between all consecutive windows and write the scores to CSV.

    Returns one row per pair, with unrounded scores computed from all its vectors. Transport cost decreases with
    window size, so interpret it alongside ``n_a`` and ``n_b``. Logs the mean, maximum and minimum score.
    """
    pairs = read_window_pairs(spark, inputs, WindowConfig(size_days, step_days))
    path = resolve_output_path(spark, output, "drift_scores.csv")
    scores = score(pairs, ScoringConfig(axes, transport_weight, divergence_weight))
    scores = materialize_and_report(
        "drift_scores", scores, series_summary_metrics(), path=path
    )
    write_csv(scores.orderBy("pair"), path)
    return scores


def drift_alert_run(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    window: WindowConfig = WindowConfig(),
    alert: AdaptiveRule = AdaptiveRule(),
) -> DataFrame:
    """Compute drift scores and adaptive alerts from stored vectors, write both to CSV and log a summary.

    Scores are rounded to 4 decimals, and each is compared with the preceding scores (five by default).
    """
    windows = read_vector_windows(spark, inputs, window)
    scores = round_scores(score(compare_consecutive(windows)))
    alerts = materialize_and_report(
        "drift_alert_run",
        series_alerts(scores, alert),
        series_summary_metrics() | {"n_alerts": count_if("alert")},
        n_articles=read_table(spark, inputs, "articles").count(),
        n_windows=windows.catalog.n_rows,
    )
    write_csv(
        alerts.select(*scores.columns),
        resolve_output_path(spark, output, "drift_scores.csv"),
    )
    write_csv(alerts, resolve_output_path(spark, output, "drift_alerts.csv"))
    return alerts


def reduced_drift_scores(
    spark: SparkSession,
    inputs: Inputs,
    *,
    axes: int = REDUCED_AXES,
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Score all consecutive windows using fewer principal components, and flag the highest-scoring pair.

    Scores are rounded to 4 decimals. ``is_peak`` is true for exactly one pair; ties go to the earliest.
    """
    return mark_peak(
        with_window_dates(
            round_scores(
                score(read_window_pairs(spark, inputs, window), ScoringConfig(axes))
            )
        )
    )


def sampled_drift_scores(
    spark: SparkSession,
    inputs: Inputs,
    *,
    size: int = 200,
    seed: int = SEED,
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Estimate drift quickly from a seeded sample of each window, and list the sampled article IDs.

    PCA is fitted on the sampled vectors only, but ``n_a`` and ``n_b`` are the full window sizes. The scores are
    comparable with one another, but not with scores computed from all vectors.
    """
    windows = read_vector_windows(spark, inputs, window)
    pairs = compare_consecutive(windows)
    sampled_pairs = restrict_to_members(
        pairs, materialize(sample_members(windows, size, seed)), size
    )
    scores = round_scores(score(sampled_pairs, ScoringConfig(REDUCED_AXES))).join(
        collect_sample_ids(sampled_pairs), "pair"
    )
    return pairs.describe(scores).select(
        "pair", "n_a", "n_b", "ids_a", "ids_b", *DRIFT_METRICS
    )


def jitter_stability(
    spark: SparkSession,
    inputs: Inputs,
    *,
    rounds: int = 3,
    noise: float = 0.001,
    seed: int = SEED,
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Measure score stability by adding a small amount of Gaussian noise to the earlier window of each pair.

    PCA is refitted in every round. Returns one row per pair with the per-round scores, their mean and their
    standard deviation.
    """
    windows = read_vector_windows(spark, inputs, window)
    pairs = compare_consecutive(windows.with_docs(spread(windows.docs, "article_id")))
    scores = with_window_dates(
        round_scores(
            score(
                add_gaussian_noise(pairs, rounds, noise, seed),
                ScoringConfig(REDUCED_AXES),
            )
        )
    )
    metrics = series_summary_metrics("wkcs_mean") | {
        "peak_std": expr("min(struct(-wkcs_mean, pair, wkcs_std)).wkcs_std")
    }
    stability_by_pair = summarize_stability(
        scores, ["pair", "window_start", "next_window_start", "n_a", "n_b"]
    )
    return materialize_and_report("jitter_stability", stability_by_pair, metrics)


def baseline_comparison(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Compare the composite score with centroid cosine, Wasserstein-only and KL-only baselines.

    Writes the comparison and logs each baseline's correlation with the composite to show what the composite adds.
    """
    windows = read_vector_windows(spark, inputs, window)
    cosine_distances = consecutive_distances(_compute_centroids(windows)).select(
        "pair", "cosine"
    )
    scores = score(compare_consecutive(windows)).withColumn(
        "window_label", pair_label("window_start", "next_window_start")
    )
    metric_exprs = [
        "cosine",
        "wasserstein AS wasserstein_only",
        "kl_divergence AS kl_only",
        "wkcs",
    ]
    comparison = materialize(
        scores.join(cosine_distances, "pair").selectExpr(
            "pair", "window_label", "n_a", "n_b", *metric_exprs
        )
    )
    path = resolve_output_path(spark, output, "baseline_comparison.csv")
    write_csv(comparison.orderBy("pair"), path)
    correlations = compute_metric_correlations(
        comparison, ["cosine", "wasserstein_only", "kl_only"], keys=()
    )
    log_metrics(
        "baseline_comparison",
        correlation=dict(correlations.drop("n_pairs").collect()),
        path=path,
    )
    return comparison


def centroid_cosine(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute a low-cost drift metric: the cosine distance between the centroids of consecutive windows.

    The distance ranges from 0 to 2, and is null if either centroid is the zero vector.
    """
    return window_size_sweep(spark, inputs, sizes=[30], steps=[15]).select(
        "pair", "n_a", "n_b", "cosine"
    )


def window_size_sweep(
    spark: SparkSession,
    inputs: Inputs,
    *,
    sizes: Sequence[int] = (7, 14, 30, 30, 60),
    steps: Sequence[int] = (7, 7, 15, 30, 15),
) -> DataFrame:
    """Compare centroid drift across paired window ``sizes`` and ``steps``, in days, to help choose a configuration.

    All configurations share one pass over the vectors. A step equal to the size gives tumbling windows.
    """
    vectors = read_vectors(spark, inputs)
    window_configs = [
        WindowConfig(size, step) for size, step in zip(sizes, steps, strict=True)
    ]
    return consecutive_distances(
        window_centroids(vectors, TimeSpan.of(vectors), window_configs)
    )


def pair_histogram(
    spark: SparkSession, inputs: Inputs, *, window: WindowConfig = WindowConfig()
) -> DataFrame:
    """Compute histograms for both windows of each pair along their first principal component.

    Returns counts and smoothed proportions for 49 equal-width bins spanning both windows' values. A pair whose
    values are constant has no bins.
    """
    return explode_histogram_bins(
        compute_first_axis_histograms(read_window_pairs(spark, inputs, window)),
        ["pair"],
    )


def pair_divergence(
    spark: SparkSession, inputs: Inputs, *, window: WindowConfig = WindowConfig()
) -> DataFrame:
    """Measure drift as the Kullback-Leibler divergence along the first principal component.

    Computes KL(earlier || later) from the histograms, which is large if bins become empty in the later window.
    """
    histograms = compute_first_axis_histograms(read_window_pairs(spark, inputs, window))
    return histograms.select(
        "pair", "n_a", "n_b", kl_divergence().alias("kl_divergence")
    )


def transport_costs(
    spark: SparkSession,
    inputs: Inputs,
    *,
    axes: int = 50,
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Compute the cost scale of each pair as a reference for interpreting its optimal transport cost.

    Costs are normalized by ``max_sq_dist``, the maximum squared distance between the two windows' vectors.
    ``mean_cost`` is the expected cost of a random matching.
    """
    return compute_cost_scale(read_window_pairs(spark, inputs, window), axes)


def first_axis_drift(
    spark: SparkSession, inputs: Inputs, *, window: WindowConfig = WindowConfig()
) -> DataFrame:
    """Score drift on the first principal component only, which is exact for windows of any size."""
    return score(read_window_pairs(spark, inputs, window), FIRST_AXIS_SCORING).drop(
        "window_end"
    )


def shared_axis_drift(
    spark: SparkSession, inputs: Inputs, *, window: WindowConfig = WindowConfig()
) -> DataFrame:
    """Score each pair on a shared axis, so that a rotation of the PCA basis is not mistaken for drift.

    The axis is the first principal component of the pooled vectors from both windows.
    """
    scores = score(
        read_window_pairs(spark, inputs, window),
        replace(FIRST_AXIS_SCORING, shared_axes=True),
    )
    return scores.select("pair", "n_a", "n_b", *DRIFT_METRICS)


def reference_drift(
    spark: SparkSession, inputs: Inputs, *, window: WindowConfig = WindowConfig()
) -> DataFrame:
    """Measure each later window against the first, to catch slow drift that neighbouring windows hide.

    One row per later window, with the first-axis score and the cosine distance of the centroids.
    """
    windows = read_vector_windows(spark, inputs, window)
    scores = score(compare_to_first(windows), FIRST_AXIS_SCORING).selectExpr(
        "pair + 1 AS window_id", "n_a", "n_b", *DRIFT_METRICS
    )
    joined = distances_from_first(_compute_centroids(windows)).join(scores, "window_id")
    return joined.select(
        "window_id", "window_start", "n_a", "n_b", "cosine", *DRIFT_METRICS
    )


def outlet_drift_alerts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    window: WindowConfig = WindowConfig(),
    alert: AdaptiveRule = AdaptiveRule(),
) -> DataFrame:
    """Compute first-component drift scores and adaptive alerts separately for each outlet.

    Window bounds come from the full corpus. Each outlet's pairs use the windows where it has at least 10 articles.
    """
    scores = score(
        compare_consecutive(read_vector_windows(spark, inputs, window), by=["outlet"]),
        FIRST_AXIS_SCORING,
    ).drop("window_end")
    return series_alerts(scores, alert, ["outlet"]).select(*scores.columns, "alert")


def _compute_centroids(windows: Windows) -> DataFrame:
    return window_centroids(windows.docs, windows.span, [windows.rule])
