"""Jobs that measure the impact of drift on a frozen model trained on early data.

The studies accept ``scores``, the CSV output of a drift job, and compute drift scores only if it is omitted.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bround, col, count_if, expr, lit, row_number, when

from driftscope.operators import impact, labels
from driftscope.operators.classifiers import (
    predict_classes,
    fit_classifier,
    standardize_embeddings,
)
from driftscope.operators.clustering import KMeans
from driftscope.operators.impact import CONFIDENCE_METRICS, EvaluationResult
from driftscope.operators.sampling import SEED
from driftscope.operators.windows import WindowConfig, Windows
from driftscope.plans.common import (
    load_or_compute_scores,
    read_saved_series,
    read_vector_windows,
    with_sections,
)
from driftscope.reporting import log_metrics
from driftscope.runtime import materialize, resolve_output_path, run_concurrently, store
from driftscope.sources.tables import Inputs, read_table, write_csv

TRAINING_WINDOWS = 3
CLUSTERS = 6
WORST_WINDOWS = 3


def label_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the class balance of the labelled corpus as a check before training."""
    return labels.compute_class_balance(read_table(spark, inputs, "labeled_articles"))


def label_join(
    spark: SparkSession, inputs: Inputs, *, window: WindowConfig = WindowConfig()
) -> DataFrame:
    """Join sentiment labels to each window's stored vectors, using text as the join key because labels have no ID.

    In each window containing its timestamp, a label matches the earliest article with identical text. Duplicate and
    conflicting labels are kept as separate rows.
    """
    return labels.match_labels(
        read_vector_windows(spark, inputs, window), *_read_label_tables(spark, inputs)
    )


def standardize_vectors(
    spark: SparkSession, inputs: Inputs, *, window: WindowConfig = WindowConfig()
) -> DataFrame:
    """Standardize all embeddings using the first window's means and standard deviations, as a frozen model would.

    Dimensions that are constant in the first window are only centred. Returns no rows if there are no windows.
    """
    windows = read_vector_windows(spark, inputs, window)
    scaler = impact.fit_first_window_scaler(windows)
    if scaler is None:
        return spark.createDataFrame([], "article_id long, scaled array<double>")
    return standardize_embeddings(
        windows.docs.select("article_id", "embedding"), scaler
    ).withColumnRenamed("embedding", "scaled")


def cluster_labels(
    spark: SparkSession,
    inputs: Inputs,
    *,
    clusters: int = CLUSTERS,
    seed: int = SEED,
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Cluster the first window into topics to use as pseudo-labels for unlabelled data.

    Returns one row per article, with its k-means cluster and squared distance to the centroid. Logs cluster sizes.
    """
    windows = read_vector_windows(spark, inputs, window)
    return _fit_clusters(windows, clusters, seed).select(
        "article_id", "cluster_id", "sq_dist"
    )


def frozen_classifier(
    spark: SparkSession,
    inputs: Inputs,
    *,
    training_windows: int = TRAINING_WINDOWS,
    c: float = 1.0,
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Train a sentiment classifier on the earliest windows, and score every valid vector with it.

    The model is a logistic regression with inverse regularization strength ``c``. Returns no rows unless the
    training data contains both classes.
    """
    windows = read_vector_windows(spark, inputs, window)
    classifier = fit_classifier(_build_examples(windows, inputs, training_windows), c)
    if classifier is None:
        return spark.createDataFrame(
            [], "article_id long, p_positive double, prediction int"
        )
    predictions = predict_classes(
        windows.docs.select("article_id", "embedding"), classifier
    )
    return predictions.selectExpr(
        "article_id",
        "probability[1] AS p_positive",
        "int(probability[1] > 0.5) AS prediction",
    )


def class_centroid_distance(
    spark: SparkSession, inputs: Inputs, *, window: WindowConfig = WindowConfig()
) -> DataFrame:
    """Compute each window's distance to the first window's section centroids, and its nearest-centroid accuracy.

    Vectors are standardized using the first window's statistics. Accuracy covers only articles that have a section.
    """
    return impact.evaluate_centroid_fit_by_window(
        with_sections(read_vector_windows(spark, inputs, window), inputs), "section"
    )


def accuracy_study(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    from_date: str = "2023-10-01",
    scores: str | None = None,
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Evaluate the per-window accuracy of a sentiment classifier trained on the first three windows.

    Writes one row per window with at least five labels, ranking the three least accurate. Logs training metrics,
    the correlation with drift, and the first window starting on or after ``from_date``.
    """
    windows = read_vector_windows(spark, inputs, window)
    evaluation, drift_scores = _run_alongside_scoring(
        lambda: _accuracy(_build_examples(windows, inputs)), windows, scores
    )
    return _save_and_report(
        "accuracy_study",
        evaluation,
        ["accuracy"],
        drift_scores,
        output,
        first_window=_get_first_window_from(evaluation, from_date),
    )


def accuracy_drop_study(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    scores: str | None = None,
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Measure the per-window accuracy drop of a strongly regularized classifier trained on the first window.

    Writes one row per window with at least five labels. Logs training metrics and the correlation with drift.
    """
    windows = read_vector_windows(spark, inputs, window)
    evaluation, drift_scores = _run_alongside_scoring(
        lambda: _evaluate_accuracy_drop(_build_examples(windows, inputs)),
        windows,
        scores,
    )
    return _save_and_report(
        "accuracy_drop_study", evaluation, ["acc_drop"], drift_scores, output
    )


def topic_confidence_study(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    seed: int = SEED,
    from_date: str = "2023-10-01",
    scores: str | None = None,
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Evaluate how well the first window's topics fit each window, without requiring labels.

    A classifier is trained on the first window's clusters. Lower confidence, higher entropy and a greater distance
    to the predicted cluster's centroid all indicate stale topics. Writes the metrics and logs their correlation
    with drift.
    """
    windows = read_vector_windows(spark, inputs, window)
    evaluation, drift_scores = _run_alongside_scoring(
        lambda: _evaluate_confidence(windows, seed), windows, scores
    )
    first_window = _get_first_window_from(evaluation, from_date)
    return _save_and_report(
        "topic_confidence_study",
        evaluation,
        CONFIDENCE_METRICS,
        drift_scores,
        output,
        first_window=first_window,
    )


def impact_correlation(
    spark: SparkSession,
    inputs: Inputs,
    *,
    seed: int = SEED,
    scores: str | None = None,
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Check whether drift predicts model degradation by correlating drift scores with all three studies' metrics.

    ``confirmed`` is true if the correlation is below -0.2 for accuracy, or above 0.3 for accuracy drop. It does not
    apply to the other metrics.
    """
    windows = read_vector_windows(spark, inputs, window)
    examples, drift_scores = _run_alongside_scoring(
        lambda: _build_examples(windows, inputs), windows, scores
    )
    accuracy, accuracy_drop, confidence = run_concurrently(
        spark,
        lambda: _accuracy(examples),
        lambda: _evaluate_accuracy_drop(examples),
        lambda: _evaluate_confidence(windows, seed),
    )
    metric_dfs = {"accuracy": accuracy.windows, "acc_drop": accuracy_drop.windows}
    return impact.compute_drift_correlations(
        drift_scores, metric_dfs | dict.fromkeys(CONFIDENCE_METRICS, confidence.windows)
    )


def alert_retraining_study(
    spark: SparkSession,
    inputs: Inputs,
    *,
    alerts: str,
    output: str | None = None,
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Measure the accuracy gained by retraining the sentiment classifier after each alert.

    ``alerts`` is the CSV written by ``drift_alert_run`` with the same window configuration. An alert triggers
    retraining on the three windows ending with its pair's later window. Each window is then evaluated with both the
    frozen model and the latest model whose training data ended before the window began. Writes both accuracies, and
    logs the number of retrainings and the mean gain.
    """
    windows = read_vector_windows(spark, inputs, window)
    alerted_pairs = read_saved_series(windows, alerts, "alert", "boolean").where(
        f"alert AND pair >= {TRAINING_WINDOWS}"
    )
    training_cutoffs = sorted(
        {TRAINING_WINDOWS, *(row.pair + 1 for row in alerted_pairs.collect())}
    )
    accuracy_by_window, n_models = impact.retrained_accuracy(
        windows, _build_examples(windows, inputs), training_cutoffs, TRAINING_WINDOWS
    )
    path = resolve_output_path(spark, output, "alert_retraining_study.csv")
    write_metrics = write_csv(
        accuracy_by_window.orderBy("window_id"),
        path,
        gain=expr("avg(retrained_accuracy - frozen_accuracy)"),
    )
    log_metrics(
        "alert_retraining_study",
        n_retrainings=max(n_models - 1, 0),
        mean_gain=write_metrics["gain"],
        path=path,
    )
    return accuracy_by_window


def _read_label_tables(
    spark: SparkSession, inputs: Inputs
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, inputs, "articles"), read_table(
        spark, inputs, "labeled_articles"
    )


def _build_examples(
    windows: Windows, inputs: Inputs, last_window: int | None = None
) -> DataFrame:
    tables = _read_label_tables(windows.docs.sparkSession, inputs)
    return materialize(labels.build_weighted_examples(windows, *tables, last_window))


def _run_alongside_scoring(
    task: Callable[[], Any], windows: Windows, scores_path: str | None
) -> list[Any]:
    return run_concurrently(
        windows.docs.sparkSession,
        task,
        lambda: load_or_compute_scores(windows, scores_path),
    )


def _fit_clusters(windows: Windows, clusters: int, seed: int) -> DataFrame:
    size_exprs = {
        f"cluster_{cluster_id}": count_if(col("cluster_id") == cluster_id)
        for cluster_id in range(clusters)
    }
    assignments = store(
        impact.cluster_first_window(windows, KMeans(clusters, seed)), **size_exprs
    )
    log_metrics(
        "cluster_labels", sizes=[assignments.figures[name] for name in size_exprs]
    )
    return assignments.frame


def _accuracy(examples: DataFrame) -> EvaluationResult:
    evaluation = impact.evaluate_accuracy_by_window(examples, TRAINING_WINDOWS, c=1.0)
    rank = row_number().over(Window.orderBy("accuracy", "window_id"))
    window_metrics = evaluation.windows.withColumn("accuracy", bround("accuracy", 3))
    return replace(
        evaluation,
        windows=window_metrics.withColumn(
            "worst_rank", when(rank <= WORST_WINDOWS, rank)
        ),
    )


def _evaluate_accuracy_drop(examples: DataFrame) -> EvaluationResult:
    evaluation = impact.evaluate_accuracy_by_window(
        examples, training_windows=1, c=0.01
    )
    accuracy_drop = lit(evaluation.training_accuracy).cast("double") - col("accuracy")
    window_metrics = evaluation.windows.withColumns(
        {"accuracy": bround("accuracy", 3), "acc_drop": bround(accuracy_drop, 3)}
    )
    return replace(evaluation, windows=window_metrics)


def _evaluate_confidence(windows: Windows, seed: int) -> EvaluationResult:
    return impact.evaluate_confidence_by_window(
        windows, _fit_clusters(windows, CLUSTERS, seed)
    )


def _get_first_window_from(
    evaluation: EvaluationResult, from_date: str
) -> dict[str, Any] | None:
    first_row = (
        evaluation.windows.where(col("window_start") >= date.fromisoformat(from_date))
        .orderBy("window_id")
        .first()
    )
    return first_row and first_row.asDict()


def _save_and_report(
    job: str,
    evaluation: EvaluationResult,
    metric_cols: Sequence[str],
    scores: DataFrame,
    output: str | None,
    **extra_metrics: Any,
) -> DataFrame:
    """Write per-window results to CSV, and log training metrics and correlations with drift."""
    path = resolve_output_path(evaluation.windows.sparkSession, output, f"{job}.csv")
    write_csv(evaluation.windows.orderBy("window_id"), path)
    correlations = impact.compute_drift_correlations(
        scores, dict.fromkeys(metric_cols, evaluation.windows)
    )
    log_metrics(
        job,
        training_size=evaluation.training_size,
        training_accuracy=evaluation.training_accuracy,
        drift=[row.asDict() for row in correlations.collect()],
        **extra_metrics,
        path=path,
    )
    return evaluation.windows
