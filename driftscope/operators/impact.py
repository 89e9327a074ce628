"""Impact of drift on a frozen model: per-window quality metrics and their correlation with drift scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, expr, lit, unix_micros

from driftscope.functions.times import utc_date
from driftscope.kernels.linear import Scaler
from driftscope.operators.chunks import ARTICLE_FIELDS, map_columns
from driftscope.operators.classifiers import (
    class_centroids,
    predict_classes,
    fit_classifier,
    fit_scaler,
    with_nearest_centroid,
)
from driftscope.operators.clustering import Groups, KMeans, cluster
from driftscope.operators.reports import compute_metric_correlations
from driftscope.operators.windows import Windows
from driftscope.runtime import materialize, run_concurrently, store

MIN_EXAMPLES = 5
ENTROPY_EPSILON = 1e-10
CONFIDENCE_METRICS = ("avg_confidence", "avg_entropy", "centroid_dist")

ACCURACY_SCHEMA = "window_id long, window_start date, n_samples long, accuracy double"
CONFIDENCE_SCHEMA = "window_id long, window_start date, n_docs long, avg_confidence double, avg_entropy double, centroid_dist double"
RETRAINING_SCHEMA = (
    "window_id long, window_start date, n_samples long, model_window long, "
    "frozen_accuracy double, retrained_accuracy double"
)
CENTROID_FIT_SCHEMA = (
    "window_id long, n_docs long, n_classed long, centroid_dist double, accuracy double"
)


@dataclass(frozen=True)
class EvaluationResult:
    """One row of metrics per window, plus the model's training set size and training accuracy."""

    windows: DataFrame
    training_size: int = 0
    training_accuracy: float | None = None


def cluster_first_window(windows: Windows, kmeans: KMeans) -> DataFrame:
    """Cluster the members of window 1, adding ``cluster_id`` and the ``sq_dist`` to that cluster's centroid."""
    size = max(windows.first_size, 1)
    return cluster(
        Groups(
            windows.first_members, ["window_id"], ARTICLE_FIELDS, lit(size), size, size
        ),
        kmeans,
    )


def fit_first_window_scaler(windows: Windows) -> Scaler | None:
    return (
        fit_scaler(windows.first_members.withColumn("weight", lit(1)))
        if windows.first_size
        else None
    )


def evaluate_accuracy_by_window(
    examples: DataFrame, training_windows: int, c: float
) -> EvaluationResult:
    """Train on the first windows' weighted examples, and compute ``accuracy`` for each window with enough samples."""
    training_filter = f"window_id <= {training_windows}"
    classifier = fit_classifier(examples.where(training_filter), c)
    if classifier is None:
        return EvaluationResult(
            examples.sparkSession.createDataFrame([], ACCURACY_SCHEMA)
        )
    by_window = predict_classes(examples, classifier).groupBy(
        "window_id", utc_date("window_start").alias("window_start")
    )
    counts = store(
        by_window.agg(
            F.sum("weight").alias("n_samples"),
            expr("sum(if(prediction = label, weight, 0)) AS n_right"),
        ),
        size=expr(f"sum(if({training_filter}, n_samples, 0))"),
        right=expr(f"sum(if({training_filter}, n_right, 0))"),
    )
    accuracies = counts.frame.withColumn("accuracy", expr("n_right / n_samples")).drop(
        "n_right"
    )
    training_size = counts.figures["size"]
    n_correct = counts.figures["right"]
    return EvaluationResult(
        accuracies.where(col("n_samples") >= MIN_EXAMPLES),
        training_size,
        n_correct / training_size,
    )


def retrained_accuracy(
    windows: Windows,
    examples: DataFrame,
    cutoff_windows: Sequence[int],
    span: int,
    c: float = 1.0,
) -> tuple[DataFrame, int]:
    """Return the per-window accuracy of the frozen and retrained models, and the number of models trained.

    A model is trained on the ``span`` windows ending at each of ``cutoff_windows``, if they contain both classes.
    The frozen model is the first one; the retrained model is the latest whose training data does not overlap the
    evaluated window. The result is empty if the first model cannot be trained.
    """
    spark = examples.sparkSession
    window_id = col("window_id")
    cutoffs = windows.catalog.frame.where(window_id.isin(*cutoff_windows))
    end_times = dict(
        sorted(cutoffs.select(window_id, unix_micros("window_end")).collect())
    )
    fit_tasks = (
        partial(
            fit_classifier,
            examples.where(window_id.between(cutoff - span + 1, cutoff)),
            c,
        )
        for cutoff in end_times
    )
    models = {
        cutoff: model
        for cutoff, model in zip(end_times, run_concurrently(spark, *fit_tasks))
        if model
    }
    if cutoff_windows[0] not in models:
        return spark.createDataFrame([], RETRAINING_SCHEMA), 0
    model_windows = np.array(list(models))
    available_at = np.array([end_times[cutoff] for cutoff in models])

    def predict(vectors: np.ndarray, start_times: np.ndarray) -> tuple[np.ndarray, ...]:
        latest = model_windows[
            np.searchsorted(available_at, start_times, side="right") - 1
        ]
        frozen = models[model_windows[0]].probabilities(vectors).argmax(axis=1)
        retrained = frozen.copy()
        for cutoff in np.unique(latest):
            retrained[latest == cutoff] = (
                models[cutoff].probabilities(vectors[latest == cutoff]).argmax(axis=1)
            )
        return latest, frozen, retrained

    eval_examples = examples.withColumn("start", unix_micros("window_start")).where(
        col("start") >= int(available_at[0])
    )
    output_schema = "model_window long, frozen long, retrained long"
    keep_cols = ["window_id", "window_start", "label", "weight"]
    predictions = map_columns(
        eval_examples, predict, ["embedding", "start"], output_schema, keep_cols
    )
    accuracy_exprs = (
        f"sum(if({kind} = label, weight, 0)) / sum(weight) {kind}_accuracy"
        for kind in ("frozen", "retrained")
    )
    agg_exprs = map(
        expr,
        ["sum(weight) n_samples", "max(model_window) model_window", *accuracy_exprs],
    )
    accuracies = predictions.groupBy(
        window_id, utc_date("window_start").alias("window_start")
    ).agg(*agg_exprs)
    return materialize(accuracies.where(col("n_samples") >= MIN_EXAMPLES)), len(models)


def evaluate_confidence_by_window(
    windows: Windows, clusters: DataFrame
) -> EvaluationResult:
    """Train on the clusters of window 1, and compute mean confidence, entropy and centroid distance per window."""
    examples = clusters.selectExpr(
        "article_id", "embedding", "cluster_id AS label", "1 AS weight"
    )
    classifier = fit_classifier(examples, c=1.0, binary=False)
    if classifier is None:
        return EvaluationResult(
            clusters.sparkSession.createDataFrame([], CONFIDENCE_SCHEMA)
        )
    centroids = np.zeros_like(classifier.weights[:, :-1])
    for label, centroid in class_centroids(examples, "label").collect():
        centroids[label] = centroid

    def compute_metrics(vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        probabilities = classifier.probabilities(vectors)
        entropy = -(probabilities * np.log(probabilities + ENTROPY_EPSILON)).sum(axis=1)
        offsets = (
            vectors - centroids[probabilities.argmax(axis=1)]
        ) / classifier.scaler.deviations
        return probabilities.max(axis=1), entropy, np.linalg.norm(offsets, axis=1)

    output_schema = ", ".join(f"{name} double" for name in CONFIDENCE_METRICS)
    metrics = map_columns(
        windows.docs,
        compute_metrics,
        ["embedding"],
        output_schema,
        keep=["published_at"],
    )
    by_window = windows.assign(metrics).groupBy(
        "window_id", utc_date("window_start").alias("window_start"), "n_docs"
    )
    means = materialize(
        by_window.agg(
            *(bround(avg(name), 4).alias(name) for name in CONFIDENCE_METRICS)
        )
    )
    size, accuracy = (
        predict_classes(examples, classifier)
        .selectExpr("count(*)", "avg(int(prediction = label))")
        .first()
    )
    return EvaluationResult(means, size, accuracy)


def evaluate_centroid_fit_by_window(windows: Windows, label_col: str) -> DataFrame:
    """Classify members by the nearest class centroid of window 1, and return mean distance and accuracy per window."""
    scaler = fit_first_window_scaler(windows)
    if scaler is None:
        return windows.docs.sparkSession.createDataFrame([], CENTROID_FIT_SCHEMA)
    centroids = store(class_centroids(windows.first_members, label_col))
    predictions = with_nearest_centroid(
        windows.docs.select("published_at", label_col, "embedding"),
        centroids,
        label_col,
        scaler,
    )
    return (
        windows.assign(predictions)
        .groupBy("window_id", "n_docs")
        .agg(
            count(label_col).alias("n_classed"),
            avg("distance").alias("centroid_dist"),
            avg((col("prediction") == col(label_col)).cast("int")).alias("accuracy"),
        )
    )


def compute_drift_correlations(
    scores: DataFrame, metric_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Correlate ``wkcs`` with each named column of the per-window tables in ``metric_tables``.

    Pair p is joined to window p for ``accuracy`` and to window p + 1 otherwise. Drift is ``confirmed`` to predict
    degradation if it has a clear negative correlation with accuracy, or a clear positive one with ``acc_drop``.
    """
    joined = scores.select("pair", "wkcs")
    for metric, by_window in metric_tables.items():
        pair = col("window_id") - (0 if metric == "accuracy" else 1)
        joined = joined.join(
            by_window.select(pair.alias("pair"), metric), "pair", "left"
        )
    correlations = compute_metric_correlations(joined, list(metric_tables), keys=())
    is_confirmed = "CASE metric WHEN 'accuracy' THEN correlation < -0.2 WHEN 'acc_drop' THEN correlation > 0.3 END"
    return correlations.withColumn("confirmed", expr(is_confirmed))
