"""Models that are fitted on early windows and then frozen: scaling, logistic regression and nearest centroids."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod, struct, xxhash64

from driftscope import runtime
from driftscope.kernels.kmeans import nearest
from driftscope.kernels.linear import Classifier, LossTerms, Scaler, minimize
from driftscope.operators.arrays import MATRIX_TYPE, from_cell, to_matrix
from driftscope.operators.centroids import dimension_sums, mean_vectors
from driftscope.operators.chunks import (
    assign_chunk,
    map_columns,
    map_rows,
    pack_chunks,
    sum_rows,
)
from driftscope.runtime import MaterializedTable, cached

EXAMPLES_PER_CHUNK = 8192
_EXAMPLE = ("embedding", "label", "weight")
_DISTANCES_PER_STEP = 2**22
_NEAREST_SCHEMA = "distance double, prediction string"


def fit_scaler(df: DataFrame) -> Scaler:
    """Fit a standard scaler on ``embedding``, using ``weight`` as a frequency weight. Requires at least one row."""
    vector = array_to_vector(col("embedding"))
    weight = col("weight").cast("double")
    summary = Summarizer.metrics("mean", "variance", "min", "max").summary(
        vector, weight
    )
    stats, weight_sum, squared_weight_sum = df.agg(
        summary, F.sum(weight), F.sum(weight * weight)
    ).first()
    means, variances, mins, maxs = (statistic.toArray() for statistic in stats)
    # Summarizer returns the unbiased weighted sample variance; convert it to the population variance.
    stddevs = np.sqrt(variances * (1 - squared_weight_sum / weight_sum**2))
    return Scaler(
        np.where(mins == maxs, mins, means), np.where(mins == maxs, 1.0, stddevs)
    )


def standardize_embeddings(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Standardize the ``embedding`` column with ``scaler``."""
    passthrough_cols = df.drop("embedding").columns
    return map_columns(
        df,
        lambda vectors: (scaler.scale(vectors),),
        ["embedding"],
        "embedding array<double>",
        passthrough_cols,
    )


def fit_classifier(
    examples: DataFrame, c: float, binary: bool = True
) -> Classifier | None:
    """Fit an L2-regularized logistic regression, or return None if there are fewer than two classes.

    The objective is ``c`` times the summed log loss plus half the sum of squared weights. ``examples`` must have
    ``article_id``, ``embedding``, a zero-based ``label`` and ``weight``.

    One random chunk provides a warm start, then Newton's method runs over all chunks. It converges in a few passes
    even on large, nearly separable classes, where MLlib's optimizer needs hundreds.
    """
    n_rows, min_label, max_label = examples.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        return None
    scaler = fit_scaler(examples)
    n_chunks = math.ceil(n_rows / EXAMPLES_PER_CHUNK)
    # The binary model's weights are the difference between the two class weight vectors, which doubles the penalty.
    effective_c = c / 2 if binary else c
    # With multiple chunks, a class may be missing from one; regularize the intercept so it does not diverge.
    intercept_penalty = 1.0 if n_chunks > 1 else 0.0

    def fit_chunk(*chunk: np.ndarray) -> tuple[np.ndarray]:
        initial_weights = np.zeros((max_label + 1, len(scaler.means) + 1))
        return (
            minimize(
                lambda w: Classifier(scaler, w).loss_terms(*chunk),
                initial_weights,
                effective_c,
                intercept_penalty,
            ),
        )

    def aggregate_loss_terms(weights: np.ndarray) -> LossTerms:
        loss_fn = Classifier(scaler, weights).loss_terms
        output_ddl = f"loss double, gradient {MATRIX_TYPE}, hessian {MATRIX_TYPE}"
        totals_df = sum_rows(
            chunks_df.withColumn("model", lit(0)),
            loss_fn,
            _EXAMPLE,
            output_ddl,
            ["model"],
            n_chunks,
        )
        return _collect_single_row(totals_df.drop("model"))

    chunks_df = pack_chunks(
        examples,
        [],
        assign_chunk(lit(n_rows), EXAMPLES_PER_CHUNK),
        n_rows,
        ["article_id", *_EXAMPLE],
    )
    with cached(chunks_df):
        (weights,) = _collect_single_row(
            map_rows(
                chunks_df.where("chunk = 0"),
                fit_chunk,
                _EXAMPLE,
                f"weights {MATRIX_TYPE}",
                keep=[],
            )
        )
        return Classifier(
            scaler,
            (
                minimize(aggregate_loss_terms, weights, effective_c)
                if n_chunks > 1
                else weights
            ),
        )


def _collect_single_row(df: DataFrame) -> tuple:
    return tuple(from_cell(column[0]) for column in df.toArrow().columns)


def predict_classes(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Replace ``embedding`` with the per-class ``probability`` and the most likely class as ``prediction``."""

    def predict_batch(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probabilities = classifier.probabilities(vectors)
        return probabilities, probabilities.argmax(axis=1)

    passthrough_cols = df.drop("embedding").columns
    return map_columns(
        df,
        predict_batch,
        ["embedding"],
        "probability array<double>, prediction int",
        passthrough_cols,
    )


def class_centroids(df: DataFrame, label_col: str) -> DataFrame:
    """Return the mean embedding of each non-null class as ``centroid``."""
    return mean_vectors(
        dimension_sums(df.where(col(label_col).isNotNull()), [label_col]), [label_col]
    ).drop("n_docs")


def with_nearest_centroid(
    df: DataFrame, centroids: MaterializedTable, label_col: str, scaler: Scaler
) -> DataFrame:
    """Replace ``embedding`` with the nearest centroid's label and distance after scaling. Ties go to the lowest label.

    Centroids are broadcast in shards of bounded size, and each row keeps its best match across all shards.
    """
    n_shards = math.ceil(centroids.n_bytes / runtime.BROADCAST_BYTES)
    passthrough_cols = df.drop("embedding").columns
    df = df.withColumn("best", lit(None).cast(f"struct<{_NEAREST_SCHEMA}>"))
    for shard_id in range(n_shards):
        shard = (
            centroids.frame.where(pmod(xxhash64(label_col), lit(n_shards)) == shard_id)
            .toArrow()
            .sort_by(label_col)
        )
        if shard.num_rows:
            names = shard[label_col].to_numpy()
            centres = to_matrix(shard["centroid"].combine_chunks())
            find_nearest = _make_nearest_centroid_fn(
                df.sparkSession, names, centres, scaler
            )
            retained_cols = (
                [*passthrough_cols, "embedding"]
                if shard_id < n_shards - 1
                else passthrough_cols
            )
            scored_df = map_columns(
                df,
                find_nearest,
                ["embedding"],
                _NEAREST_SCHEMA,
                keep=[*retained_cols, "best"],
            )
            df = scored_df.select(
                *retained_cols,
                least("best", struct("distance", "prediction")).alias("best"),
            )
    return df.where("best IS NOT NULL").select(*passthrough_cols, "best.*")


def _make_nearest_centroid_fn(
    spark: SparkSession, names: np.ndarray, centres: np.ndarray, scaler: Scaler
) -> Callable:
    unique_indices = np.sort(np.unique(centres, axis=0, return_index=True)[1])
    broadcast_centroids = spark.sparkContext.broadcast(
        (names[unique_indices], scaler.scale(centres[unique_indices]))
    )

    def find_nearest(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        (names, centres), scaled = broadcast_centroids.value, scaler.scale(vectors)
        batches = np.array_split(
            scaled, math.ceil(len(scaled) * len(centres) / _DISTANCES_PER_STEP)
        )
        nearest_indices = np.concatenate([nearest(batch, centres) for batch in batches])
        return (
            np.linalg.norm(scaled - centres[nearest_indices], axis=1),
            names[nearest_indices],
        )

    return find_nearest
