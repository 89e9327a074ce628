"""Exercise the large-input code paths by lowering their size thresholds. These paths must not change any result."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr
from driftscope.operators import chunks, classifiers, discrepancy, farthest, transport
from driftscope.operators.arrays import to_cells
from driftscope.operators.comparisons import compare_to_first, compare_consecutive
from driftscope.operators.drift import (
    FIRST_AXIS_SCORING,
    ScoringConfig,
    compute_first_axis_histograms,
    score,
)
from driftscope.operators.sampling import add_gaussian_noise
from driftscope.plans import alerts, drift, messages, windows
from driftscope.plans.common import read_window_pairs, read_vector_windows
from tests import brute_force
from tests.made_up import make_vector_rows, write_tables
from tests.support import assert_frames_close, to_pandas


@pytest.fixture(scope="module")
def uneven(tmp_path_factory) -> str:
    """Write tables with skewed windows of about 600, 600, 330 and 40 vectors, a third of which are identical."""
    rng = np.random.default_rng(2)
    days = [0, *rng.uniform(0, 45, 900), *rng.uniform(45, 75, 40), 75]
    vectors = (
        rng.normal(size=(len(days), 64)) * np.geomspace(1, 1e-4, 64)
        + np.array(days)[:, None] / 200
    )
    vectors[::3] = vectors[0]
    return write_tables(
        tmp_path_factory.mktemp("uneven"),
        article_vectors=make_vector_rows(days, vectors),
    )


@pytest.mark.parametrize("shared", [False, True])
def test_distributed_first_axis_scores_are_exact(spark, uneven, shared):
    scores = score(
        read_window_pairs(spark, uneven),
        replace(FIRST_AXIS_SCORING, shared_axes=shared, block_rows=200),
    )
    assert_frames_close(to_pandas(scores), brute_force.stored_drift(uneven, 1, shared))


@pytest.mark.parametrize(
    "kind", ["series", "topics", "against the first", "noisy copies"]
)
def test_distributed_scores_match_single_block_for_every_comparison_type(
    spark, uneven, kind
):
    vector_windows = read_vector_windows(spark, uneven)
    tagged = vector_windows.with_docs(
        vector_windows.docs.withColumn(
            "tag", expr("nullif(least(article_id % 9, 2), 0)")
        )
    )
    comparisons = {
        "series": lambda: compare_consecutive(tagged, by=["tag"]),
        "topics": lambda: compare_consecutive(tagged).split_by("tag", min_side=5),
        "against the first": lambda: compare_to_first(tagged),
        "noisy copies": lambda: add_gaussian_noise(
            compare_consecutive(tagged), rounds=2, noise=0.01
        ),
    }[kind]()
    distributed, single_block = (
        to_pandas(score(comparisons, replace(FIRST_AXIS_SCORING, block_rows=rows)))
        for rows in (150, 2048)
    )
    assert single_block["n_a"].max() > 300
    assert_frames_close(distributed, single_block)


def test_distributed_histograms_are_exact(spark, uneven):
    pairs = read_window_pairs(spark, uneven)
    assert_frames_close(
        to_pandas(compute_first_axis_histograms(pairs, block_rows=200)),
        to_pandas(compute_first_axis_histograms(pairs)),
    )


def test_blockwise_transport_approximates_single_block_transport(spark, uneven):
    pairs = read_window_pairs(spark, uneven)
    assert_frames_close(
        to_pandas(score(pairs, ScoringConfig(block_rows=128))),
        to_pandas(score(pairs)),
        wasserstein=0.02,
        wkcs=0.012,
    )


def test_task_retries_do_not_change_scores(spark, uneven, monkeypatch):
    def compute_scores() -> pd.DataFrame:
        return to_pandas(
            score(read_window_pairs(spark, uneven), ScoringConfig(block_rows=200))
        )

    def fail_on_first_attempt(values, kind):
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 4 == 0
        ):
            raise ConnectionError("made-up loss of an executor")
        return to_cells(values, kind)

    expected = compute_scores()
    monkeypatch.setattr(chunks, "to_cells", fail_on_first_attempt)
    assert_frames_close(compute_scores(), expected)


def test_blockwise_cost_is_extrapolated_to_single_block_cost(spark, tmp_path):
    """With 50 equal-variance dimensions, the uncorrected 16-block estimate would overstate the cost by about 0.04."""
    vectors = np.random.default_rng(8).normal(size=(6000, 64))
    pairs = read_window_pairs(
        spark,
        write_tables(
            tmp_path,
            article_vectors=make_vector_rows(np.linspace(0, 45, 6000), vectors),
        ),
    )
    blockwise, single_block = (
        to_pandas(score(pairs, ScoringConfig(block_rows=rows))) for rows in (256, 2048)
    )
    assert_frames_close(blockwise, single_block, wasserstein=0.01, wkcs=0.006)


def test_probes_find_max_distance_across_blocks(spark, uneven, monkeypatch):
    monkeypatch.setattr(farthest, "PROBES", 16)
    scale = to_pandas(
        transport.compute_cost_scale(
            read_window_pairs(spark, uneven), 50, block_rows=128
        )
    )
    costs = [
        brute_force.distances(*brute_force.project_vectors(a.vectors, b.vectors))
        for a, b in brute_force.build_window_pairs(uneven)
    ]
    assert_frames_close(
        scale,
        pd.DataFrame(
            {"mean_sq_dist": cost.mean(), "max_sq_dist": cost.max()} for cost in costs
        ),
    )


def test_probes_find_opposite_points_that_are_not_outliers_within_their_blocks(
    spark, tmp_path
):
    vectors = np.random.default_rng(9).normal(size=(1500, 64)) * np.geomspace(
        1, 1e-9, 64
    )
    vectors[:, 8:] = 0
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[10], vectors[1400] = 1.2 * np.eye(64)[20], -1.2 * np.eye(64)[20]
    tables = write_tables(
        tmp_path, article_vectors=make_vector_rows(np.linspace(0, 45, 1500), vectors)
    )
    scale = transport.compute_cost_scale(
        read_window_pairs(spark, tables), 50, block_rows=128
    ).first()
    assert scale.max_sq_dist == pytest.approx(2.4**2, rel=0.01)


def test_permutation_test_on_fourier_features_approximates_exact_kernel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(discrepancy, "_FEATURE_CHUNK_ROWS", 100)
    monkeypatch.setattr(discrepancy, "_BANDWIDTH_CHUNK_ROWS", 100)
    days = np.linspace(0, 105, 1000)
    vectors = np.random.default_rng(5).normal(size=(1000, 64)) * np.geomspace(
        1, 0.01, 64
    ) + 0.1 * (days[:, None] > 75)
    tables = write_tables(tmp_path, article_vectors=make_vector_rows(days, vectors))
    vector_windows, (first, *later) = read_vector_windows(
        spark, tables
    ), brute_force.build_windows(brute_force.usable_vectors(tables))

    bandwidth = discrepancy.median_bandwidth(
        vector_windows.first_members, vector_windows.first_size
    )
    assert bandwidth == pytest.approx(
        np.median(brute_force.distances(first.vectors, first.vectors)), rel=0.02
    )
    actual = to_pandas(
        discrepancy.permutation_test(compare_to_first(vector_windows), bandwidth)
    )
    expected = [
        brute_force.permutation_test(first.vectors, window.vectors, bandwidth)
        for window in later
    ]
    assert_frames_close(
        actual,
        pd.DataFrame(expected, columns=["mmd", "p_value"]),
        mmd=0.002,
        p_value=0.15,
    )
    assert actual["is_drift"].tolist()[-2:] == [True, True]


@pytest.mark.parametrize("binary", [True, False])
def test_classifier_fitted_over_many_chunks_is_optimal(spark, monkeypatch, binary):
    monkeypatch.setattr(classifiers, "EXAMPLES_PER_CHUNK", 100)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(700, 6)).astype(np.float32)
    weights = rng.integers(1, 4, 700)
    # Separable classes, one of which is so rare that most chunks do not contain it.
    labels = np.where(
        np.arange(700) < 2, 0, 1 if binary else 1 + vectors[:, :3].argmax(axis=1)
    )
    rows = zip(range(700), vectors.tolist(), labels.tolist(), weights.tolist())
    examples = spark.createDataFrame(
        rows, "article_id long, embedding array<float>, label int, weight long"
    )

    fitted = classifiers.fit_classifier(examples, c=2.0, binary=binary)
    train_data = np.repeat(vectors.astype(float), weights, axis=0), np.repeat(
        labels, weights
    )
    optimal_model = brute_force.fit_logistic_regression(
        *train_data, c=1.0 if binary else 2.0
    )
    np.testing.assert_allclose(
        fitted.probabilities(vectors), optimal_model(vectors), atol=1e-4
    )
