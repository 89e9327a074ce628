"""Test the numerical kernels that tasks run on a single chunk."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from driftscope.kernels.axes import (
    merge_moments,
    moments_of,
    principal_axes,
    project_sides,
)
from driftscope.kernels.draws import sample_permutation_masks
from driftscope.kernels.features import FourierFeatures
from driftscope.kernels.transport import (
    relative_cost,
    relative_cost_1d,
    squared_distances,
)
from tests import brute_force

property_settings = settings(deadline=None, database=None, derandomize=True)


def grid_points(n_dims: int):
    """Return a strategy for points on a small integer grid, so that duplicates and ties are common."""
    return arrays(
        float,
        st.tuples(st.integers(1, 14), st.just(n_dims)),
        elements=st.integers(-3, 3),
    )


def exact_normalized_cost(a: np.ndarray, b: np.ndarray) -> float:
    cost = brute_force.distances(a, b)
    return brute_force.exact_transport_cost(cost) / (cost.max() or 1)


@property_settings
@given(grid_points(3), grid_points(3))
def test_small_transport_problems_are_solved_exactly(a, b):
    assert relative_cost(squared_distances(a, b)) == pytest.approx(
        exact_normalized_cost(a, b), abs=1e-8
    )


@property_settings
@given(grid_points(1), grid_points(1))
def test_sorted_matching_is_optimal_in_1d(a, b):
    assert relative_cost_1d(a[:, 0], b[:, 0]) == pytest.approx(
        exact_normalized_cost(a, b), abs=1e-12
    )


@pytest.mark.parametrize(
    ("a", "b", "cost"),
    [([0, 1], [2, 3], 4 / 9), ([0], [1, 2], 0.625), ([5, 5], [5], 0)],
)
def test_1d_costs_match_hand_computed_values(a, b, cost):
    assert relative_cost_1d(np.array(a, float), np.array(b, float)) == pytest.approx(
        cost
    )


@pytest.mark.parametrize(
    "shape", ["shifted", "identical", "hot copy", "outlier", "far from the origin"]
)
def test_large_transport_problems_are_solved_within_tolerance(shape):
    a, b = np.random.default_rng(0).normal(size=(2, 400, 20)) * np.geomspace(1, 0.1, 20)
    a, b = {
        "shifted": (a, b + 0.3),
        "identical": (a, a),
        "hot copy": (np.vstack([a[:250], np.tile(a[0], (150, 1))]), b),
        "outlier": (np.vstack([a[1:], 9 * a[0]]), b),
        "far from the origin": (a + 1e5, b + 1e5),
    }[shape]
    assert relative_cost(squared_distances(a, b)) == pytest.approx(
        exact_normalized_cost(a, b), abs=0.002
    )


@property_settings
@given(grid_points(4), grid_points(4))
def test_merged_moments_match_moments_of_union(a, b):
    for merged, expected in zip(
        merge_moments(moments_of(a), moments_of(b)), moments_of(np.vstack([a, b]))
    ):
        np.testing.assert_allclose(merged, expected, atol=1e-10)


@pytest.mark.parametrize("sizes", [(6, 9), (20, 90), (80, 70)])
@pytest.mark.parametrize("shared", [False, True])
def test_projection_matches_brute_force_for_wide_and_tall_matrices(sizes, shared):
    rng = np.random.default_rng(0)
    a, b = (
        rng.normal(size=(size, 40))[rng.integers(size, size=size)] + 3 for size in sizes
    )
    for actual, expected in zip(
        project_sides(a, b, 30, shared), brute_force.project_vectors(a, b, 30, shared)
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-8)


def test_identical_vectors_split_across_chunks_have_zero_principal_axes():
    vector = np.random.default_rng(0).normal(size=8)
    variances, axes = principal_axes(
        merge_moments(*(moments_of(np.tile(vector, (n, 1))) for n in (7, 13))), 5
    )
    assert axes.shape == (5, 8) and not axes.any() and not variances.any()


@property_settings
@given(st.integers(1, 300), st.integers(1, 300), st.integers(20, 200))
def test_chunked_permutation_masks_preserve_group_sizes(n_a, n_b, chunk_size):
    size = n_a + n_b
    masks = [
        sample_permutation_masks(
            offset, min(chunk_size, size - offset), n_a, n_b, 5, [1]
        )
        for offset in range(0, size, chunk_size)
    ]
    assert np.hstack(masks).sum(axis=1).tolist() == [n_a] * 5


@pytest.mark.parametrize("size", [5000, 5 * 10**10])
def test_permutation_mask_counts_match_sampling_without_replacement(size):
    counts_a = sample_permutation_masks(
        700, 2000, size * 2 // 5, size * 3 // 5, 400, [1]
    ).sum(axis=1)
    assert counts_a.mean() == pytest.approx(800, abs=3)
    assert counts_a.std() == pytest.approx(
        np.sqrt(2000 * 0.4 * 0.6 * (1 - 2000 / size)), rel=0.12
    )


def test_fourier_features_approximate_rbf_kernel():
    vectors = np.random.default_rng(0).normal(size=(30, 24)).astype(np.float32) / 5
    features = FourierFeatures(1.5, 2048, seed=1).sums(vectors, np.eye(30))
    np.testing.assert_allclose(
        features @ features.T, brute_force.rbf_kernel(vectors, vectors, 1.5), atol=0.04
    )
