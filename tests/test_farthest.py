"""Test the shuffle payload of the farthest-pair search using synthetic vectors."""

import numpy as np
import pytest

from driftscope.operators import farthest

POINTS = np.random.default_rng(0).normal(size=(200, 50))


def test_shuffle_bytes_per_point_are_small_and_independent_of_group_size():
    assignments = [
        farthest._assign_cells(POINTS, np.zeros(50), "a", bits) for bits in (1, 9, 20)
    ]
    (bytes_per_point,) = {
        points[0].nbytes * cells.shape[1] for points, cells in assignments
    }
    assert bytes_per_point < 500


@pytest.mark.parametrize("bits", [1, 9, 20])
def test_opposite_points_share_a_cell_in_every_round(bits):
    _, cells_a = farthest._assign_cells(POINTS[:1] + 3, np.full(50, 3.0), "a", bits)
    _, cells_b = farthest._assign_cells(-2 * POINTS[:1], np.zeros(50), "b", bits)
    assert (
        cells_a.tolist() == cells_b.tolist()
        and len(set(cells_a[0])) == cells_a.shape[1]
    )


@pytest.mark.parametrize("scale", [0, 1e-44, 1, 1e39])
@pytest.mark.parametrize("axes", [1, 4, 50])
def test_quantization_error_is_bounded_at_any_scale(scale, axes):
    offsets = scale * POINTS[:, :axes]
    centre = np.full(axes, 1000.0 * scale)
    errors = (
        farthest._dequantize_points(farthest._quantize_offsets(offsets), centre)
        - centre
        - offsets
    )
    assert (abs(errors) <= abs(offsets).max(axis=1, keepdims=True) / 250).all()
