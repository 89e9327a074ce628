"""Estimate how much the optimal transport cost drops when points can be matched across blocks.

Assign arbitrary dual potentials to the points on one side, and take the c-transform for each point on the other: the
minimum of distance minus potential. Its mean plus the mean potential is a lower bound on the optimal cost (Kantorovich
duality). A random sample of probes estimates the mean over all points to within 0.007 of the maximum distance,
regardless of input size. Each probe is compared with every point on the other side, so reposts are found regardless
of their id or how far apart they are.

The same bound is computed within a single block, whose true cost is known, to calibrate the duality gap.
"""

import numpy as np

from driftscope.kernels.transport import compute_row_potentials, squared_distances

PROBES = 512
MAX_ANCHORS = 1024
# Potentials fitted on one block capture broad drift but only add noise when there are many small story clusters,
# so compute the bound with and without them and use the tighter one.
_POTENTIAL_WEIGHTS = (0.0, 1.0)
# Maximum amount by which an estimate may exceed the lower bound, as a fraction of the maximum distance.
_MAX_SLACK = 0.03

# Running sums and minima over the points that one side's probes have been compared with.
ProbeStats = tuple[np.ndarray, np.ndarray]


def choose_anchors(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Sample a block's source points and append their dual potentials, which can then be extended to any point."""
    return _sample_evenly(
        np.column_stack(
            [source, compute_row_potentials(squared_distances(source, target))]
        ).astype(source.dtype),
        MAX_ANCHORS,
    )


def choose_probes(
    anchors: np.ndarray, chunk: np.ndarray, anchor_fraction: float = 0.0
) -> np.ndarray:
    """Sample probes from a chunk and append each probe's squared near-duplicate radius.

    Anchors' potentials differ from those of other points, so anchors are sampled in proportion to their fraction of
    the side.
    """
    n_probes = min(PROBES, len(chunk))
    n_anchors = round(n_probes * anchor_fraction)
    probes = np.vstack(
        [
            _sample_evenly(anchors[:, :-1], n_anchors),
            _sample_evenly(chunk, n_probes - n_anchors),
        ]
    )
    distances = squared_distances(probes, anchors[:, :-1])
    squared_radii = np.maximum(
        np.quantile(distances, 0.25, axis=1) / 2, 1e-5 * distances.max()
    )
    return np.column_stack([probes, squared_radii]).astype(chunk.dtype)


def compute_probe_stats(
    anchors: np.ndarray, probes: np.ndarray, source: np.ndarray, target: np.ndarray
) -> ProbeStats:
    """Compute mergeable statistics for the source side's probes over one block.

    The sums have one row per side: its point count, total potential and neighbour count within each probe's radius.
    The minima are each probe's lowest potential-adjusted cost for each potential weight, both over all target points
    and over those outside its radius.
    """

    def compute_potentials(points: np.ndarray) -> np.ndarray:
        return (squared_distances(anchors[:, :-1], points) - anchors[:, -1:]).min(
            axis=0
        )

    points = probes[:, :-1]
    squared_radii = probes[:, -1:]
    target_potentials = compute_potentials(target)
    distances = squared_distances(points, target)
    source_in_radius = squared_distances(points, source) <= squared_radii
    target_in_radius = distances <= squared_radii
    sums = [
        [
            len(source),
            compute_potentials(source).sum(dtype=float),
            *source_in_radius.sum(axis=1),
        ],
        [
            len(target),
            target_potentials.sum(dtype=float),
            *target_in_radius.sum(axis=1),
        ],
    ]
    cost_matrices = (distances, np.where(target_in_radius, np.inf, distances))
    probe_potentials = compute_potentials(points)
    min_costs = [
        [
            (cost - weight * target_potentials).min(axis=1) + weight * probe_potentials
            for weight in _POTENTIAL_WEIGHTS
        ]
        for cost in cost_matrices
    ]
    return np.array(sums, float), np.array(min_costs, float)


def merge_probe_stats(left: ProbeStats, right: ProbeStats) -> ProbeStats:
    return left[0] + right[0], np.minimum(left[1], right[1])


def lower_bound(sums: np.ndarray, min_costs: np.ndarray) -> float:
    """Compute a lower bound on the transport cost from probe statistics.

    Source mass within a probe's radius is matched locally up to the target mass there, and the rest outside the radius.
    """
    source_means, target_means = sums[:, 1:] / sums[:, :1]
    unmatched_fraction = np.maximum(
        source_means[1:] - target_means[1:], 0
    ) / np.maximum(source_means[1:], 1e-300)
    costs = min_costs[0] + unmatched_fraction * np.where(
        unmatched_fraction > 0, min_costs[1] - min_costs[0], 0
    )
    return float(
        (
            costs.mean(axis=1)
            + np.multiply(_POTENTIAL_WEIGHTS, target_means[0] - source_means[0])
        ).max()
    )


def estimate_total_cost(
    block_cost: float, block_bound: float, global_bound: float, max_distance: float
) -> float:
    """Estimate the overall relative cost by scaling the global lower bound by a block's cost-to-bound ratio.

    The per-block plans together form a feasible transport plan, so the estimate is capped at their cost.
    """
    if min(max_distance, global_bound, block_cost) <= 0:
        return 0.0
    calibrated_cost = global_bound / np.clip(block_bound / block_cost, 0.5, 1)
    return (
        min(calibrated_cost, global_bound + _MAX_SLACK * max_distance, block_cost)
        / max_distance
    )


def _sample_evenly(rows: np.ndarray, max_rows: int) -> np.ndarray:
    return rows[
        np.linspace(0, len(rows), min(max_rows, len(rows)), endpoint=False).astype(int)
    ]
