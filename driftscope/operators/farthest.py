"""Maximum distance between two sides that are too large for an exhaustive pairwise search.

Each bounded tile of a comparison selects candidates from side a: the points with the largest distances in the tile,
and the strongest outliers. The top candidates are compared with all of side b to find that side's farthest points.
The search then alternates sides until the distance converges. The result is always the distance of an actual pair.

Any tiling that covers both sides works. The tiles from :func:`build_opposite_tiles` also find pairs that are not
outliers and are far apart only because they point in opposite directions, as with unit vectors.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
)

from driftscope.kernels.axes import moments_of, principal_axes
from driftscope.kernels.kmeans import distinct
from driftscope.kernels.transport import squared_distances
from driftscope.operators.arrays import MATRIX_TYPE
from driftscope.operators.chunks import (
    group_by_chunk,
    map_rows,
    merge_partial_aggregates,
    unpack_chunks,
)
from driftscope.operators.comparisons import MAX_SIDE_SIZE, Comparisons
from driftscope.runtime import MaterializedTable, store, iterate_until_converged

PROBES = 64
NOMINEES = ("reach", "remote", "oddness", "odd")
NOMINEES_SCHEMA = f"reach array<double>, remote {MATRIX_TYPE}, oddness array<double>, odd {MATRIX_TYPE}"
# A comparison has converged when an iteration increases its maximum distance by less than this fraction.
_SETTLED = 1e-3
_MOST_TURNS = 100
# Every hashing round shuffles all points, so the number of rounds must not depend on the size of the sides.
_ROUNDS = 7
# A point is compared with at most 2 ** _BITS_PER_CUT directions at a time. Finer cells concatenate several hashes.
_BITS_PER_CUT = 9
# Within a tile, an axis with less than this fraction of the first axis's variance may be pure quantization noise.
_ROUNDING_VARIANCE = 1e-4


def select_farthest_candidates(
    a: np.ndarray, distances: np.ndarray, min_variance_ratio: float = 0.0
) -> tuple[np.ndarray, ...]:
    """Return a tile's top side-a scores and points, by maximum distance to side b and by Mahalanobis distance."""
    moments = moments_of(a)
    variances, axes = principal_axes(moments, a.shape[1])
    variances = np.maximum(variances, min_variance_ratio * variances[0])
    outlier_scores = ((a - moments[1]) @ axes.T) ** 2 @ (
        1 / np.where(variances > 0, variances, np.inf)
    )
    return *_select_top_points(distances.max(axis=1), a), *_select_top_points(
        outlier_scores, a
    )


def tile_nominees(
    a: np.ndarray, centre_a: np.ndarray, b: np.ndarray, centre_b: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Dequantize a tile from :func:`build_opposite_tiles` and apply :func:`select_farthest_candidates` to it."""
    a = _dequantize_points(a, centre_a)
    b = _dequantize_points(b, centre_b)
    dtype = np.float32 if abs(a).max() < np.finfo(np.float32).max else float
    distances, farthest, outlier_scores, outliers = select_farthest_candidates(
        a, squared_distances(a, b), _ROUNDING_VARIANCE
    )
    return distances, farthest.astype(dtype), outlier_scores, outliers.astype(dtype)


def build_opposite_tiles(
    projected_chunks: DataFrame, comparisons: Comparisons, tile_rows: int
) -> DataFrame:
    """Build matrices ``a`` and ``b`` of up to roughly ``tile_rows`` rows, whose points lie in opposite directions.

    Each round hashes a point to the cell of the nearest random direction from its centre (Andoni et al., 2015), with
    side b negated. Larger sides use more directions. Oversized cells are split across several tiles.

    Points are quantized to one byte per axis for the shuffle. That is enough to select candidates; the iterative
    search measures the original points.
    """
    keys = comparisons.sized_keys
    cell_keys = [*keys, "cell"]
    bits = expr(f"int(greatest(ceil(log2({MAX_SIDE_SIZE} / {tile_rows})), 1))")
    output_schema = "point array<array<long>>, cells array<array<long>>"
    input_cols = ["coords", "centre", "side", "bits"]
    keep_cols = [*keys, "side", "chunk"]
    hashed = unpack_chunks(
        map_rows(
            projected_chunks.withColumn("bits", bits),
            _assign_cells,
            input_cols,
            output_schema,
            keep_cols,
        ),
        keep_cols,
        ["point", "cells"],
    )
    points = hashed.select(*keep_cols, "point", explode("cells").alias("cell"))

    part_counts = (
        expr(f"ceil(count_if(side = '{side}') / {tile_rows}) AS parts_{side}")
        for side in "ab"
    )
    cell_sizes = points.groupBy(*cell_keys).agg(
        count("*").alias("n_points"), *part_counts
    )
    joined = store(cell_sizes.where("least(parts_a, parts_b) > 0")).attach_skewed(
        points, cell_keys, col("n_points")
    )
    n_parts = "if(side = 'a', parts_a, parts_b)"
    part = expr(
        f"explode(sequence(pmod(xxhash64(chunk, point), {n_parts}), greatest(parts_a, parts_b) - 1, {n_parts}))"
    )
    side_aggs = (
        expr(
            f"sort_array(collect_list(point) FILTER (WHERE side = '{side}')) AS {side}"
        )
        for side in "ab"
    )
    tiles = group_by_chunk(
        joined.withColumn("part", part),
        [*cell_keys, "part"],
        8 * comparisons.sizes.total,
    ).agg(*side_aggs)
    chunk_id = pmod("place", lit(8 * comparisons.sizes.most // tile_rows + 1))
    return tiles.where("size(a) > 0 AND size(b) > 0").withColumn("chunk", chunk_id)


def _assign_cells(
    coords: np.ndarray, centre: np.ndarray, side: str, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct points, quantized, and their cell in each round.

    The first round puts all points in one cell, so that every side is matched with its counterpart.
    """
    offsets = distinct(coords)[0] - centre
    rng = np.random.default_rng(0)
    codes = np.zeros((len(offsets), _ROUNDS), np.int64)
    for bit_offset in range(0, bits, _BITS_PER_CUT):
        n_axes = 2 ** min(bits - bit_offset, _BITS_PER_CUT) // 2
        for round_idx, axes in enumerate(
            rng.normal(size=(_ROUNDS, len(centre), n_axes))
        ):
            projections = offsets @ (
                axes / np.linalg.norm(axes, axis=0) * (1 if side == "a" else -1)
            )
            nearest = abs(projections).argmax(axis=1)
            codes[:, round_idx] = 2 * (codes[:, round_idx] * n_axes + nearest) + (
                projections[np.arange(len(nearest)), nearest] > 0
            )
    return _quantize_offsets(offsets), np.column_stack(
        [np.full(len(offsets), -1), codes * _ROUNDS + np.arange(_ROUNDS)]
    )


def _quantize_offsets(offsets: np.ndarray) -> np.ndarray:
    """Pack each row into 64-bit words: a float32 log2 scale followed by one quantized int8 value per axis."""
    exponents = np.log2(
        np.maximum(abs(offsets).max(axis=1, keepdims=True) / 127, 1e-300)
    ).astype(np.float32)
    quantized = np.rint(offsets / np.exp2(exponents, dtype=float)).astype(np.int8)
    padding = np.zeros((len(quantized), -(4 + quantized.shape[1]) % 8), np.int8)
    return np.hstack([exponents.view(np.int8), quantized, padding]).view(np.int64)


def _dequantize_points(packed: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return centre + packed.view(np.int8)[:, 4 : 4 + len(centre)] * np.exp2(
        packed.view(np.float32)[:, :1], dtype=float
    )


def compute_max_distances(
    projected_chunks: DataFrame, candidates: DataFrame, keys: list[str], max_chunks: int
) -> DataFrame:
    """Compute each comparison's ``max_sq_dist`` from its chunks and per-tile :func:`select_farthest_candidates`."""

    def find_farthest(
        coords: np.ndarray, *probes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _select_top_points(
            squared_distances(np.vstack(probes), coords).max(axis=0), coords
        )

    def run_iteration(state: MaterializedTable, iteration: int) -> DataFrame:
        side = "ba"[iteration % 2]
        probe_cols = ["remote"] if iteration else ["remote", "odd"]
        opposite = state.attach_skewed(
            projected_chunks.where(col("side") == side), keys, col(f"n_{side}")
        )
        output_schema = f"reach array<double>, remote {MATRIX_TYPE}"
        group_cols = [*keys, "max_sq_dist"]
        partials = map_rows(
            opposite,
            find_farthest,
            ["coords", *probe_cols],
            output_schema,
            keep=[*group_cols, "chunk"],
        )
        new_max = greatest(array_max("reach"), lit(0.0))
        updates = {
            "max_sq_dist": new_max,
            "settled": new_max <= col("max_sq_dist") * (1 + _SETTLED),
        }
        return merge_partial_aggregates(
            partials, group_cols, _merge_candidates, max_chunks
        ).withColumns(updates)

    top_candidates = merge_partial_aggregates(
        candidates.select(*keys, "chunk", *NOMINEES),
        keys,
        _merge_candidates,
        max_chunks,
    )
    initial_state = store(top_candidates.withColumn("max_sq_dist", lit(-1.0)))
    return iterate_until_converged(
        initial_state, run_iteration, _MOST_TURNS
    ).frame.select(*keys, "max_sq_dist")


def _select_top_points(
    scores: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top scores and their points, deduplicated by score so that duplicate points count only once."""
    unique_scores, indices = np.unique(scores, return_index=True)
    return unique_scores[-PROBES:], points[indices[-PROBES:]]


def _merge_candidates(left: tuple, right: tuple) -> tuple:
    merged = [np.concatenate(arrays) for arrays in zip(left, right)]
    return tuple(
        array
        for ranking in zip(merged[::2], merged[1::2])
        for array in _select_top_points(*ranking)
    )
