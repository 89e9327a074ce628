"""Optimal transport between comparison sides of any size. Uses every vector and scales linearly with their count.

In one dimension the result is exact: a distributed sort matches the sides by rank. In higher dimensions both sides
are randomly split into equal-sized blocks, and transport is solved per block (Fatras et al., 2020). This overestimates
the cost, because a point's best match, such as its repost, is usually in another block. The bias is
:mod:`estimated against the full opposite side <driftscope.kernels.partners>` in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    sequence,
    sqrt,
)

from driftscope.functions.numbers import ratio_or_zero
from driftscope.kernels.axes import comparison_axes, mean_squared_distance, moments_of
from driftscope.kernels.partners import (
    choose_anchors,
    choose_probes,
    lower_bound,
    merge_probe_stats,
    compute_probe_stats,
    estimate_total_cost,
)
from driftscope.kernels.transport import quantile_cost, relative_cost, squared_distances
from driftscope.operators.arrays import MATRIX_TYPE
from driftscope.operators.chunks import (
    added,
    group_by_chunk,
    collect_sorted,
    map_rows,
    merge_partial_aggregates,
)
from driftscope.operators.comparisons import MAX_SIDE_SIZE, SIDE_SIZE, Comparisons
from driftscope.operators.farthest import (
    NOMINEES_SCHEMA,
    compute_max_distances,
    select_farthest_candidates,
    build_opposite_tiles,
    tile_nominees,
)
from driftscope.operators.ordering import with_row_index
from driftscope.operators.projection import BLOCK_ROWS, ChunkingStrategy, project
from driftscope.runtime import cached, materialize, store, estimate_num_partitions

SLAB_ROWS = 65_536
_PANEL_COLUMNS = ("anchors_a", "probes_a", "anchors_b", "probes_b")
_PANEL_STATS_COLUMNS = ("sums_a", "offers_a", "sums_b", "offers_b")


def compute_wasserstein_1d(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``wasserstein`` of each comparison's ``value`` column; ``keys`` must include both side sizes.

    Each value covers a quantile interval of its side. Quantiles are bucketed into slabs, which are matched in parallel.
    """
    ranked_df = with_row_index(values_df, [*keys, "side"], ["value", "article_id"])
    sized_df = ranked_df.withColumns(
        {"size": expr(SIDE_SIZE), "slabs": expr(f"ceil({MAX_SIDE_SIZE} / {SLAB_ROWS})")}
    )
    slab = expr(
        "explode(sequence(floor(position / size * slabs), ceil((position + 1) / size * slabs) - 1))"
    )
    agg_exprs = (
        f"{agg_sql} FILTER (WHERE side = '{side}') AS {name}_{side}"
        for side in "ab"
        for name, agg_sql in (
            ("values", "collect_list(value)"),
            ("first", "min(position)"),
        )
    )
    slabs = (
        sized_df.withColumn("slab", slab)
        .groupBy(*keys, "slabs", "slab")
        .agg(*map(expr, agg_exprs))
    )
    slab_costs_df = map_rows(
        slabs,
        _compute_slab_cost,
        ["values_a", "first_a", "n_a", "values_b", "first_b", "n_b", "slab", "slabs"],
        "cost double, min_a double, max_a double, min_b double, max_b double",
        keep=keys,
    )
    max_sq_dist = expr(
        "pow(greatest(max(max_a) - min(min_b), max(max_b) - min(min_a)), 2)"
    )
    return slab_costs_df.groupBy(*keys).agg(
        ratio_or_zero(F.sum("cost"), max_sq_dist).alias("wasserstein")
    )


def _compute_slab_cost(
    a: np.ndarray,
    first_a: int,
    n_a: int,
    b: np.ndarray,
    first_b: int,
    n_b: int,
    slab: int,
    slabs: int,
) -> tuple[float, ...]:
    a, b = np.sort(a), np.sort(b)
    cdf_a = (first_a + 1 + np.arange(len(a))) / n_a
    cdf_b = (first_b + 1 + np.arange(len(b))) / n_b
    return (
        quantile_cost(a, cdf_a, b, cdf_b, slab / slabs, (slab + 1) / slabs),
        a[0],
        a[-1],
        b[0],
        b[-1],
    )


def compute_block_wasserstein(
    projected_df: DataFrame, comparisons: Comparisons, chunking: ChunkingStrategy
) -> DataFrame:
    """Estimate each comparison's ``wasserstein`` from its projected vectors, which are read several times."""
    keys = comparisons.sized_keys
    max_chunks = chunking.most_chunks(comparisons)

    def solve_block(a: np.ndarray, b: np.ndarray, *panels: np.ndarray) -> tuple:
        distances = squared_distances(a, b)
        cost = relative_cost(distances) * float(distances.max())
        return (
            1,
            cost,
            *compute_probe_stats(*panels[:2], a, b),
            *compute_probe_stats(*panels[2:], b, a),
            *select_farthest_candidates(a, distances),
        )

    def merge_stats(left: tuple, right: tuple) -> tuple:
        return (
            *added(left[:2], right[:2]),
            *merge_probe_stats(left[2:4], right[2:4]),
            *merge_probe_stats(left[4:], right[4:]),
        )

    def finalize_cost(
        block_bound: float,
        max_sq_dist: float,
        n_blocks: int,
        cost: float,
        *probe_stats: np.ndarray,
    ) -> tuple[float]:
        global_bound = max(lower_bound(*probe_stats[:2]), lower_bound(*probe_stats[2:]))
        return (
            estimate_total_cost(
                cost / n_blocks, block_bound, global_bound, max_sq_dist
            ),
        )

    panels = store(_build_panels(projected_df, comparisons, chunking))
    blocks_df = panels.attach_skewed(
        _join_blocks(projected_df, comparisons, chunking), keys, expr(MAX_SIDE_SIZE)
    )
    group_cols = [*keys, "block_bound"]
    agg_cols = ["n_blocks", "cost", *_PANEL_STATS_COLUMNS]
    output_schema = f"n_blocks long, cost double, {_matrix_schema(_PANEL_STATS_COLUMNS)}, {NOMINEES_SCHEMA}"
    block_stats_df = materialize(
        map_rows(
            blocks_df,
            solve_block,
            ["a", "b", *_PANEL_COLUMNS],
            output_schema,
            keep=[*group_cols, "chunk"],
        )
    )
    max_dist_df = compute_max_distances(projected_df, block_stats_df, keys, max_chunks)
    totals_df = merge_partial_aggregates(
        block_stats_df.select(*group_cols, "chunk", *agg_cols),
        group_cols,
        merge_stats,
        max_chunks,
    ).join(max_dist_df, keys)
    return map_rows(
        totals_df,
        finalize_cost,
        ["block_bound", "max_sq_dist", *agg_cols],
        "wasserstein double",
        keep=keys,
    )


def _build_panels(
    projected_df: DataFrame, comparisons: Comparisons, chunking: ChunkingStrategy
) -> DataFrame:
    """Select each side's anchors from block 1 and probes from block 0, and compute ``block_bound`` on block 0."""
    keys = comparisons.sized_keys

    def select_panels(
        n_a: int,
        n_b: int,
        a: np.ndarray,
        next_a: np.ndarray,
        b: np.ndarray,
        next_b: np.ndarray,
    ) -> tuple:
        panels, bounds = [], []
        for n_rows, source, target, anchor_blocks in (
            (n_a, a, b, (next_a, next_b)),
            (n_b, b, a, (next_b, next_a)),
        ):
            anchors = choose_anchors(*anchor_blocks)
            panels += [anchors, choose_probes(anchors, source, len(anchors) / n_rows)]
            bounds.append(
                lower_bound(
                    *compute_probe_stats(
                        anchors, choose_probes(anchors, source), source, target
                    )
                )
            )
        return *panels, max(bounds)

    n_chunks = chunking.chunk_count(SIDE_SIZE)
    first_blocks_df = projected_df.withColumns(
        {"block": col("chunk") % n_chunks, "n_blocks": n_chunks}
    ).where("block < 2")
    block_filters = {
        f"{side}_{block}": f"side = '{side}' AND block = {block} % n_blocks"
        for side in "ab"
        for block in (0, 1)
    }
    agg_exprs = (
        collect_sorted(["article_id", "coords"], expr(predicate))["coords"].alias(name)
        for name, predicate in block_filters.items()
    )
    output_schema = f"{_matrix_schema(_PANEL_COLUMNS)}, block_bound double"
    n_rows = min(
        comparisons.sizes.total,
        len(block_filters) * chunking.block_rows * comparisons.index.n_rows,
    )
    return map_rows(
        group_by_chunk(first_blocks_df, keys, n_rows).agg(*agg_exprs),
        select_panels,
        ["n_a", "n_b", *block_filters],
        output_schema,
        keep=keys,
    )


def _matrix_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} {MATRIX_TYPE}" for name in names)


def compute_cost_scale(
    comparisons: Comparisons, n_axes: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute the exact mean and the maximum squared distance between the sides, and their ratio, ``mean_cost``."""
    keys = comparisons.sized_keys
    chunking = ChunkingStrategy(block_rows)

    def compute_distance_stats(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
        moments_a = moments_of(a)
        moments_b = moments_of(b)
        axes_a, axes_b = comparison_axes(moments_a, moments_b, n_axes, shared=False)
        max_sq_dist = float(squared_distances(a @ axes_a.T, b @ axes_b.T).max())
        return mean_squared_distance(moments_a, axes_a, moments_b, axes_b), max_sq_dist

    def compute_unchunked(subset: Comparisons) -> DataFrame:
        return map_rows(
            subset.whole(),
            compute_distance_stats,
            ["a", "b"],
            "mean_sq_dist double, max_sq_dist double",
            keep=keys,
        )

    def compute_chunked(subset: Comparisons) -> DataFrame:
        projection = project(subset, n_axes, dealing=chunking)
        centroid_exprs = (
            expr(f"first(centre) FILTER (WHERE side = '{side}') AS centre_{side}")
            for side in "ab"
        )
        centroids = projection.fitted.view(
            projection.fitted.frame.groupBy(*keys).agg(*centroid_exprs)
        )
        with cached(projection.pieces(precision=np.float64)) as projected_df:
            tiles_df = centroids.attach_skewed(
                build_opposite_tiles(projected_df, subset, 2 * block_rows),
                keys,
                expr(MAX_SIDE_SIZE),
            )
            input_cols = ["a", "centre_a", "b", "centre_b"]
            candidates_df = map_rows(
                tiles_df,
                tile_nominees,
                input_cols,
                NOMINEES_SCHEMA,
                keep=[*keys, "chunk"],
            )
            max_dist_df = compute_max_distances(
                projected_df, candidates_df, keys, chunking.most_chunks(subset)
            )
        return (
            projection.fitted.frame.where("side = 'a'")
            .select(*keys, "mean_sq_dist")
            .join(max_dist_df, keys)
        )

    scale_df = comparisons.by_size(2 * block_rows, compute_unchunked, compute_chunked)
    return scale_df.withColumn(
        "mean_cost", ratio_or_zero(col("mean_sq_dist"), col("max_sq_dist"))
    )


def _join_blocks(
    projected_df: DataFrame, comparisons: Comparisons, chunking: ChunkingStrategy
) -> DataFrame:
    """Join each chunk of the larger side to one chunk of the smaller side, as matrices ``a`` and ``b``.

    ``lane`` is a salted join key. A chunk used by r blocks is replicated to sqrt(r) lanes, which balances the load
    between the task that replicates it and the tasks that receive it.
    """
    join_keys = [*comparisons.sized_keys, "lane"]
    chunk_counts = {side: chunking.chunk_count(f"n_{side}") for side in "ab"}
    min_chunks = least(*chunk_counts.values())
    max_chunks = greatest(*chunk_counts.values())
    n_lanes = min_chunks * ceil(sqrt(max_chunks / min_chunks))

    def build_salted_chunks(side: str) -> DataFrame:
        side_df = projected_df.where(col("side") == side).withColumn(
            "chunk", col("chunk") % chunk_counts[side]
        )
        salted_df = side_df.withColumn(
            "lane",
            explode(sequence(col("chunk") % n_lanes, n_lanes - 1, chunk_counts[side])),
        )
        partitioned_df = salted_df.repartition(
            estimate_num_partitions(projected_df.sparkSession, comparisons.sizes.total),
            *join_keys,
        )
        chunks_df = partitioned_df.groupBy(*join_keys, "chunk").agg(
            collect_sorted(["article_id", "coords"])["coords"].alias(side)
        )
        return chunks_df.withColumnRenamed("chunk", f"chunk_{side}")

    # Force a sort-merge join: Spark's size estimates ignore array lengths, so it might otherwise broadcast the chunks.
    blocks_df = build_salted_chunks("a").join(
        build_salted_chunks("b").hint("merge"), join_keys
    )
    return blocks_df.withColumn("chunk", greatest("chunk_a", "chunk_b"))
