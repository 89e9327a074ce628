"""Exact verification of near-duplicate candidate groups, each a pivot and the nodes that may be similar to it.

Any two nodes in a group may be similar, but pairs are never materialized as rows. Each task takes a tile (a bounded
subset of a group), computes its overlaps as one matrix product and returns one edge per node. A group too large for
one tile is first hash-partitioned into blocks, each of which includes the pivot. This resolves a cluster of
near-identical nodes in linear time, regardless of its size. Only nodes that did not connect to the pivot are then
compared with every block of their group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from driftscope.llm.batches import lengths_to_offsets, to_lists, to_structs
from driftscope.llm.components import local_connected_components
from driftscope.llm.rows import skew_join
from driftscope.operators.chunks import group_by_chunk
from driftscope.runtime import MaterializedTable, materialize, store

# A node occupies one block slot per this many tokens, with a minimum of one slot.
TOKENS_PER_SLOT = 2048
# Lets a similarity equal to the threshold pass despite floating-point rounding.
TOLERANCE = 1e-6
_TOKEN_BATCH_SIZE = 4096
_TOKENS_PER_ROW_OF_WORK = 16


def verified_links(
    circles: DataFrame, sets: MaterializedTable, threshold: float, block_seats: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the similar pairs within candidate groups.

    ``circles`` holds the candidate groups as distinct rows of ``pivot``, another ``node`` and that node's ``size``.
    ``sets`` holds the ``tokens`` of every ``node``. ``block_seats`` is the target number of slots per block.
    """
    members = materialize(circles)
    group_sizes = _compute_group_sizes(members, block_seats, "blocks")
    bucketed = _assign_buckets(members, group_sizes, "blocks", "block")
    pivots = group_sizes.frame.select(
        "pivot",
        col("pivot").alias("node"),
        "blocks",
        _explode_buckets("blocks", "block"),
    )
    first_pass = materialize(
        _link_tiles(bucketed.drop("size").unionByName(pivots), sets, threshold)
    )
    edges = first_pass.select("node", "root")

    unmatched = first_pass.where("blocks > 1 AND root <> pivot").select(
        "pivot", "node", "size"
    )
    unmatched_sizes = _compute_group_sizes(unmatched, block_seats, "parties")
    if unmatched_sizes.n_rows:
        probes = _assign_buckets(unmatched, unmatched_sizes, "parties", "party")
        probes = _assign_buckets(probes, group_sizes, "blocks", "block").select(
            "pivot", "node", "party", _explode_buckets("blocks", "block")
        )
        targets = _assign_buckets(bucketed, unmatched_sizes, "parties", "party").select(
            "pivot", "node", "block", _explode_buckets("parties", "party")
        )
        edges = edges.union(
            _link_tiles(probes.unionByName(targets), sets, threshold).select(
                "node", "root"
            )
        )
    return edges.where("node <> root").toDF("a", "b")


def _compute_group_sizes(
    members: DataFrame, block_seats: int, n_buckets_col: str
) -> MaterializedTable:
    """Compute each pivot's member count and the number of bounded-size buckets it needs, as ``n_buckets_col``."""
    n_slots = F.sum(greatest(col("size") / TOKENS_PER_SLOT, lit(1)))
    n_buckets = least(ceil(n_slots / block_seats), count("*")).alias(n_buckets_col)
    return store(members.groupBy("pivot").agg(count("*").alias("n_members"), n_buckets))


def _assign_buckets(
    members: DataFrame,
    group_sizes: MaterializedTable,
    n_buckets_col: str,
    bucket_col: str,
) -> DataFrame:
    joined = skew_join(members, group_sizes, ["pivot"]).drop("n_members")
    return joined.withColumn(bucket_col, pmod(xxhash64("node"), col(n_buckets_col)))


def _explode_buckets(n_buckets_col: str, bucket_col: str) -> Column:
    return expr(f"explode(sequence(0L, {n_buckets_col} - 1)) AS {bucket_col}")


def _link_tiles(
    assignments: DataFrame, sets: MaterializedTable, threshold: float
) -> DataFrame:
    """Return each ``node`` of each tile with its ``size`` and local ``root``. The other columns form the tile key."""
    tile_cols = [name for name in assignments.columns if name != "node"]
    stored = store(assignments)
    tokens = sets.view(sets.frame.select("node", "tokens"))
    joined = (
        stored.attach(tokens.frame, ["node"])
        if stored.is_small
        else skew_join(stored.frame, tokens, ["node"])
    )
    cost = (
        stored.n_rows
        * sets.n_bytes
        // (8 * _TOKENS_PER_ROW_OF_WORK * max(sets.n_rows, 1))
    )
    tiles = group_by_chunk(joined, tile_cols, cost).agg(
        collect_list(struct("node", "tokens")).alias("seated")
    )

    def find_roots(pivots: pa.Array, members: pa.Array) -> pa.Array:
        results = [
            _find_tile_roots(pivot.as_py(), *nodes.values.flatten(), threshold)
            for pivot, nodes in zip(pivots, members)
        ]
        node, size, root = map(np.concatenate, zip(*results))
        return to_lists(
            to_structs(node=node, size=size, root=root),
            lengths_to_offsets([len(result[0]) for result in results]),
        )

    roots_udf = arrow_udf(
        find_roots, "array<struct<node: long, size: int, root: long>>"
    ).asNondeterministic()
    return tiles.select(
        *tile_cols, roots_udf("pivot", "seated").alias("linked")
    ).select(*tile_cols, inline("linked"))


def _find_tile_roots(
    pivot: int, nodes: pa.Array, sets: pa.ListArray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Cluster a tile by Jaccard similarity and return its node ids, set sizes and roots.

    A node's root is the pivot if the two are connected, and otherwise a member of the node's own component.
    """
    ids = nodes.to_numpy()
    sizes = sets.value_lengths().to_numpy()
    overlaps = pairwise_intersection_sizes(sets.flatten(), sizes)
    roots = local_connected_components(
        len(ids),
        *np.nonzero(
            overlaps >= threshold * (sizes[:, None] + sizes - overlaps) - TOLERANCE
        ),
    )
    return (
        ids,
        sizes,
        np.where(roots == roots[ids == pivot].max(initial=-1), pivot, ids[roots]),
    )


def pairwise_intersection_sizes(tokens: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Count the tokens shared by each pair of the concatenated sets. Tokens that occur in only one set are ignored."""
    columns = tokens.dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(columns) > 1
    mask = is_shared[columns]
    rows = np.repeat(np.arange(len(sizes)), sizes)[mask]
    columns = (np.cumsum(is_shared) - 1)[columns[mask]]
    overlaps = np.zeros((len(sizes), len(sizes)))
    n_columns = np.count_nonzero(is_shared)
    for start in range(0, n_columns, _TOKEN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _TOKEN_BATCH_SIZE)
        incidence = np.zeros(
            (len(sizes), min(n_columns - start, _TOKEN_BATCH_SIZE)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
