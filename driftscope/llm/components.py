"""Connected components by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, min_by, xxhash64

from driftscope.llm.rows import skew_join
from driftscope.runtime import MaterializedTable, store

# The graph is contracted to at most this many edges, which a single task can process in about 100 MB of memory.
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> MaterializedTable:
    """Label each ``node`` in the edge list (``a``, ``b``) with ``root``, the representative node of its component.

    Each iteration merges every node into its first neighbour under a random ordering, which shrinks even a long
    chain by a constant factor. The joins are salted to handle skew from high-degree nodes.
    """
    graph = store(edges.select("a", "b"))
    mappings = []
    while graph.n_rows > task_edges:
        neighbours = graph.frame.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
        )
        min_neighbour = min_by("near", xxhash64("near", lit(len(mappings)))).alias(
            "root"
        )
        mappings.append(
            store(
                neighbours.groupBy("node").agg(
                    min_neighbour, count("*").alias("degree")
                )
            )
        )
        contracted = _relabel_endpoint(
            _relabel_endpoint(graph.frame, "a", mappings[-1]), "b", mappings[-1]
        ).where("a <> b")
        graph = store(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    roots = store(
        graph.frame.coalesce(1).mapInArrow(
            _label_partition_components, "node long, root long"
        )
    )
    for mapping in reversed(mappings):
        members = mapping.frame.selectExpr("node AS member", "root AS node")
        matched = skew_join(members, roots, ["node"]).select("member", "root")
        unmatched = roots.attach(members, ["node"], "left_anti").select(
            "member", "node"
        )
        roots = store(matched.union(unmatched).toDF("node", "root"))
    return roots


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, mapping: MaterializedTable
) -> DataFrame:
    joined = mapping.attach_skewed(
        edges.withColumnRenamed(endpoint_col, "node"), ["node"], col("degree")
    )
    return joined.withColumnRenamed("root", endpoint_col).select("a", "b")


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` of an in-memory graph with the smallest node ID in their component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root


def _label_partition_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *([batch["a"], batch["b"]] for batch in batches)]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    yield pa.record_batch(
        {
            "node": nodes,
            "root": nodes[
                local_connected_components(len(nodes), *indices.reshape(2, -1))
            ],
        }
    )
