"""Near-duplicate document clustering by weighted Jaccard similarity of word shingles.

1. A single scan computes a digest of each text's shingle multiset and the LSH bands of its BagMinHash signature.
   Documents with the same digest collapse into one node, so exact duplicates add no cost to later steps.
2. Nodes that share a band are candidates. Only their shingles are ever stored or shuffled.
3. An oversized LSH bucket usually comes from boilerplate shared by many different texts. Its nodes are regrouped by
   their rarest shingles (prefix filtering), which separates such texts without losing any similar pair.
4. Buckets with the same first node (the pivot) merge into one candidate group, whose overlaps are
   :mod:`verified exactly <driftscope.llm.verification>`. Clusters are the connected components of the verified edges.

No bucket is capped or dropped. An edge is missed only if two texts share no band. At the default settings, the false
negative rate is 3 in a million for pairs of similarity 0.8, and 7 in a billion at 0.85.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    size,
    when,
)

from driftscope.llm.bag_minhash import band_keys, shingle_bags, compute_signatures
from driftscope.llm.batches import map_texts, to_lists, to_structs
from driftscope.llm.components import MAX_EDGES_PER_TASK, connected_components
from driftscope.llm.rows import filter_by_key, row_key
from driftscope.llm.verification import TOLERANCE, verified_links
from driftscope.operators.arrays import to_arrow
from driftscope.runtime import materialize, store

_DIGEST = ["high", "low"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the similarity of their ``shingle_words``-word shingle multisets is at least ``threshold``.
    A signature has ``bands`` bands of ``band_slots`` slots each. The remaining fields only tune execution: ``crowd``
    is the bucket size above which prefix filtering is used, ``block_seats`` is the number of nodes per block of a
    large candidate group, and ``task_edges`` is the maximum number of edges per connected components task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    crowd: int = 16
    block_seats: int = 256
    task_edges: int = MAX_EDGES_PER_TASK

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_slots, self.block_seats)
            < 1
        ):
            raise ValueError(
                f"the threshold must lie in (0, 1], and all sizes must be positive: {self}"
            )


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (smallest id in its cluster) and ``class_size`` (cluster row count).

    Clustering is transitive. A text shorter than one shingle matches only texts with the same words. A text with no
    words matches only identical texts, with null treated as empty. Repeated rows count as duplicates, null ids sort
    last, and other columns are ignored.
    """
    return _assign_clusters(docs, config).selectExpr(
        "key.doc_id", "keeper.doc_id AS class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, that with the smallest id, with all its columns.

    See :func:`find_duplicate_clusters` for how clusters are defined.
    """
    key_counts = (
        _assign_clusters(docs, config)
        .where("class_size > 1")
        .groupBy("key", "keeper")
        .count()
    )
    duplicate_keys = store(
        key_counts.where("key <> keeper OR count > 1"),
        repeated=count_if(expr("key = keeper")),
    )
    unique_docs = filter_by_key(docs, duplicate_keys, "left_anti")
    if not duplicate_keys.figures["repeated"]:
        return unique_docs
    repeated_docs = filter_by_key(
        docs,
        duplicate_keys.view(duplicate_keys.frame.where("key = keeper")),
        "left_semi",
    )
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, the key of its cluster's representative (``keeper``), and the ``class_size``."""
    sketches = materialize(_compute_sketches(docs, config))
    digest_groups = sketches.groupBy(*_DIGEST).agg(
        *map(expr, ["min(key) key", "count(*) n_rows", "first(bands) bands"])
    )
    nodes = materialize(digest_groups.withColumn("node", monotonically_increasing_id()))
    roots = connected_components(
        _find_duplicate_edges(docs, nodes, config), config.task_edges
    )

    with_roots = roots.attach(nodes.drop("bands"), ["node"], "left")
    is_singleton = expr("root IS NULL AND n_rows = 1")
    clustered_nodes = with_roots.where(~is_singleton).withColumn(
        "root", coalesce("root", "node")
    )
    clusters = store(
        clustered_nodes.groupBy("root").agg(
            F.min("key").alias("keeper"), F.sum("n_rows").alias("class_size")
        )
    )
    by_digest = store(
        clusters.attach_skewed(
            clustered_nodes.drop("key", "node"), ["root"], col("class_size")
        )
    )
    clustered_rows = by_digest.attach_skewed(sketches, _DIGEST, col("n_rows")).select(
        "key", "keeper", "class_size"
    )
    return clustered_rows.unionByName(
        with_roots.where(is_singleton).selectExpr(
            "key", "key AS keeper", "n_rows AS class_size"
        )
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.StructArray:
        bags = shingle_bags(texts, config.shingle_words)
        high, low = np.frombuffer(b"".join(bags.digests()), np.int64).reshape(-1, 2).T
        signatures = compute_signatures(
            *bags.weighted(), config.bands * config.band_slots
        )
        return to_structs(
            high=high, low=low, bands=to_arrow(band_keys(signatures, config.bands))
        )

    sketch_col = map_texts(
        docs["text"], sketch_batch, "high long, low long, bands array<long>"
    )
    return docs.select(row_key(docs).alias("key"), sketch_col.alias("sketch")).select(
        "key", "sketch.*"
    )


def _find_duplicate_edges(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    node_bands = nodes.select("node", "key", explode("bands").alias("band"))
    buckets = store(
        node_bands.groupBy("band")
        .agg(expr("count(*) n"), F.min("node").alias("first"))
        .where("n > 1")
    )
    # A null pivot marks membership in an oversized bucket.
    pivot = when(col("n") <= config.crowd, col("first")).alias("pivot")
    by_node = (
        buckets.attach_skewed(node_bands, ["band"], col("n"))
        .select("node", "key", pivot)
        .groupBy("node", "key")
    )
    candidates = store(
        by_node.agg(
            collect_set("pivot").alias("pivots"),
            expr("bool_or(pivot IS NULL) is_crowded"),
        )
    )

    def shingle_batch(texts: pa.Array) -> pa.ListArray:
        bags = shingle_bags(texts, config.shingle_words)
        return to_lists(bags.tokens(), bags.bounds)

    texts = candidates.attach(
        docs.select(row_key(docs).alias("key"), "text"), ["key"]
    ).dropDuplicates(["node"])
    shingled = texts.withColumn(
        "tokens", map_texts(col("text"), shingle_batch, "array<long>")
    ).drop("key", "text")
    token_sets = store(shingled)
    with_sizes = token_sets.frame.withColumn("size", size("tokens"))
    groups = _lsh_candidates(with_sizes).union(
        _prefix_filter_candidates(with_sizes.where("is_crowded"), config.threshold)
    )
    return verified_links(
        groups.where("node <> pivot").distinct(),
        token_sets,
        config.threshold,
        config.block_seats,
    )


def _lsh_candidates(token_sets: DataFrame) -> DataFrame:
    """Build candidate groups of at most ``bands * crowd`` nodes from the LSH buckets.

    Groups whose nodes all belong to oversized buckets are left to :func:`_prefix_filter_candidates`.
    """
    members = token_sets.select(
        explode("pivots").alias("pivot"), "node", "size", "is_crowded"
    )
    is_covered = bool_and("is_crowded").over(Window.partitionBy("pivot"))
    return (
        members.withColumn("is_covered", is_covered)
        .where("NOT is_covered")
        .select("pivot", "node", "size")
    )


def _prefix_filter_candidates(token_sets: DataFrame, threshold: float) -> DataFrame:
    """Build candidate groups covering every similar pair, using prefix and positional filtering (Xiao et al., 2008).

    A token's ``reach`` is its rank within a set, most frequent first. The overlap of two sets is bounded by the rank
    of their rarest shared token, so a set only needs to be indexed under tokens whose rank is large enough.
    """
    postings = token_sets.select("node", "size", explode("tokens").alias("token"))
    shared_tokens = store(postings.groupBy("token").count().where("count > 1"))
    token_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "token")
    )
    ranked = (
        shared_tokens.attach_skewed(postings, ["token"], col("count"))
        .withColumn("reach", token_rank)
        .drop("count")
    )
    prefixes = materialize(
        ranked.where(col("reach") >= threshold * col("size") - TOLERANCE)
    )

    # Use the set with the smallest share of distinctive tokens as the pivot, as it is most likely to match the others.
    agg_exprs = (
        "count(*) n",
        "min(size) smallest",
        "max(struct(reach / size, node)).node pivot",
    )
    buckets = store(prefixes.groupBy("token").agg(*map(expr, agg_exprs)).where("n > 1"))
    min_overlap = threshold / (1 + threshold) * (col("size") + col("smallest"))
    candidates = buckets.attach_skewed(prefixes, ["token"], col("n")).where(
        col("reach") >= min_overlap - TOLERANCE
    )
    return candidates.select("pivot", "node", "size")
