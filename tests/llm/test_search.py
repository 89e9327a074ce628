import numpy as np
import pytest

from driftscope.llm import queries_sql
from driftscope.llm.queries import nearest_embeddings
from driftscope.llm.search import (
    Block,
    SearchConfig,
    segment_statistics,
    prune_candidates,
    top_k,
)
from tests.llm.made_up import get_physical_plan, collect_rows, to_multiset


def test_nearest_embeddings_match_sql(spark, corpus, corpus_sql):
    assert to_multiset(collect_rows(nearest_embeddings(spark, corpus))) == to_multiset(
        corpus_sql(queries_sql.NEAREST_EMBEDDINGS)
    )


def test_lower_bounds_tighten_with_shorter_segments_and_never_exceed_distance():
    a, b = np.random.default_rng(0).normal(size=(2, 500, 45))
    bounds = [
        ((segment_statistics(a, length) - segment_statistics(b, length)) ** 2).sum(
            axis=1
        )
        for length in (16, 4, 2)
    ]
    assert (np.diff([*bounds, ((a - b) ** 2).sum(axis=1)], axis=0) > -1e-9).all()


def test_pruning_drops_most_pairs_and_retains_true_neighbors():
    vectors = np.random.default_rng(1).normal(size=(1000, 64)).cumsum(axis=1)
    ids = np.arange(1000)
    scores = -((vectors[:50, None] - vectors) ** 2).sum(axis=2)
    thresholds = np.sort(scores, axis=1)[:, -5]
    queries = Block.of(-1 - ids[:50], vectors[:50], SearchConfig())
    candidates = Block.of(ids, vectors, SearchConfig())
    retained = set(
        zip(*prune_candidates(queries, candidates, ids, thresholds, "distance"))
    )
    assert (
        set(zip(*np.nonzero(scores >= thresholds[:, None]))) <= retained
        and len(retained) < 0.02 * scores.size
    )


@pytest.mark.parametrize(
    ("metric", "kind"),
    [("inner_product", "long"), ("distance", "long"), ("distance", "double")],
)
def test_top_k_matches_brute_force_with_many_blocks_and_ties(spark, metric, kind):
    vectors = np.random.default_rng(2).integers(-2, 3, size=(600, 5)).astype(kind)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), f"vec_id long, embedding array<{kind}>"
    )
    actual = top_k(
        vectors_df.where("vec_id % 4 = 0"),
        vectors_df,
        SearchConfig(k=7, metric=metric, block_numbers=1500),
    )
    expected = []
    for query_id in range(0, 600, 4):
        scores = (
            vectors @ vectors[query_id]
            if metric == "inner_product"
            else -((vectors - vectors[query_id]) ** 2).sum(axis=1)
        )
        neighbor_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbor_ids, 1)
        ]
    assert sorted(map(tuple, actual.collect())) == expected
    assert not any(
        operator in get_physical_plan(actual)
        for operator in ("Cartesian", "NestedLoop", "Broadcast")
    )


def test_top_k_handles_mixed_dimensions_duplicates_and_large_components(spark):
    large = 2**31 + 1
    rows = [
        (1, [large, 1]),
        (1, [large, 1]),
        (2, [large]),
        (3, []),
        (4, [0, 5, 9]),
        (4, [0, 5, 9]),
        (5, [2**40]),
    ]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    actual = top_k(vectors_df.where("vec_id = 1"), vectors_df).orderBy("rank").collect()
    assert [(row.vec_id, row.score) for row in actual] == [
        (2, large * large),
        (4, 5),
        (4, 5),
        (3, 0),
    ]
