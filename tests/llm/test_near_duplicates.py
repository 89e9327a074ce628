import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from driftscope import runtime
from driftscope.llm import near_duplicates
from driftscope.llm.bag_minhash import compute_signatures
from driftscope.llm.components import connected_components
from driftscope.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from driftscope.llm.queries import near_duplicate_classes, read_input
from tests.llm.made_up import (
    apply_random_edits,
    generate_text,
    read_rows,
    collect_rows,
    to_multiset,
)


def brute_force_clusters(rows):
    """Cluster documents by linking every pair with a weighted Jaccard similarity of at least 0.8."""
    shingle_sets = []
    for text in (row["text"] or "" for row in rows):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()) or [text]
        counts = Counter(
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        )
        shingle_sets.append(
            {
                shingle + occurrence
                for shingle, count in counts.items()
                for occurrence in range(count)
            }
        )
    labels = list(range(len(rows)))
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        sizes = len(first), len(second)
        if (
            labels[a] != labels[b]
            and 5 * min(sizes) >= 4 * max(sizes)
            and 9 * len(first & second) >= 4 * sum(sizes)
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    clusters = defaultdict(list)
    for label, row in zip(labels, rows):
        clusters[label].append(row["doc_id"])
    return [
        {
            "doc_id": doc_id,
            "class_id": min(set(ids) - {None}, default=None),
            "class_size": len(ids),
        }
        for ids in clusters.values()
        for doc_id in ids
    ]


def make_document_rows(texts):
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1, 1, 1, 0], [1, 1, 0, 1]),
        ([3], [5]),
        ([6, 1, 40], [7, 2, 33]),
        ([1000, 1], [700, 300]),
        ([1] * 90, [2] * 90),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(first, second):
    weights = np.array([first, second])
    match_rates = []
    for seed in range(40):
        elements = np.tile(
            np.random.default_rng(seed).integers(
                2**64, size=len(first), dtype=np.uint64
            ),
            (2, 1),
        )
        offsets = np.cumsum([0, *np.count_nonzero(weights, axis=1)])
        a, b = compute_signatures(
            elements[weights > 0], weights[weights > 0], offsets, slots=500
        )
        match_rates.append(np.mean(a == b))
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(match_rates) == pytest.approx(expected, abs=0.012)
    # LSH banding assumes independent signature slots, so the variance should be binomial.
    assert np.std(match_rates) < 1.4 * np.sqrt(expected * (1 - expected) / 500)


def test_clusters_match_brute_force(spark, corpus):
    assert to_multiset(
        collect_rows(near_duplicate_classes(spark, corpus))
    ) == to_multiset(brute_force_clusters(read_rows(corpus, "documents")))


def test_threshold_is_inclusive_and_repeated_shingles_are_counted(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    texts = [
        make_text("a", 104),
        make_text("a", 84),
        make_text("b", 104),
        make_text("b", 83),
        "c " * 104,
        "c " * 84,
        "c " * 50,
    ]
    clusters = find_duplicate_clusters(
        spark.createDataFrame(make_document_rows(texts))
    ).orderBy("doc_id")
    assert [row.class_id for row in clusters.collect()] == [0, 0, 2, 3, 4, 4, 6]


def test_clusters_match_brute_force_when_all_size_limits_are_exceeded(
    spark, monkeypatch
):
    rng = random.Random(5)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    chain = [generate_text(rng, 200)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    variants = [apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(150)]
    rows = make_document_rows(
        [
            *variants,
            *chain,
            *(
                f"{passage} {generate_text(rng, rng.randint(4, 40))}"
                for _ in range(150)
            ),
        ]
    )
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 200)
    monkeypatch.setattr(runtime, "HOT_KEY_ROWS", 20)
    clusters = find_duplicate_clusters(
        spark.createDataFrame(rows),
        SimilarityConfig(crowd=4, block_seats=8, task_edges=100),
    )
    assert to_multiset(collect_rows(clusters)) == to_multiset(
        brute_force_clusters(rows)
    )


def test_shared_boilerplate_produces_few_candidates_to_verify(spark, monkeypatch):
    rng = random.Random(6)
    verify = near_duplicates.verified_links
    candidate_counts = []
    passage = generate_text(rng, 80)
    docs = spark.createDataFrame(
        make_document_rows(f"{passage} {generate_text(rng, 15)}" for _ in range(3000))
    )
    monkeypatch.setattr(
        near_duplicates,
        "verified_links",
        lambda *args: candidate_counts.append(args[0].count()) or verify(*args),
    )
    assert find_duplicate_clusters(docs).where("class_size = 1").count() == 3000
    assert candidate_counts[0] < 100


def test_deduplication_keeps_one_row_per_cluster(spark, odd):
    docs = read_input(spark, odd, "documents")
    deduplicated_df = drop_near_duplicates(docs)
    cluster_counts = Counter()
    for row in brute_force_clusters(read_rows(odd, "documents")):
        cluster_counts[row["class_id"]] += 1 / row["class_size"]
    assert deduplicated_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in collect_rows(deduplicated_df)) == {
        cluster_id: round(count) for cluster_id, count in cluster_counts.items()
    }


def test_long_chain_and_large_star_graphs_contract_to_one_root_each(spark):
    edges = (
        [(node, node + 1) for node in range(199)]
        + [(1000, leaf) for leaf in range(1001, 1300)]
        + [(-2, -1)]
    )
    roots = connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_edges=40
    ).frame.collect()
    components = defaultdict(list)
    for node, root in sorted(roots):
        components[root].append(node)
    assert list(components.values()) == [
        [-2, -1],
        list(range(200)),
        list(range(1000, 1300)),
    ]
    assert all(root in nodes for root, nodes in components.items())
