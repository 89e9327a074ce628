import random
import re

import numpy as np
import pytest

from driftscope import runtime
from driftscope.llm.likelihood import (
    SUFFIX_BUCKETS,
    TrainingConfig,
    fit_masked_model,
    score_documents,
)
from driftscope.llm.queries import pseudo_likelihoods, read_input
from driftscope.llm.window_network import (
    NetworkShape,
    initial_weights,
    log_probabilities,
)
from tests.llm.made_up import read_rows, collect_rows, to_multiset

SMALL_SHAPE = NetworkShape(reach=2, dimensions=3, hidden=5, branching=3)


@pytest.fixture
def weights():
    return np.random.default_rng(0).normal(
        0, 0.7, len(initial_weights(SMALL_SHAPE, np.ones(SMALL_SHAPE.n_units), 0))
    )


def test_masked_unit_distribution_depends_on_left_and_right_context(weights):
    def predict_proba(left, right):
        units = np.array(
            [
                [0, left, unit, right, SMALL_SHAPE.n_units]
                for unit in range(SMALL_SHAPE.n_units)
            ],
            np.uint16,
        )
        return np.exp(
            log_probabilities(
                SMALL_SHAPE, weights, units.ravel(), np.arange(2, units.size, 5)
            )
        )

    assert predict_proba(1, 2).sum() == pytest.approx(1)
    assert not np.allclose(
        predict_proba(1, 2), predict_proba(3, 2)
    ) and not np.allclose(predict_proba(1, 2), predict_proba(1, 3))


def test_gradient_matches_finite_differences(weights):
    units = (
        np.random.default_rng(1)
        .integers(SMALL_SHAPE.n_units, size=40)
        .astype(np.uint16)
    )
    positions = np.arange(2, 38)
    gradient = np.empty_like(weights)
    baseline = log_probabilities(SMALL_SHAPE, weights, units, positions, gradient).sum()
    perturbed = [
        log_probabilities(SMALL_SHAPE, weights + step, units, positions).sum()
        for step in 1e-7 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        gradient, (np.array(perturbed) - baseline) / 1e-7, atol=1e-4
    )


def test_every_word_of_every_row_is_scored(spark, corpus):
    scores = collect_rows(pseudo_likelihoods(spark, corpus))
    word_pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    expected = [
        row | {"n_words": len(word_pattern.findall(row["text"] or ""))}
        for row in read_rows(corpus, "documents")
    ]
    assert to_multiset(scores, "doc_id", "n_words") == to_multiset(
        expected, "doc_id", "n_words"
    )
    for row in scores:
        if row["n_words"]:
            assert 1 <= row["perplexity"] < 1e12
        else:
            assert (row["log_likelihood"], row["perplexity"]) == (0, None)


def test_held_out_documents_have_much_lower_perplexity_than_shuffled_copies(spark):
    rng = random.Random(0)

    def generate_random_walk():
        return [f"w{step % 60}" for step in np.cumsum(rng.choices([1, 7], k=400))]

    def make_df(texts):
        return spark.createDataFrame(
            enumerate(map(" ".join, texts)), "doc_id long, text string"
        ).coalesce(3)

    model = fit_masked_model(
        make_df(generate_random_walk() for _ in range(600)),
        TrainingConfig(batch_words=256),
    )
    held_out = [generate_random_walk() for _ in range(5)]
    scores = score_documents(
        make_df(held_out + [rng.sample(words, len(words)) for words in held_out]), model
    )
    perplexities = [row.perplexity for row in scores.orderBy("doc_id").collect()]
    # Either neighbour alone leaves two candidates, so only a bidirectional model reaches a perplexity below 2.
    assert max(perplexities[:5]) < 1.9 and min(perplexities[5:]) > 60


def test_training_beats_unigram_baseline_on_held_out_documents(spark, given):
    docs = read_input(spark, given, "documents")
    models = (
        fit_masked_model(docs.where("doc_id % 5 > 0"), TrainingConfig(epochs=epochs))
        for epochs in (0, 1)
    )
    scores = (score_documents(docs.where("doc_id % 5 = 0"), model) for model in models)
    before, after = (
        df.selectExpr("sum(log_likelihood) / sum(n_words)").first()[0] for df in scores
    )
    assert after > before + 0.2


def test_joined_and_broadcast_counts_give_same_scores(spark, given, monkeypatch):
    docs = read_input(spark, given, "documents")
    broadcast_model = fit_masked_model(docs, TrainingConfig(epochs=0))
    unit_totals = np.bincount(
        broadcast_model.vocabulary.units, np.exp(broadcast_model.vocabulary.log_shares)
    )
    np.testing.assert_allclose(unit_totals, 1)
    expected = (
        score_documents(docs, broadcast_model)
        .orderBy("doc_id")
        .toArrow()["log_likelihood"]
    )

    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    join_model = fit_masked_model(
        docs,
        TrainingConfig(
            epochs=0, broadcast_words=NetworkShape().n_units - SUFFIX_BUCKETS
        ),
    )
    np.testing.assert_allclose(
        score_documents(docs, join_model).orderBy("doc_id").toArrow()["log_likelihood"],
        expected,
    )
