"""Test that noisy copies of large groups are generated after the shuffle, using synthetic vectors."""

from dataclasses import replace

import numpy as np

from driftscope.operators.drift import ScoringConfig, score
from driftscope.operators.projection import project
from driftscope.operators.sampling import add_gaussian_noise
from driftscope.plans.common import read_window_pairs
from tests.made_up import make_vector_rows, write_tables
from tests.support import assert_frames_close, to_pandas


def test_rounds_share_one_shuffle_and_match_scores_of_materialized_noisy_rows(
    spark, tmp_path
):
    vectors = np.random.default_rng(4).normal(size=(600, 64)) * np.geomspace(
        1, 0.01, 64
    )
    pairs = read_window_pairs(
        spark,
        write_tables(
            tmp_path, article_vectors=make_vector_rows(np.linspace(0, 45, 600), vectors)
        ),
    )
    noisy = add_gaussian_noise(pairs, rounds=3, noise=0.05)
    config = ScoringConfig(30, block_rows=128)
    (shuffle_bytes,) = (
        project(noisy, 30).chunks.selectExpr("sum(octet_length(vectors))").first()
    )
    assert shuffle_bytes < 1.1 * 4 * 64 * pairs.rows.count()
    assert_frames_close(
        to_pandas(score(noisy, config)),
        to_pandas(score(replace(noisy, recipe=None), config)),
    )
