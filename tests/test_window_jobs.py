"""Tests for window assignment, sampling, embedding jitter and PCA."""

import numpy as np
import pandas as pd
import pytest

from driftscope.operators.windows import WindowConfig
from driftscope.plans import windows
from tests import brute_force
from tests.made_up import day, make_vector_rows, write_tables
from tests.support import assert_frames_close, to_pandas


def test_windows_are_complete_and_end_exclusive(spark, tmp_path, reports):
    rows = make_vector_rows(range(61), np.ones((61, 3))) + make_vector_rows(
        [5], np.ones((1, 64)), first_id=100
    )
    members = to_pandas(
        windows.window_members(
            spark, write_tables(tmp_path, article_vectors=rows), width=3
        )
    )
    assert members.groupby("window_start")["article_id"].agg(list).to_dict() == {
        day(start): list(range(start, start + 30)) for start in (0, 15, 30)
    }
    assert reports("window_members") == [
        {"n_windows": 3, "n_usable": 61, "n_unusable": 1}
    ]


def test_step_larger_than_window_size_leaves_gaps(spark, tmp_path):
    tables = write_tables(
        tmp_path, article_vectors=make_vector_rows(range(13), np.ones((13, 64)))
    )
    members = to_pandas(
        windows.window_members(spark, tables, size_days=2, step_days=5, min_docs=1)
    )
    assert members.groupby("window_id")["article_id"].agg(list).tolist() == [
        [0, 1],
        [5, 6],
        [10, 11],
    ]


def test_window_config_rejects_zero_step():
    with pytest.raises(ValueError, match="must be positive"):
        WindowConfig(step_days=0)


def test_sample_has_exact_counts_of_distinct_members(run, tables):
    sample = run(windows.window_sample)
    for window_id, window in enumerate(
        brute_force.build_windows(brute_force.usable_vectors(tables)), 1
    ):
        window_sample = sample[sample["window_id"] == window_id]
        assert window_sample["draw_no"].tolist() == list(
            range(1, min(200, len(window.members)) + 1)
        )
        assert window_sample["article_id"].tolist() == sorted(
            set(window_sample["article_id"]) & set(window.members.index)
        )
        assert set(window_sample["n_docs"]) == {len(window.members)}


def test_sample_is_uniform_and_depends_on_seed_but_not_row_order(spark, tmp_path):
    rows = make_vector_rows(np.linspace(0, 30, 3001), np.ones((3001, 64)))

    def sample_article_ids(
        subdir: str, input_rows: list[tuple], seed: int
    ) -> pd.Series:
        tables = write_tables(tmp_path / subdir, article_vectors=input_rows)
        return to_pandas(windows.window_sample(spark, tables, seed=seed))["article_id"]

    sample = sample_article_ids("forward", rows, 1)
    assert len(sample) == 200
    assert 0.38 < (sample < 1500).mean() < 0.62
    assert sample.equals(sample_article_ids("backward", rows[::-1], 1))
    assert len(set(sample) & set(sample_article_ids("other", rows, 2))) < 40


def test_jitter_adds_independent_gaussian_noise_to_earlier_window(run, tables):
    noisy = run(windows.embedding_jitter)
    pairs = enumerate(brute_force.build_window_pairs(tables), 1)
    expected_keys = [
        [pair, round_id, article_id]
        for pair, (earlier_window, _) in pairs
        for round_id in (1, 2, 3)
        for article_id in earlier_window.members.index
    ]
    assert (
        noisy[["pair", "round_id", "article_id"]].to_numpy().tolist() == expected_keys
    )

    originals = brute_force.stack_embeddings(
        brute_force.usable_vectors(tables).loc[noisy["article_id"]]
    )
    noise = (np.stack(noisy["noisy"]) - originals) / 0.001
    assert (noise.mean(), noise.std(), (abs(noise) < 1).mean()) == pytest.approx(
        (0, 1, 0.6827), abs=0.01
    )
    assert len(np.unique(noise.round(6), axis=0)) == len(noise)
    assert abs(np.corrcoef(noise.T) - np.eye(64)).max() < 5 / np.sqrt(len(noise))


def test_window_axes_match_svd_reference(run, tables):
    expected = pd.DataFrame(
        {
            "window_id": window_id,
            "axis": axis,
            "variance": variance,
            "loadings": loadings,
        }
        for window_id, window in enumerate(
            brute_force.build_windows(brute_force.usable_vectors(tables)), 1
        )
        for axis, (variance, loadings) in enumerate(
            zip(*brute_force.fit_pca(window.vectors, 50)), 1
        )
    )
    assert_frames_close(run(windows.window_axes), expected, loadings=1e-7)


def test_pair_projection_uses_aligned_per_window_axes(run, tables):
    expected = pd.DataFrame(
        {"pair": pair, "side": side, "article_id": article_id, "coords": coords}
        for pair, (a, b) in enumerate(brute_force.build_window_pairs(tables), 1)
        for side, window, projected in zip(
            "ab", (a, b), brute_force.project_vectors(a.vectors, b.vectors)
        )
        for article_id, coords in zip(window.members.index, projected)
    )
    assert_frames_close(run(windows.pair_projection), expected, coords=1e-7)
