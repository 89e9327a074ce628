"""Tests that compare the kernel drift detectors against exact kernel computations."""

import numpy as np
import pandas as pd
import pytest

from driftscope.operators.windows import WindowConfig
from driftscope.plans import common, detectors, drift
from tests import brute_force
from tests.support import assert_frames_close, to_pandas


def test_approximate_mmd_is_close_to_exact_mmd(run, tables):
    reference, *windows = brute_force.build_windows(brute_force.usable_vectors(tables))
    scores = run(detectors.mmd_scores)
    assert scores[["n_a", "n_b"]].to_numpy().tolist() == [
        [len(reference.members), len(window.members)] for window in windows
    ]
    exact_mmd = [
        brute_force.compute_mmd(reference.vectors, window.vectors) for window in windows
    ]
    assert scores["mmd"].tolist() == pytest.approx(exact_mmd, rel=0.06)
    assert scores["alert"].equals(scores["mmd"] > 0.05)


def test_permutation_test_matches_brute_force(run, tables):
    reference, *windows = brute_force.build_windows(brute_force.usable_vectors(tables))
    bandwidth = np.median(
        brute_force.distances(reference.vectors, reference.vectors)[
            np.triu_indices(len(reference.members), 1)
        ]
    )
    for row, window in zip(
        run(detectors.mmd_permutation_test).itertuples(), windows, strict=True
    ):
        statistic, p_value = brute_force.permutation_test(
            reference.vectors, window.vectors, bandwidth
        )
        assert row.bandwidth == pytest.approx(bandwidth)
        assert row.mmd == pytest.approx(statistic, rel=0.04, abs=0.001)
        assert row.p_value == pytest.approx(p_value, abs=0.2)
        assert row.is_drift == (row.p_value < 0.05)


def test_comparison_evaluates_both_detectors_against_all_known_pairs(
    spark, results, awkward, reports
):
    comparison = to_pandas(
        detectors.detector_comparison(spark, awkward, known_pairs=[2, 5, 5, 999])
    )
    drift_scores = results(drift.drift_scores, awkward)
    mmd_scores = results(detectors.mmd_scores, awkward)
    expected = drift_scores[["pair", "wkcs"]].assign(
        wkcs_alert=np.array(brute_force.adaptive_alerts(drift_scores["wkcs"]), int),
        mmd_score=mmd_scores["mmd"].round(4),
        mmd_alert=mmd_scores["alert"].astype(int),
        known_event=drift_scores["pair"].isin([2, 5]).astype(int),
    )
    assert_frames_close(comparison, expected)
    for metrics in reports("detector_comparison")[0]["detectors"]:
        alerts = expected[f"{metrics['detector']}_alert"]
        true_positives = (alerts & expected["known_event"]).sum()
        assert metrics["n_alerts"] == alerts.sum()
        assert (metrics["alert_precision"], metrics["alert_recall"]) == (
            round(true_positives / alerts.sum(), 3),
            round(true_positives / 3, 3),
        )


def test_drift_examples_are_highest_contrast_articles_outside_window_overlap(
    run, tables
):
    examples = run(detectors.drift_examples)
    for pair, (a, b) in enumerate(brute_force.build_window_pairs(tables), 1):
        for side, current, other in (("a", a, b), ("b", b, a)):
            within_sim, cross_sim = (
                brute_force.rbf_kernel(current.vectors, window.vectors).mean(axis=1)
                for window in (current, other)
            )
            contrast = pd.Series(within_sim - cross_sim, current.members.index).drop(
                other.members.index, errors="ignore"
            )
            actual = examples[(examples["pair"] == pair) & (examples["side"] == side)]
            tol = 0.05 * contrast.abs().max()
            assert actual["example_rank"].tolist() == list(
                range(1, min(10, len(contrast)) + 1)
            )
            expected = current.members.assign(contrast=contrast).loc[
                actual["article_id"], ["contrast", "text"]
            ]
            assert_frames_close(actual, expected, contrast=0.004 + tol)
            assert actual["contrast"].is_monotonic_decreasing
            assert not (
                contrast.drop(actual["article_id"])
                > expected["contrast"].min() + 0.004 + tol
            ).any()


def test_reuses_saved_scores_only_if_windows_match(
    spark, results, awkward, tmp_path, monkeypatch
):
    expected = results(detectors.detector_comparison, awkward)
    scores_path = f"{tmp_path}/drift_scores.csv"
    drift.drift_scores(spark, awkward, output=str(tmp_path))
    monkeypatch.delattr(common, "score")
    assert_frames_close(
        to_pandas(detectors.detector_comparison(spark, awkward, scores=scores_path)),
        expected,
    )
    with pytest.raises(ValueError, match="was not made from these vectors"):
        detectors.detector_comparison(
            spark, awkward, scores=scores_path, window=WindowConfig(size_days=45)
        )
