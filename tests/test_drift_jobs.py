"""Test the drift jobs against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from driftscope.operators.divergence import (
    HISTOGRAM_SCHEMA,
    compute_local_histogram,
    kl_divergence,
)
from driftscope.plans import corpus, corpus_sql, drift, windows
from driftscope.sources.tables import read_csv
from tests import brute_force
from tests.made_up import make_vector_rows, write_tables
from tests.support import (
    get_drift_tolerances,
    assert_frames_close,
    with_window_dates,
    to_pandas,
)

WINDOW_START_COLUMNS = ["window_start", "next_window_start"]


def test_drift_scores(run, tables):
    scores = run(drift.drift_scores)
    expected = brute_force.stored_drift(tables)
    assert_frames_close(scores, expected, **get_drift_tolerances(expected))
    assert (
        scores["window_end"] - scores["window_start"] == pd.Timedelta(days=30)
    ).all()


def test_drift_scores_accept_axes_and_weights_and_overwrite_output(
    spark, awkward, tmp_path, reports
):
    drift.drift_scores(spark, awkward, output=str(tmp_path), size_days=60)
    scores = drift.drift_scores(
        spark,
        awkward,
        output=str(tmp_path),
        axes=3,
        transport_weight=1,
        divergence_weight=2,
    )
    expected = brute_force.stored_drift(awkward, 3).eval(
        "wkcs = wasserstein + 2 * kl_divergence"
    )
    assert_frames_close(to_pandas(scores), expected, **get_drift_tolerances(expected))
    assert to_pandas(
        read_csv(spark, f"{tmp_path}/drift_scores.csv", scores.schema)
    ).equals(to_pandas(scores))
    summary = reports("drift_scores")[-1]
    assert summary["mean_score"] == pytest.approx(expected["wkcs"].mean())
    assert summary["peak_pair"] == expected["wkcs"].argmax() + 1
    assert summary["lowest_pair"] == expected["wkcs"].round(9).argmin() + 1


@pytest.mark.parametrize(
    "rule", [{"size_days": 21, "step_days": 9}, {"size_days": 10, "step_days": 17}]
)
def test_window_size_need_not_be_a_multiple_of_step(spark, awkward, rule):
    expected = brute_force.drift_series(
        brute_force.build_windows(brute_force.usable_vectors(awkward), **rule), 1
    )
    assert_frames_close(
        to_pandas(drift.drift_scores(spark, awkward, axes=1, **rule)), expected
    )


@pytest.mark.parametrize(
    ("a", "b", "divergence"),
    [
        ([0, 0, 0, 1], [0, 1, 1, 1], 0.549306),
        ([0, 1], [0, 0, 0, 1], 0.143841),
        ([0, 0], [1, 1], 26.917671),
    ],
)
def test_kl_divergence_matches_hand_computed_values(spark, a, b, divergence):
    histogram = [
        np.asarray(part).tolist()
        for part in compute_local_histogram(np.array(a, float), np.array(b, float))
    ]
    histogram_df = spark.createDataFrame(
        [(len(a), len(b), *histogram)], f"n_a long, n_b long, {HISTOGRAM_SCHEMA}"
    )
    assert histogram_df.select(kl_divergence()).first()[0] == pytest.approx(
        divergence, abs=1e-6
    )


def test_alert_run_uses_rounded_scores_and_writes_both_tables(
    spark, tables, tmp_path, reports
):
    result = drift.drift_alert_run(spark, tables, output=str(tmp_path))
    alerts = to_pandas(result)
    expected = brute_force.stored_drift(tables)
    assert_frames_close(alerts, expected, **get_drift_tolerances(expected, 4))
    assert alerts["alert"].tolist() == brute_force.adaptive_alerts(alerts["wkcs"])
    assert to_pandas(
        read_csv(spark, f"{tmp_path}/drift_alerts.csv", result.schema)
    ).equals(alerts)
    assert (
        spark.read.csv(f"{tmp_path}/drift_scores.csv", header=True).columns
        == result.columns[:9]
    )
    (summary,) = reports("drift_alert_run")
    assert (summary["n_windows"], summary["n_alerts"]) == (
        len(alerts) + 1,
        alerts["alert"].sum(),
    )


def test_injected_shift_has_peak_score_and_triggers_alert(spark, tmp_path):
    days = np.linspace(0, 180, 900)
    vectors = np.random.default_rng(0).normal(size=(900, 64)) * np.geomspace(
        1, 0.01, 64
    )
    vectors[:, 0] = 3 * vectors[:, 0] + 12 * (days >= 120)
    alerts = to_pandas(
        drift.drift_alert_run(
            spark,
            write_tables(tmp_path, article_vectors=make_vector_rows(days, vectors)),
        )
    )
    peak = alerts.loc[alerts["wkcs"].idxmax()]
    assert (peak["pair"], peak["alert"]) == (8, True)


def test_reduced_scores_flag_exactly_one_peak(run, tables):
    scores = run(drift.reduced_drift_scores)
    expected = with_window_dates(brute_force.stored_drift(tables, 30))
    assert_frames_close(scores, expected, **get_drift_tolerances(expected, 4))
    assert np.flatnonzero(scores["is_peak"]).tolist() == [scores["wkcs"].argmax()]


def test_sampled_scores_match_brute_force_on_sampled_articles(run, tables):
    scores = run(drift.sampled_drift_scores)
    for row, (a, b) in zip(
        scores.itertuples(), brute_force.build_window_pairs(tables), strict=True
    ):
        assert (row.n_a, row.n_b) == (len(a.members), len(b.members))
        for ids, size in ((row.ids_a, row.n_a), (row.ids_b, row.n_b)):
            assert len(ids) == min(size, 200) and (np.diff(ids) > 0).all()
        expected = brute_force.drift(
            brute_force.stack_embeddings(a.members.loc[row.ids_a]),
            brute_force.stack_embeddings(b.members.loc[row.ids_b]),
            30,
        )
        for metric in ("wasserstein", "kl_divergence", "wkcs"):
            assert getattr(row, metric) == pytest.approx(expected[metric], abs=5.01e-5)


def test_jitter_stability_scores_match_embedding_jitter_output(spark, awkward, reports):
    options = {"rounds": 2, "noise": 0.01, "seed": 5}
    noisy = to_pandas(windows.embedding_jitter(spark, awkward, **options)).groupby(
        ["pair", "round_id"]
    )["noisy"]
    stability = to_pandas(drift.jitter_stability(spark, awkward, **options))
    for row, (_, later) in zip(
        stability.itertuples(), brute_force.build_window_pairs(awkward), strict=True
    ):
        expected = [
            brute_force.drift(
                np.stack(noisy.get_group((row.pair, i))), later.vectors, 30
            )["wkcs"]
            for i in (1, 2)
        ]
        assert row.round_scores == pytest.approx(expected, abs=5.01e-5)
        assert (row.wkcs_mean, row.wkcs_std) == pytest.approx(
            (row.round_scores.mean(), row.round_scores.std()), abs=5.01e-5
        )
    peak, (summary,) = stability.loc[stability["wkcs_mean"].idxmax()], reports(
        "jitter_stability"
    )
    assert (summary["peak_pair"], summary["peak_std"]) == (
        peak["pair"],
        peak["wkcs_std"],
    )


def test_baselines_match_composite_score_components(spark, run, tables, reports):
    comparison = to_pandas(drift.baseline_comparison(spark, tables))
    scores = run(drift.drift_scores).rename(
        columns={"wasserstein": "wasserstein_only", "kl_divergence": "kl_only"}
    )
    assert_frames_close(
        comparison, scores[["pair", "wasserstein_only", "kl_only", "wkcs"]]
    )
    assert_frames_close(comparison, run(drift.centroid_cosine))
    assert comparison["window_label"].tolist() == [
        f"{a} → {b}"
        for a, b in with_window_dates(scores)[WINDOW_START_COLUMNS].to_numpy()
    ]
    expected = (
        comparison[["cosine", "wasserstein_only", "kl_only"]]
        .corrwith(comparison["wkcs"])
        .to_dict()
    )
    assert reports("baseline_comparison")[0]["correlation"] == pytest.approx(expected)


def test_histograms_include_all_bins_for_pairs_with_nonzero_range(run, tables):
    projections = (
        brute_force.project_vectors(a.vectors, b.vectors, 1)
        for a, b in brute_force.build_window_pairs(tables)
    )
    expected = pd.concat(
        brute_force.bin_probabilities(a[:, 0], b[:, 0]).assign(
            pair=pair, bin=range(1, 50)
        )
        for pair, (a, b) in enumerate(projections, 1)
        if np.ptp(np.vstack([a, b])) > 0
    )
    assert_frames_close(run(drift.pair_histogram), expected, p_a=0, p_b=0)


def test_pair_divergence(run, tables):
    assert_frames_close(
        run(drift.pair_divergence),
        brute_force.stored_drift(tables, 1)[["pair", "n_a", "n_b", "kl_divergence"]],
    )


def test_transport_costs(run, tables):
    costs = (
        brute_force.distances(*brute_force.project_vectors(a.vectors, b.vectors))
        for a, b in brute_force.build_window_pairs(tables)
    )
    expected = pd.DataFrame(
        {
            "mean_sq_dist": cost.mean(),
            "max_sq_dist": cost.max(),
            "mean_cost": cost.mean() / (cost.max() or 1),
        }
        for cost in costs
    )
    assert_frames_close(
        run(drift.transport_costs), expected, max_sq_dist=1e-5, mean_cost=1e-5
    )


def test_first_axis_drift(run, tables):
    assert_frames_close(
        run(drift.first_axis_drift), brute_force.stored_drift(tables, 1)
    )


def test_shared_axis_drift(run, tables):
    assert_frames_close(
        run(drift.shared_axis_drift),
        brute_force.stored_drift(tables, 1, shared=True).drop(
            columns=WINDOW_START_COLUMNS
        ),
    )


def test_reference_drift_compares_to_first_window(run, tables):
    first, *later = brute_force.build_windows(brute_force.usable_vectors(tables))

    def cosine_distance(a: np.ndarray, b: np.ndarray) -> float:
        return (
            1 - a @ b / np.linalg.norm(a) / np.linalg.norm(b)
            if a.any() and b.any()
            else np.nan
        )

    expected = pd.DataFrame(
        {
            "window_id": window_id,
            "window_start": window.start,
            "cosine": cosine_distance(
                first.vectors.mean(axis=0), window.vectors.mean(axis=0)
            ),
            **brute_force.drift(first.vectors, window.vectors, 1),
        }
        for window_id, window in enumerate(later, 2)
    )
    assert_frames_close(run(drift.reference_drift), expected)


def test_each_outlet_is_scored_as_a_separate_series(run, tables):
    windows_by_outlet = {}
    for window in brute_force.build_windows(brute_force.usable_vectors(tables)):
        for outlet, members in window.members.groupby("outlet"):
            if len(members) >= 10:
                windows_by_outlet.setdefault(outlet, []).append(
                    brute_force.Window(window.start, members)
                )
    series = [
        brute_force.drift_series(outlet_windows, 1).assign(outlet=outlet)
        for outlet, outlet_windows in sorted(windows_by_outlet.items())
        if len(outlet_windows) > 1
    ]
    expected = pd.concat(
        scores.assign(alert=brute_force.adaptive_alerts(scores["wkcs"]))
        for scores in series
    )
    assert_frames_close(run(drift.outlet_drift_alerts), expected)


def test_drift_from_raw_text(run, sql, tables):
    articles = sql(corpus_sql.CORPUS_CLEAN)
    embedded = articles.assign(embedding=brute_force.embed(articles["text"], tables))
    expected = brute_force.drift_series(brute_force.build_windows(embedded))
    assert_frames_close(
        run(corpus.corpus_drift_run),
        with_window_dates(expected),
        **get_drift_tolerances(expected, 4),
    )
    assert_frames_close(
        run(corpus.stored_window_drift), expected, **get_drift_tolerances(expected)
    )
