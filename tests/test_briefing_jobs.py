"""Tests for alert briefings built from raw articles, a saved run and a live feed."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from driftscope.plans import briefings, corpus
from tests import brute_force
from tests.support import (
    get_drift_tolerances,
    assert_frames_close,
    with_window_dates,
    to_pandas,
)


def assert_valid_explanation(
    row, window_a: brute_force.Window, window_b: brute_force.Window
) -> None:
    centroids = np.stack(row.topic_centres)
    topics_a, topics_b = (
        brute_force.distances(centroids, window.vectors).argmin(axis=0)
        for window in (window_a, window_b)
    )
    texts_by_topic = pd.concat([window_a.members, window_b.members])["text"].groupby(
        np.append(topics_a, topics_b)
    )
    keywords = brute_force.extract_keywords(dict(list(texts_by_topic)), {"the", "of"})
    assert len(keywords) == len(centroids) <= 3
    for topic, (wkcs, topic_words) in enumerate(
        zip(row.topic_wkcs, row.topic_words, strict=True)
    ):
        samples = (
            window_a.vectors[topics_a == topic],
            window_b.vectors[topics_b == topic],
        )
        if min(map(len, samples)) < 5:
            assert np.isnan(wkcs) and topic_words is None
        else:
            assert (wkcs, topic_words) == (
                pytest.approx(brute_force.drift(*samples)["wkcs"], abs=1e-5),
                keywords[topic],
            )
    has_scores = not np.isnan(row.topic_wkcs).all()
    assert row.top_driver == (
        row.topic_words[np.nanargmax(row.topic_wkcs)]
        if has_scores
        else "insufficient data"
    )


def test_briefing_applies_settings_and_reuses_saved_run(
    spark, results, awkward, tmp_path, monkeypatch
):
    articles = results(corpus.corpus_clean, awkward)
    embedded = articles.assign(embedding=brute_force.embed(articles["text"], awkward))
    windows = brute_force.build_windows(embedded, size_days=20, step_days=10)
    settings = {
        "size_days": 20,
        "step_days": 10,
        "baseline": 5,
        "multiplier": 2,
        "n_topics": 3,
    }
    briefing = to_pandas(
        briefings.corpus_alert_briefing(
            spark, awkward, output=str(tmp_path), **settings
        )
    )

    expected = with_window_dates(brute_force.drift_series(windows)).drop(
        columns=["wasserstein", "kl_divergence"]
    )
    expected["alert"] = brute_force.adaptive_alerts(briefing["wkcs"])
    assert_frames_close(briefing, expected, **get_drift_tolerances(expected, 4))
    assert briefing["alert"].any() and briefing["top_driver"].notna().equals(
        briefing["alert"]
    )

    monkeypatch.delattr(briefings, "_embed_and_score")
    reloaded = briefings.corpus_alert_briefing(
        spark,
        awkward,
        saved_run=str(tmp_path),
        pairs=[1],
        baseline=1,
        multiplier=0,
        n_topics=3,
    )
    reloaded = to_pandas(reloaded)
    assert_frames_close(
        reloaded,
        briefing[["pair", "n_a", "wkcs"]].assign(alert=briefing["wkcs"].diff() > 0),
    )
    for row in pd.concat(
        [briefing.query("alert"), reloaded.query("pair == 1")]
    ).itertuples():
        assert_valid_explanation(row, *list(pairwise(windows))[row.pair - 1])
