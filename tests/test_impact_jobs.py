"""Test frozen models against the exact optimum, along with the impact studies that use them."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors

from driftscope.operators.classifiers import fit_classifier
from driftscope.plans import drift, impact, impact_sql
from driftscope.plans.common import read_window_pairs
from driftscope.sources.tables import read_csv, write_csv
from tests import brute_force
from tests.made_up import make_edge_case_tables, make_vector_rows, write_tables
from tests.support import assert_frames_close, to_pandas


@pytest.fixture
def examples(sql, tables) -> pd.DataFrame:
    return sql(impact_sql.LABEL_JOIN).join(
        brute_force.usable_vectors(tables), "article_id"
    )


def fit_sentiment_model(train_df: pd.DataFrame, c: float):
    model = brute_force.fit_logistic_regression(
        brute_force.stack_embeddings(train_df), train_df["sentiment"].to_numpy(), c / 2
    )
    return lambda df: model(brute_force.stack_embeddings(df))[:, 1]


def compute_expected_accuracies(
    examples: pd.DataFrame, training_windows: int, c: float
) -> pd.DataFrame:
    """Return the optimal model's accuracy and the fraction of examples near the decision boundary, per window."""
    probs = fit_sentiment_model(examples[examples["window_id"] <= training_windows], c)(
        examples
    )
    evaluated = examples.assign(
        right=(probs > 0.5) == examples["sentiment"], close=abs(probs - 0.5) < 0.002
    )
    by_window = evaluated.groupby("window_id", as_index=False)
    metrics = by_window.agg(
        n_samples=("right", "size"), accuracy=("right", "mean"), close=("close", "mean")
    )
    return metrics.query("n_samples >= 5")


def test_frozen_classifier_matches_optimal_model(run, tables, examples):
    vectors = brute_force.usable_vectors(tables)
    scored = run(impact.frozen_classifier)
    probs = fit_sentiment_model(examples.query("window_id <= 3"), c=1)(vectors)
    assert_frames_close(
        scored,
        pd.DataFrame({"article_id": vectors.index, "p_positive": probs}),
        p_positive=0.002,
    )
    assert scored["prediction"].tolist() == (scored["p_positive"] > 0.5).tolist()


@pytest.mark.parametrize("family", ["binomial", "multinomial"])
def test_classifier_objective_matches_mllib(spark, family):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 3))
    vectors = brute_force.fit_standardizer(vectors)(vectors)
    labels = (vectors[:, 0] + rng.normal(size=200) > 0.5).astype(int)
    rows = zip(range(200), vectors.tolist(), labels.tolist(), [1] * 200)
    train_df = spark.createDataFrame(
        rows, "article_id long, embedding array<double>, label int, weight int"
    )

    regression = LogisticRegression(
        family=family, regParam=1 / (0.05 * 200), standardization=False
    )
    model = regression.fit(
        train_df.withColumn("features", array_to_vector(train_df["embedding"]))
    )
    expected = [
        model.predictProbability(Vectors.dense(vector)) for vector in vectors[:20]
    ]
    fitted = fit_classifier(train_df, c=0.05, binary=family == "binomial")
    np.testing.assert_allclose(fitted.probabilities(vectors[:20]), expected, atol=1e-4)


def test_accuracy_study(run, examples):
    study = run(impact.accuracy_study)
    expected = compute_expected_accuracies(examples, 3, c=1)
    assert_frames_close(
        study,
        expected.drop(columns="close"),
        accuracy=0.000501 + expected["close"].to_numpy(),
    )
    worst_ranks = study.sort_values(["accuracy", "window_id"])["worst_rank"].tolist()
    assert worst_ranks == [1, 2, 3] + [None] * (len(study) - 3)


def test_accuracy_drop_study(run, examples):
    expected = compute_expected_accuracies(examples, 1, c=0.01)
    expected["acc_drop"] = expected["accuracy"][0] - expected["accuracy"]
    tolerance = 0.000501 + expected.pop("close").to_numpy()
    assert_frames_close(
        run(impact.accuracy_drop_study),
        expected,
        accuracy=tolerance,
        acc_drop=tolerance + tolerance[0],
    )


def test_cluster_labels_converge_with_cost_near_best_of_ten_restarts(run, tables):
    first = brute_force.build_windows(brute_force.usable_vectors(tables))[0]
    clusters = run(impact.cluster_labels)
    labels = clusters["cluster_id"].to_numpy()
    assert_frames_close(
        clusters,
        pd.DataFrame(
            {
                "article_id": first.members.index,
                "sq_dist": brute_force.scatter(first.vectors, labels),
            }
        ),
    )
    assert set(labels) == set(range(6))
    assert brute_force.nearest_centroid_agreement(first.vectors, labels) >= 0.99
    assert clusters["sq_dist"].sum() <= 1.05 * brute_force.best_kmeans_cost(
        first.vectors, 6
    )


def test_confidence_study_evaluates_optimal_model_on_all_window_members(run, tables):
    windows = brute_force.build_windows(brute_force.usable_vectors(tables))
    train_vectors = windows[0].vectors
    labels = run(impact.cluster_labels)["cluster_id"].to_numpy()
    model = brute_force.fit_logistic_regression(train_vectors, labels, c=1)
    scale = brute_force.fit_standardizer(train_vectors)
    centroids = pd.DataFrame(scale(train_vectors)).groupby(labels).mean().to_numpy()

    def compute_metrics(window: brute_force.Window) -> dict:
        probs = model(window.vectors)
        return {
            "window_start": window.start.date(),
            "n_docs": len(probs),
            "avg_confidence": probs.max(axis=1).mean(),
            "avg_entropy": np.mean([-p @ np.log(p + 1e-10) for p in probs]),
            "centroid_dist": np.linalg.norm(
                scale(window.vectors) - centroids[probs.argmax(axis=1)], axis=1
            ).mean(),
        }

    expected = pd.DataFrame(map(compute_metrics, windows))
    assert_frames_close(
        run(impact.topic_confidence_study),
        expected,
        avg_confidence=0.001,
        avg_entropy=0.002,
        centroid_dist=0.02,
    )


def test_correlations_join_pairs_to_windows_by_id(results, awkward):
    scores = results(drift.drift_scores, awkward).set_index("pair")["wkcs"]
    studies = {
        "accuracy": impact.accuracy_study,
        "acc_drop": impact.accuracy_drop_study,
    }
    correlations = results(impact.impact_correlation, awkward)
    assert len(correlations) == 5
    for row in correlations.itertuples():
        study = results(studies.get(row.metric, impact.topic_confidence_study), awkward)
        metric_values = study[row.metric].set_axis(
            study["window_id"] - (row.metric != "accuracy")
        )
        assert row.n_pairs == len(metric_values.index.intersection(scores.index))
        assert row.correlation == pytest.approx(scores.corr(metric_values))
        assert row.confirmed == {
            "accuracy": row.correlation < -0.2,
            "acc_drop": row.correlation > 0.3,
        }.get(row.metric)


def test_study_writes_table_and_reports_summary(spark, awkward, tmp_path, reports):
    result = impact.accuracy_study(
        spark, awkward, output=str(tmp_path), from_date="2023-03-02"
    )
    study, (summary,) = to_pandas(result), reports("accuracy_study")
    assert to_pandas(
        read_csv(spark, f"{tmp_path}/accuracy_study.csv", result.schema)
    ).equals(study)
    train_metrics = study.query("window_id <= 3")
    assert summary["training_size"] == train_metrics["n_samples"].sum()
    assert summary["training_accuracy"] == pytest.approx(
        np.average(train_metrics["accuracy"], weights=train_metrics["n_samples"]),
        abs=5e-4,
    )
    assert summary["first_window"]["window_id"] == 2
    assert [entry["metric"] for entry in summary["drift"]] == ["accuracy"]


def test_single_class_labels_yield_no_model(spark, tmp_path):
    tables = make_edge_case_tables()
    tables["labeled_articles"] = [
        (text, time, 1) for text, time, _ in tables["labeled_articles"]
    ]
    assert impact.frozen_classifier(spark, write_tables(tmp_path, **tables)).isEmpty()


@pytest.mark.parametrize("n_distinct", [1, 2])
def test_cluster_count_is_capped_at_distinct_vector_count(spark, tmp_path, n_distinct):
    vectors = np.eye(64)[np.arange(61) % n_distinct]
    tables = write_tables(
        tmp_path, article_vectors=make_vector_rows(range(61), vectors)
    )
    clusters = to_pandas(impact.cluster_labels(spark, tables))
    assert (
        set(clusters["cluster_id"]) == set(range(n_distinct))
        and not clusters["sq_dist"].any()
    )
    assert impact.topic_confidence_study(spark, tables).count() == (
        3 if n_distinct > 1 else 0
    )


def test_each_window_uses_latest_model_without_data_leakage(
    spark, tables, examples, tmp_path, reports
):
    pairs = read_window_pairs(spark, tables).index.frame
    write_csv(
        pairs.withColumn("alert", pairs["pair"].isin(2, 4, 9)), f"{tmp_path}/alerts.csv"
    )
    study = to_pandas(
        impact.alert_retraining_study(spark, tables, alerts=f"{tmp_path}/alerts.csv")
    )

    starts = dict(
        enumerate(
            (
                w.start
                for w in brute_force.build_windows(brute_force.usable_vectors(tables))
            ),
            1,
        )
    )
    train_sets = {
        last_id: examples[examples["window_id"].between(last_id - 2, last_id)]
        for last_id in (3, 5, 10)
    }
    models = {
        last_id: fit_sentiment_model(df, c=1)
        for last_id, df in train_sets.items()
        if df["sentiment"].nunique() == 2
    }
    expected_rows = []
    for window_id, df in examples.groupby("window_id"):
        eligible_ids = [
            last_id
            for last_id in models
            if starts[last_id] + pd.Timedelta(days=30) <= starts[window_id]
        ]
        if eligible_ids and len(df) >= 5:
            probs = np.array([models[last_id](df) for last_id in (3, eligible_ids[-1])])
            accuracies = ((probs > 0.5) == df["sentiment"].to_numpy()).mean(axis=1)
            expected_rows.append(
                (
                    window_id,
                    len(df),
                    eligible_ids[-1],
                    *accuracies,
                    (abs(probs - 0.5) < 0.002).mean(axis=1).max(),
                )
            )
    expected = pd.DataFrame(
        expected_rows, columns=[*study.columns.drop("window_start"), "close"]
    )
    tolerance = 1e-9 + expected.pop("close").to_numpy()
    assert_frames_close(
        study, expected, frozen_accuracy=tolerance, retrained_accuracy=tolerance
    )
    assert reports("alert_retraining_study")[0]["n_retrainings"] == len(models) - 1 > 0
