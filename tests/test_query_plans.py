"""Test the physical plan properties that determine performance at scale."""

import re

from driftscope.operators.encoding import label_sentiment
from driftscope.operators.labels import build_weighted_examples
from driftscope.operators.messages import decode
from driftscope.plans import alerts, corpus, drift, windows
from driftscope.plans.common import read_vector_windows
from driftscope.sources.tables import read_table
from tests.support import get_physical_plan


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        for name in re.findall(r"(\w+)#", columns)
    }


def test_scoring_small_windows_shuffles_once_and_prunes_columns(spark, awkward):
    plan = get_physical_plan(drift.first_axis_drift(spark, awkward))
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert get_scanned_columns(plan) == {"article_id", "published_at", "embedding"}


def test_centroids_are_partially_aggregated_in_jvm_before_shuffle(spark, awkward):
    plan = get_physical_plan(drift.window_size_sweep(spark, awkward))
    assert plan.count("FileScan") == 1 and "Arrow" not in plan
    assert plan.rindex("Exchange") < plan.rindex("partial_sum")


def test_no_window_function_sorts_all_feed_scores_in_one_partition(spark, awkward):
    plan = get_physical_plan(alerts.detector_precision_recall(spark, awkward))
    window_specs = re.findall(
        r"windowspecdefinition\((.*?) (?:ASC|DESC)", re.sub(r"#\d+L?", "", plan)
    )
    assert set(window_specs) == {"feed_id, stretch, pair", "feed_id, stretch"}


def test_window_head_applies_partial_limit_before_shuffle(spark, awkward):
    assert re.search(
        r"WindowGroupLimit .* 50, Partial",
        get_physical_plan(windows.window_head(spark, awkward)),
    )


def test_filters_do_not_repeat_parsing_or_tokenization(spark, awkward):
    messages_df = decode(read_table(spark, awkward, "news_messages")).dropna(
        subset=["text", "msg_date"]
    )
    assert get_physical_plan(messages_df).count("from_json(") == 1
    assert (
        get_physical_plan(corpus.ngram_vocabulary(spark, awkward)).count(
            "regexp_extract_all("
        )
        == 1
    )


def test_training_period_filter_is_pushed_down_to_vector_and_label_scans(
    spark, awkward
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    tables = (
        read_table(session, awkward, name) for name in ("articles", "labeled_articles")
    )
    plan = get_physical_plan(
        build_weighted_examples(
            read_vector_windows(session, awkward), *tables, last_window=3
        )
    )
    timestamp_scans = [
        scan
        for scan in re.findall(r"FileScan parquet .*", plan)
        if "published_at" in scan
    ]
    assert len(timestamp_scans) == 3
    assert all(
        re.search(r"PushedFilters: .*LessThan\(published_at", scan)
        for scan in timestamp_scans
    )


def test_sentiment_sends_only_tokens_to_a_single_python_udf(spark, awkward):
    articles, lexicon = (
        read_table(spark, awkward, name) for name in ("articles", "polarity_lexicon")
    )
    plan = get_physical_plan(label_sentiment(articles, lexicon))
    assert plan.count("Arrow") == plan.count("ArrowEvalPython [sums(") == 1
