"""Join sentiment labels, which have a text but no id, to the articles in each window.

Texts are joined on their SHA-256 digest to avoid shuffling the full text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, sha2, unhex

from driftscope.operators.windows import Windows
from driftscope.runtime import store

_JOIN_KEYS = ["window_id", "digest"]


def compute_class_balance(labels: DataFrame) -> DataFrame:
    """Return the row count and share of all rows for each ``sentiment``."""
    by_class = labels.groupBy("sentiment").agg(count("*").alias("n_rows"))
    counts = store(by_class, total=expr("nvl(sum(n_rows), 1)"))
    return counts.frame.withColumn("share", col("n_rows") / counts.figures["total"])


def match_labels(windows: Windows, articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per window and matched label, with the id of the window's earliest article with the same text."""
    windowed_labels = _assign_labels_to_windows(windows, labels)
    earliest_articles = store(
        _deduplicate_by_text(windows, articles).join(
            windowed_labels.groupBy(*_JOIN_KEYS).count(), _JOIN_KEYS
        )
    )
    matched = earliest_articles.attach_skewed(windowed_labels, _JOIN_KEYS, col("count"))
    return matched.select("window_id", "article_id", "label_time", "sentiment")


def build_weighted_examples(
    windows: Windows,
    articles: DataFrame,
    labels: DataFrame,
    last_window: int | None = None,
) -> DataFrame:
    """Build training examples, matching labels to articles as in :func:`match_labels`.

    Duplicate examples are collapsed into one ``label`` and ``embedding``, with their count as ``weight``.
    If ``last_window`` is set, no later vectors or labels are read.
    """
    if last_window is not None:
        in_range = windows.in_first(last_window)
        examples = build_weighted_examples(
            windows.with_docs(windows.docs.where(in_range)),
            articles,
            labels.where(in_range),
        )
        return examples.where(col("window_id") <= last_window)
    label_counts = (
        _assign_labels_to_windows(windows, labels)
        .groupBy(*_JOIN_KEYS, "window_start", "sentiment")
        .count()
    )
    examples = label_counts.join(_deduplicate_by_text(windows, articles), _JOIN_KEYS)
    embedded = examples.join(
        windows.docs.select("article_id", "embedding"), "article_id"
    )
    return embedded.drop("digest").withColumnsRenamed(
        {"sentiment": "label", "count": "weight"}
    )


def _digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _assign_labels_to_windows(windows: Windows, labels: DataFrame) -> DataFrame:
    valid_labels = labels.where(
        "text IS NOT NULL AND published_at IS NOT NULL AND sentiment IN (0, 1)"
    )
    hashed_labels = valid_labels.select(
        _digest(), col("published_at").alias("label_time"), "sentiment"
    )
    return windows.assign(hashed_labels, "label_time")


def _deduplicate_by_text(windows: Windows, articles: DataFrame) -> DataFrame:
    digests = articles.where("text IS NOT NULL").select("article_id", _digest())
    members = windows.assign(
        windows.docs.select("article_id", "published_at").join(digests, "article_id")
    )
    return members.groupBy(*_JOIN_KEYS).agg(
        expr("min(struct(published_at, article_id)).article_id AS article_id")
    )
