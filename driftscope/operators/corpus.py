"""Cleaning, profiling and slicing the raw corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from driftscope.functions.times import parse_time_literal, parse_time


def with_published_at(articles: DataFrame) -> DataFrame:
    """Add ``published_at``, which is null where ``published`` cannot be parsed."""
    return articles.withColumn("published_at", parse_time(col("published")))


def clean(articles: DataFrame) -> DataFrame:
    """Keep articles with non-null text (even if blank) and a parseable timestamp."""
    return (
        with_published_at(articles)
        .where(_is_valid_article())
        .select("article_id", "outlet", "published_at", "text")
    )


def profile(articles: DataFrame) -> DataFrame:
    """Return one row with the total article count, and the count and time range of those :func:`clean` keeps."""
    timestamps = with_published_at(articles).select(
        when(_is_valid_article(), col("published_at")).alias("time")
    )
    return timestamps.selectExpr(
        "count(*) AS n_rows",
        "count(time) AS n_kept",
        "min(time) AS first_time",
        "max(time) AS last_time",
    )


def time_slice(articles: DataFrame, start: str, end: str) -> DataFrame:
    """Return the cleaned articles from ``start`` (inclusive) to ``end`` (exclusive), both in UTC."""
    # Parseable timestamps start with the date, so a range filter on the raw string can prune files and row groups.
    date_length = len("yyyy-MM-dd")
    candidates = articles.where(
        col("published").between(start[:date_length], end[:date_length] + "~")
    )
    published_at = col("published_at")
    return clean(candidates).where(
        (published_at >= parse_time_literal(start))
        & (published_at < parse_time_literal(end))
    )


def _is_valid_article() -> Column:
    return col("text").isNotNull() & col("published_at").isNotNull()
