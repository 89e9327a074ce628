"""Schemas and readers for the input tables, and writers for plain CSV and Parquet result tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from driftscope.runtime import observe_metrics

# A directory containing <table>.parquet for each table, or a mapping from table name to path.
Inputs = str | Mapping[str, str]

SCHEMAS = {
    "articles": "article_id long, outlet string, section string, published string, text string",
    "article_vectors": (
        "article_id long, outlet string, published_at timestamp, embedded_at timestamp, embedding array<float>"
    ),
    "labeled_articles": "text string, published_at timestamp, sentiment long",
    "news_messages": (
        "topic string, partition_id long, msg_offset long, broker_time timestamp, msg_key binary, msg_value binary"
    ),
    "score_log": (
        "feed_id long, pair long, window_start timestamp, window_end timestamp, next_window_start timestamp, "
        "wasserstein double, kl_divergence double, wkcs double, cosine double, mmd_score double, computed_at timestamp"
    ),
    "known_events": "feed_id long, pair long, event_date date, note string",
    "token_vectors": "token string, weights array<float>",
    "polarity_lexicon": "word string, polarity double",
    "stop_words": "word string",
}

_CSV_OPTIONS = {"header": "true", "timeZone": "UTC", "escape": '"'}
_CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def table_path(inputs: Inputs, name: str) -> str:
    if not isinstance(inputs, Mapping):
        return f"{str(inputs).rstrip('/')}/{name}.parquet"
    if name not in inputs:
        raise ValueError(
            f"this job reads the table {name}, but no path was given for it"
        )
    return inputs[name]


def read_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read an input table with its declared schema: as CSV if its path ends in ``.csv``, otherwise as Parquet."""
    path = table_path(inputs, name)
    return (
        read_csv(spark, path, SCHEMAS[name])
        if _is_csv(path)
        else spark.read.schema(SCHEMAS[name]).parquet(path)
    )


def read_score_log(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the score log. A single-series CSV table, as written by the drift jobs, is read as feed 0."""
    log_df = read_table(spark, inputs, "score_log")
    if not _is_csv(table_path(inputs, "score_log")):
        return log_df
    return log_df.fillna(0, ["feed_id"]).withColumn(
        "computed_at", expr("nvl(computed_at, timestamp_seconds(0))")
    )


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV files, matching columns to ``schema`` by header name. As with Parquet, missing columns are null."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    header_schema = spark.read.options(**_CSV_OPTIONS).csv(path).schema
    file_schema = StructType(
        [
            target_schema[f.name] if f.name in target_schema.names else f
            for f in header_schema
        ]
    )
    df = (
        spark.read.options(**_CSV_OPTIONS, enforceSchema="false")
        .schema(file_schema)
        .csv(path)
    )
    return df.to(target_schema.toNullable())


def write_csv(df: DataFrame, path: str, **metrics: Column) -> dict[str, Any]:
    """Overwrite a CSV table with a header. Returns ``n_rows`` and the given aggregates without an extra pass."""
    df, observation = observe_metrics(df, {"n_rows": count("*"), **metrics})
    whitespace_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, **whitespace_options, timestampFormat=_CSV_TIME_FORMAT
    ).csv(path)
    return observation.get


def write_parquet(
    df: DataFrame, path: str, *partition_by: str, **metrics: Column
) -> dict[str, Any]:
    """Overwrite all partitions of a Parquet table. Returns ``n_rows`` and the given aggregates."""
    df, observation = observe_metrics(df, {"n_rows": count("*"), **metrics})
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return observation.get
