"""Row keys for documents with duplicate or null ids, and joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, struct, xxhash64

from driftscope.runtime import MaterializedTable


def row_key(docs: DataFrame) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text``. The key sorts by id, nulls last."""
    doc_id = docs["doc_id"]
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(docs["text"]).alias("text"),
    )


def filter_by_key(docs: DataFrame, keys: MaterializedTable, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) rows whose :func:`row_key` is in the ``key`` column of ``keys``."""
    keys_df = keys.frame.select(col("key").alias("listed")).hint(
        "broadcast" if keys.is_small else "merge"
    )
    return docs.join(keys_df, row_key(docs) == keys_df["listed"], how)


def skew_join(
    df: DataFrame, table: MaterializedTable, keys: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` with ``table``, handling arbitrary key skew in ``df``.

    Broadcasts ``table`` if its measured size is small. Otherwise counts the rows of ``df`` per key and salts hot keys.
    """
    if table.is_small:
        return table.attach(df, keys)
    key_counts = df.groupBy(*keys).agg(count("*").alias("n_matches"))
    table_with_counts = table.view(table.attach(key_counts, keys))
    return table_with_counts.attach_skewed(df, keys, col("n_matches")).drop("n_matches")
