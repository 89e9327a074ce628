"""Document embeddings and sentiment labels computed from a lookup table of token weights."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    bround,
    col,
    explode,
    expr,
    lit,
    pmod,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from driftscope.functions.numbers import is_finite
from driftscope.functions.text import tokens
from driftscope.functions.vectors import EMBEDDING_DIM, is_valid_vector
from driftscope.operators.arrays import to_arrow, to_matrix
from driftscope.operators.chunks import result_schema
from driftscope.runtime import MOST_TASKS, store

NEUTRAL_POLARITY_THRESHOLD = 0.05
# Target size of a bucket of documents plus their token weights, assuming no token repeats.
BUCKET_BYTES = 256 * 2**20
_TOKENS_PER_STEP = 1024

# Converts the summed weights of a batch of documents into one value per document.
Postprocessor = Callable[[np.ndarray], np.ndarray]


class TokenWeights:
    """Lookup table mapping each unique ``token`` to a ``weights`` vector of length ``width``."""

    def __init__(self, weights: DataFrame, width: int) -> None:
        self.width = width
        self.table = store(weights.select("token", "weights"))
        self._shared = None
        if self.table.is_small:
            self._shared = weights.sparkSession.sparkContext.broadcast(
                _build_lookup(self.table.frame.toArrow(), width)
            )

    def sum_over(
        self, docs: DataFrame, postprocess: Postprocessor, output_ddl: str
    ) -> DataFrame:
        """Replace ``tokens`` with ``n_known`` (the in-vocabulary token count) and the postprocessed sum of weights.

        A small lookup table is broadcast, so nothing is shuffled and only the tokens leave the JVM. With a larger
        table, articles are bucketed and each bucket receives the weights of its distinct tokens.
        """
        add_sums = self._sum_by_bucket if self._shared is None else self._sum_in_place
        return add_sums(docs, postprocess, f"n_known long, {output_ddl}")

    def _sum_in_place(
        self, docs: DataFrame, postprocess: Postprocessor, output_ddl: str
    ) -> DataFrame:
        broadcast_lookup = self._shared
        schema = result_schema(docs, [], output_ddl)

        def sum_batch(token_lists: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                _sum_token_weights(token_lists, *broadcast_lookup.value, postprocess),
                schema.names,
            )

        # Mark the UDF nondeterministic so that a downstream filter on the sums does not evaluate it twice.
        sum_udf = arrow_udf(sum_batch, schema).asNondeterministic()
        return docs.withColumn("sums", sum_udf("tokens")).select(
            *docs.drop("tokens").columns, "sums.*"
        )

    def _sum_by_bucket(
        self, docs: DataFrame, postprocess: Postprocessor, output_ddl: str
    ) -> DataFrame:
        width = self.width
        passthrough_columns = docs.drop("tokens").columns
        schema = result_schema(docs, passthrough_columns, output_ddl)
        arrow_schema = to_arrow_schema(schema)

        def sum_bucket(bucket_docs: pa.Table, bucket_weights: pa.Table) -> pa.Table:
            results = _sum_token_weights(
                bucket_docs["tokens"].combine_chunks(),
                *_build_lookup(bucket_weights, width),
                postprocess,
            )
            return pa.table(
                [*bucket_docs.select(passthrough_columns).columns, *results],
                schema=arrow_schema,
            )

        stored = store(docs, n_tokens=expr("nvl(sum(size(tokens) + 1), 0)"))
        n_bytes = stored.n_bytes + stored.figures[
            "n_tokens"
        ] * self.table.n_bytes / max(self.table.n_rows, 1)
        n_buckets = max(
            math.ceil(n_bytes / BUCKET_BYTES),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        bucket = pmod(xxhash64("article_id"), lit(n_buckets))
        bucket_tokens = stored.frame.select(
            bucket.alias("bucket"), explode("tokens").alias("token")
        ).distinct()
        grouped_docs, grouped_weights = (
            df.repartition(min(n_buckets, MOST_TASKS), "bucket").groupBy("bucket")
            for df in (
                stored.frame.withColumn("bucket", bucket),
                self.table.attach(bucket_tokens, ["token"]),
            )
        )
        return grouped_docs.cogroup(grouped_weights).applyInArrow(sum_bucket, schema)


def _build_lookup(token_weights: pa.Table, width: int) -> tuple[pa.Array, np.ndarray]:
    return token_weights["token"].combine_chunks(), to_matrix(
        token_weights["weights"].combine_chunks()
    ).reshape(len(token_weights), width)


def _sum_token_weights(
    token_lists: pa.ListArray,
    vocabulary: pa.Array,
    weights: np.ndarray,
    postprocess: Postprocessor,
) -> list[pa.Array]:
    """Count each document's in-vocabulary tokens, sum their weights in double precision and postprocess the sums."""
    matches = pc.index_in(token_lists.flatten(), vocabulary)
    doc_indices = (
        pc.list_parent_indices(token_lists).filter(matches.is_valid()).to_numpy()
    )
    token_ids = matches.drop_null().to_numpy()
    totals = np.zeros((len(token_lists), weights.shape[1]))
    for start in range(0, len(token_ids), _TOKENS_PER_STEP):
        batch = slice(start, start + _TOKENS_PER_STEP)
        rows, doc_offsets = np.unique(doc_indices[batch], return_index=True)
        totals[rows] += np.add.reduceat(
            weights[token_ids[batch]].astype(float, copy=False), doc_offsets
        )
    return [
        to_arrow(np.bincount(doc_indices, minlength=len(token_lists))),
        to_arrow(postprocess(totals)),
    ]


class WordEncoder:
    """Embeds a text as the L2-normalized sum of its in-vocabulary word vectors. A zero sum stays all zeros."""

    def __init__(self, token_vectors: DataFrame, width: int = EMBEDDING_DIM) -> None:
        self.words = TokenWeights(
            token_vectors.where(is_valid_vector(col("weights"), width)), width
        )

    def __call__(self, docs: DataFrame) -> DataFrame:
        """Replace each article's ``text`` with ``n_known`` and ``embedding``."""
        tokenized = docs.withColumn("tokens", tokens("text")).drop("text")
        return self.words.sum_over(tokenized, unit_rows, "embedding array<float>")


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row and cast to float32. All-zero rows stay zero."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def label_sentiment(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``sentiment`` (1 or 0) from the mean polarity of each article's lexicon words, dropping neutral articles."""
    entries_by_token = lexicon.where(is_finite(col("polarity"))).groupBy(
        col("word").alias("token")
    )
    token_weights = TokenWeights(
        entries_by_token.agg(array(avg("polarity")).alias("weights")), width=1
    )
    tokenized = docs.where("text IS NOT NULL").withColumn("tokens", tokens("text"))
    polarity = bround(try_divide("total", "n_known"), 9)
    non_neutral_docs = token_weights.sum_over(
        tokenized, np.ravel, "total double"
    ).where(F.abs(polarity) > NEUTRAL_POLARITY_THRESHOLD)
    return non_neutral_docs.select(
        *docs.columns, (polarity > 0).cast("long").alias("sentiment")
    )
