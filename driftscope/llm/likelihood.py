"""Score documents by masked pseudo-log-likelihood (Salazar et al., 2020), using a model trained on the same corpus.

Each word is masked in turn and predicted from its left and right context::

    P(word | neighbours) = P(unit | neighbours' units) * P(word | unit)

A unit is a word class: the most frequent words each have their own, and the rest are bucketed by suffix. The first
factor is a :mod:`window network <driftscope.llm.window_network>`, and the second comes from exact word counts.
Training uses every word as a target, with no sampling. Each task trains a replica of the network on its partition,
and the replicas are combined by parameter averaging (McDonald, Hall and Mann, 2010).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from driftscope.llm.batches import (
    BATCH_BYTES,
    slice_by_bytes,
    map_texts,
    null_to_empty,
    cache_per_worker,
    to_lists,
    to_structs,
)
from driftscope.llm.window_network import (
    NetworkShape,
    initial_weights,
    log_probabilities,
)
from driftscope.llm.words import Words, mix64, split_words
from driftscope.operators.chunks import added, merge_partial_aggregates
from driftscope.runtime import MaterializedTable, materialize, store

# The low bits of a word's key hash its last two bytes into this many suffix buckets.
SUFFIX_BUCKETS = 128
_LOOKUP_BYTES = 4 * 2**20
_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for AdaGrad training: ``epochs`` passes over the corpus in mini-batches of ``batch_words``.

    Weights are averaged across tasks at each corpus fraction in ``averaged_at``. Counts of the ``broadcast_words``
    most frequent words are broadcast; counts of rarer words are looked up with a join, which gives the same result.
    """

    shape: NetworkShape = NetworkShape()
    epochs: int = 1
    averaged_at: tuple[float, ...] = (1 / 16, 1 / 4)
    batch_words: int = 2048
    rate: float = 0.1
    broadcast_words: int = 2**18
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not SUFFIX_BUCKETS
            <= self.shape.n_units
            <= min(self.broadcast_words + SUFFIX_BUCKETS, 2**16 - 1)
        ):
            raise ValueError(
                f"the units must cover {SUFFIX_BUCKETS} endings, and no more words than are broadcast: {self}"
            )


@dataclass(frozen=True)
class EncodedBatch:
    """Texts encoded as a flat ``units`` array with padding between texts. The other fields have one entry per word."""

    units: np.ndarray
    at: np.ndarray
    text: np.ndarray
    log_share: np.ndarray
    key: np.ndarray
    is_rare: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Lookup table of frequent word ``keys``.

    ``units`` and ``log_shares`` have one entry per key, followed by one per suffix bucket. ``log_shares`` holds
    log P(word | unit), where the probability is the word count divided by the unit count. Suffix bucket entries
    assume a word count of 1, which also gives the probability reserved for unseen words.
    """

    keys: np.ndarray
    units: np.ndarray
    log_shares: np.ndarray

    def read(self, texts: pa.Array, shape: NetworkShape) -> EncodedBatch:
        word_batches = [
            split_words(texts[rows]) for rows in slice_by_bytes(BATCH_BYTES, texts)
        ]
        keys = np.concatenate([word_keys(words) for words in word_batches])
        ranks = pc.index_in(keys, pa.array(self.keys)).fill_null(-1).to_numpy()
        vocab_indices = np.where(
            ranks < 0, len(self.keys) + (keys & (SUFFIX_BUCKETS - 1)), ranks
        )
        text_indices = np.repeat(
            np.arange(len(texts)),
            np.concatenate([words.counts for words in word_batches]),
        )
        positions = np.arange(len(keys)) + (text_indices + 1) * shape.reach
        units = np.full(
            len(keys) + (len(texts) + 1) * shape.reach, shape.n_units, np.uint16
        )
        units[positions] = self.units[vocab_indices]
        return EncodedBatch(
            units,
            positions,
            text_indices,
            self.log_shares[vocab_indices],
            keys,
            ranks < 0,
        )


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model. ``counts`` maps each ``word`` key to its corpus ``count`` and stays distributed."""

    shape: NetworkShape
    weights: np.ndarray
    vocabulary: Vocabulary
    counts: MaterializedTable


def fit_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Count and train on all words in ``text``. Null texts are treated as empty, and rows are not deduplicated.

    The weights depend on how the rows are partitioned, but not on their order within a partition.
    """
    texts = docs.select(null_to_empty(docs["text"]).alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word long, count long")
    word_counts = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    vocabulary, unit_counts = _build_vocabulary(word_counts.frame, config)
    weights = initial_weights(config.shape, unit_counts, config.seed)
    for epoch in range(config.epochs):
        sort_key = (
            pmod(xxhash64(lit(config.seed + epoch), "doc_id", "text"), lit(2**52))
            / 2**52
        )
        keyed = docs.select(
            sort_key.alias("draw"), null_to_empty(docs["text"]).alias("text")
        )
        for low, high in pairwise([0, *config.averaged_at, 1]):
            subset = keyed.where(
                (col("draw") >= low) & (col("draw") < high)
            ).sortWithinPartitions("draw")
            weights = _train_and_average(
                subset.select("text"), weights, vocabulary, config
            )
    return MaskedModel(config.shape, weights, vocabulary, word_counts)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, total ``log_likelihood`` in nats and per-word ``perplexity`` for each row.

    Texts that are null or have no words get a log-likelihood of 0 and a null perplexity. Rows are not deduplicated,
    and other columns are ignored.
    """
    shape = model.shape
    weights = model.weights
    vocabulary = model.vocabulary
    get_vocabulary = cache_per_worker(docs.sparkSession, lambda: vocabulary)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        encoded = get_vocabulary().read(texts, shape)
        log_probs = encoded.log_share.copy()
        for start in range(0, len(log_probs), _SCORING_BATCH_SIZE):
            word_slice = slice(start, start + _SCORING_BATCH_SIZE)
            log_probs[word_slice] += log_probabilities(
                shape, weights, encoded.units, encoded.at[word_slice]
            )
        rare_offsets = np.searchsorted(
            encoded.text[encoded.is_rare], np.arange(len(texts) + 1)
        )
        return to_structs(
            n_words=np.bincount(encoded.text, minlength=len(texts)),
            partial=np.bincount(encoded.text, log_probs, len(texts)).astype(float),
            rare=to_lists(encoded.key[encoded.is_rare], rare_offsets),
        )

    scores = map_texts(
        docs["text"],
        score_batch,
        "n_words long, partial double, rare array<long>",
        _LOOKUP_BYTES,
    )
    doc_scores = docs.select("doc_id", scores.alias("scores"))
    scored = materialize(
        doc_scores.select(
            monotonically_increasing_id().alias("row"), "doc_id", "scores.*"
        )
    )
    # Rare words were scored with a count of 1. Add the log of the true count to correct their probabilities.
    rare_words = model.counts.attach_skewed(
        scored.select("row", explode("rare").alias("word")), ["word"], col("count")
    )
    corrections = store(
        rare_words.groupBy("row").agg(F.sum(log("count")).alias("correction"))
    )
    joined = corrections.attach(scored.drop("rare"), ["row"], "left")
    totals = joined.selectExpr(
        "doc_id", "n_words", "partial + nvl(correction, 0) AS log_likelihood"
    )
    return totals.withColumn(
        "perplexity", expr("exp(-try_divide(log_likelihood, n_words))")
    )


def word_keys(words: Words) -> np.ndarray:
    data = np.frombuffer(words.folded, np.uint8)
    suffix_hashes = mix64(
        data[words.ends - 2].astype(np.uint64) << np.uint64(8) | data[words.ends - 1]
    ).view(np.int64)
    return (words.hashes.view(np.int64) & -SUFFIX_BUCKETS) | (
        suffix_hashes & (SUFFIX_BUCKETS - 1)
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (batch["text"] for batch in batches):
        keys = [
            word_keys(split_words(texts[rows]))
            for rows in slice_by_bytes(BATCH_BYTES, texts)
        ]
        yield pa.record_batch(
            pa.chunked_array(keys, pa.int64()).value_counts().flatten(),
            ["word", "count"],
        )


def _build_vocabulary(
    word_counts: DataFrame, config: TrainingConfig
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary and the occurrence count of each unit."""
    # The second sort keeps the top-k merge on the executors. With a limit at the root of the plan, Spark would
    # collect every partition's top rows to the driver.
    frequent_words = (
        word_counts.orderBy(desc("count"), "word")
        .limit(config.broadcast_words)
        .sortWithinPartitions("word")
    )
    top_words = frequent_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    keys = top_words["word"].to_numpy()
    top_counts = top_words["count"].to_numpy()
    suffix_counts = (
        word_counts.groupBy(expr(f"pmod(word, {SUFFIX_BUCKETS}) AS ending"))
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    units = keys & (SUFFIX_BUCKETS - 1)
    top_ranks = np.arange(min(config.shape.n_units - SUFFIX_BUCKETS, len(keys)))
    unit_counts = np.zeros(config.shape.n_units)
    unit_counts[suffix_counts["ending"].to_numpy()] = suffix_counts["count"].to_numpy()
    unit_counts[:SUFFIX_BUCKETS] += 1 - np.bincount(
        units[top_ranks], top_counts[top_ranks], SUFFIX_BUCKETS
    )
    units[top_ranks], unit_counts[SUFFIX_BUCKETS + top_ranks] = (
        SUFFIX_BUCKETS + top_ranks,
        top_counts[top_ranks],
    )

    units = np.concatenate([units, np.arange(SUFFIX_BUCKETS)])
    log_probs = np.log(
        np.concatenate([top_counts, np.ones(SUFFIX_BUCKETS)]) / unit_counts[units]
    )
    return Vocabulary(keys, units.astype(np.uint16), log_probs), unit_counts


def _train_and_average(
    texts: DataFrame,
    start_weights: np.ndarray,
    vocabulary: Vocabulary,
    config: TrainingConfig,
) -> np.ndarray:
    """Train on each partition from ``start_weights`` and return the average of the results, weighted by word count."""
    get_vocabulary = cache_per_worker(texts.sparkSession, lambda: vocabulary)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = start_weights.copy()
        gradient = np.empty_like(start_weights)
        n_words = 0
        # A positive initial AdaGrad accumulator keeps the first steps from undoing earlier training rounds.
        squared_grad_sum = np.full_like(start_weights, config.batch_words / 100)
        for text_batch in (
            batch["text"][rows]
            for batch in batches
            for rows in slice_by_bytes(_LOOKUP_BYTES, batch["text"])
        ):
            encoded = get_vocabulary().read(text_batch, config.shape)
            n_steps = -(-len(encoded.at) // config.batch_words)
            for step in range(n_steps):
                log_probabilities(
                    config.shape,
                    weights,
                    encoded.units,
                    encoded.at[step::n_steps].copy(),
                    gradient,
                )
                squared_grad_sum += gradient * gradient
                weights += config.rate * gradient / np.sqrt(squared_grad_sum)
            n_words += len(encoded.at)
        if n_words:
            scaled_weights = to_lists(
                weights.astype(float) * n_words, np.array([0, len(weights)])
            )
            yield pa.record_batch(
                {"model": [0], "n_words": [n_words], "weighted": scaled_weights}
            )

    partials = texts.mapInArrow(
        train_partition, "model long, n_words long, weighted array<double>"
    )
    totals = merge_partial_aggregates(
        partials.withColumn("chunk", spark_partition_id()), ["model"], added
    ).collect()
    return (
        (np.array(totals[0].weighted) / totals[0].n_words).astype(np.float32)
        if totals
        else start_weights
    )
