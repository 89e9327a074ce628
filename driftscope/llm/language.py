"""Language identification from averaged, hashed subword embeddings (Joulin et al., 2017).

Each text is represented by the mean embedding of its words' character 1- to 4-grams and classified by a linear
softmax layer. Both layers are trained by stochastic gradient descent on a bounded sample. Probabilities are then
calibrated by text length on held-out passages, so a probability threshold bounds the misclassification rate.
"""

import unicodedata
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, substring, xxhash64

from driftscope.llm.batches import (
    lengths_to_offsets,
    map_texts,
    cache_per_worker,
    to_structs,
)
from driftscope.runtime import store

UNDETERMINED = "und"
# Low enough to keep a text that mixes two of several known languages.
MARGIN = 0.2
MAX_NGRAM_LENGTH = 4
_OTHER, _MARK, _LETTER = range(3)
_CHUNK_CHARS = 2**15
_CROP_CHARS = (4, 256)
_CALIBRATION_CROPS = 4000
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The sample holds at most ``sample_rows`` passages of up to ``passage_chars`` characters, balanced across languages.
    """

    sample_rows: int = 8000
    passage_chars: int = 1000
    bucket_bits: int = 18
    dimensions: int = 16
    steps: int = 16_000
    embedding_rate: float = 20.0
    softmax_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. Calibration scales the logits for n subwords by ``sharpness * n / (n + half_trust)``."""

    languages: list[str]
    char_kinds: np.ndarray
    embeddings: np.ndarray
    softmax: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 1.0

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and subword count of each text. The count is 0 for a text with no letters."""
        code_points, offsets, has_letter = _to_code_points(texts, self.char_kinds)
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        counts = np.zeros(len(texts))
        for start in range(0, offsets[-1], _CHUNK_CHARS):
            subwords = _hash_subwords(
                code_points[start : start + _CHUNK_CHARS + MAX_NGRAM_LENGTH - 1],
                len(self.embeddings),
            )
            chunk_offsets = np.clip(offsets - start, 0, subwords.shape[1])
            rows = np.flatnonzero(np.diff(chunk_offsets))
            sums[rows] += np.add.reduceat(
                self.embeddings.take(subwords, axis=0).sum(axis=0), chunk_offsets[rows]
            )
            counts[rows] += np.add.reduceat(
                (subwords > 0).sum(axis=0, dtype=np.int32), chunk_offsets[rows]
            )
        return sums / np.maximum(counts, 1)[:, None] @ self.softmax, counts * has_letter

    def predict(self, texts: pa.Array, margin: float) -> pa.StructArray:
        logits, counts = self.logits(texts.to_pylist())
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = counts == 0
        if self.languages:
            has_subwords = counts > 0
            probs = np.exp(
                _log_softmax(
                    logits
                    * _inverse_temperature(counts, self.sharpness, self.half_trust)
                )
            )[has_subwords]
            labels[has_subwords] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_subwords] = probs.max(axis=1)
            rejected |= scores < margin + (1 - margin) / len(self.languages)
        return to_structs(
            lang_pred=pa.array(labels, pa.string()), score=scores, rejected=rejected
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, margin: float = MARGIN
) -> DataFrame:
    """Classify the full ``text``, adding or replacing ``lang_pred``, ``score`` and ``rejected``.

    The score is the calibrated probability of the prediction. Texts scoring below ``margin + (1 - margin) / n``, for
    n languages, are rejected but still labelled with the most likely language. Ties go to the first in sorted order.
    Texts that are null or have no letters are labelled ``und``, scored 0 and rejected. A model with no languages
    labels every text ``und`` but rejects only those without letters. Rows are scored independently, with no shuffle.
    """
    prediction = _predict_language(docs, model, margin)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, margin: float = MARGIN
) -> DataFrame:
    """Return the rows that :func:`identify_languages` does not reject, with their columns unchanged."""
    return docs.where(~_predict_language(docs, model, margin)["rejected"])


def _predict_language(docs: DataFrame, model: LanguageModel, margin: float) -> Column:
    get_model = cache_per_worker(docs.sparkSession, lambda: model)
    schema = "lang_pred string, score double, rejected boolean"
    return map_texts(
        docs["text"], lambda texts: get_model().predict(texts, margin), schema
    )


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang`` only. Rows with no label or no letters are skipped, and duplicates count once."""
    passages = _sample_passages(labelled_docs, config)
    languages = sorted(passages)
    rng = np.random.default_rng(config.seed)
    softmax = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, len(languages))
    ).astype(np.float32)
    embeddings = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
    model = LanguageModel(languages, _char_kinds(), embeddings, softmax)
    if not languages:
        return model

    groups = [passages[language] for language in languages]
    train_groups = [group[len(group) // 5 :] for group in groups]
    holdout_groups = [group[: len(group) // 5] or group for group in groups]
    _run_sgd(model, *_sample_crops(train_groups, config.steps, rng), config)
    # Only the subspace spanned by the softmax weights affects the logits. With few languages it is low-dimensional.
    basis, softmax = np.linalg.qr(model.softmax)
    model = replace(model, embeddings=model.embeddings @ basis, softmax=softmax)
    return _calibrate(model, *_sample_crops(holdout_groups, _CALIBRATION_CROPS, rng))


def _sample_passages(
    labelled_docs: DataFrame, config: TrainingConfig
) -> dict[str, list[str]]:
    """Sample passages stratified by language. A hash of the text determines both its selection and the passage offset."""
    docs = labelled_docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).where("lang IS NOT NULL")
    lang_counts = store(docs.groupBy("lang").count())
    rows_per_lang = config.sample_rows / max(lang_counts.n_rows, 1)
    text_hash = pmod(xxhash64("text", lit(config.seed)), lit(2**52))
    start = (
        text_hash % greatest(F.length("text") - config.passage_chars + 1, lit(1)) + 1
    )
    ranked = lang_counts.attach_skewed(docs, ["lang"], col("count")).withColumn(
        "rank", text_hash / 2**52 * col("count")
    )
    candidates = ranked.where(col("rank") < rows_per_lang).select(
        "rank",
        "lang",
        substring("text", start.cast("int"), config.passage_chars).alias("passage"),
    )
    sample = (
        candidates.where(col("passage").rlike(r"\p{L}"))
        .distinct()
        .orderBy(*candidates.columns)
    )
    passages: dict[str, list[str]] = {}
    for row in sample.take(config.sample_rows):
        passages.setdefault(row.lang, []).append(row.passage)
    return passages


def _sample_crops(
    groups: list[list[str]], n_crops: int, rng: np.random.Generator
) -> tuple[list[str], np.ndarray]:
    """Sample word-aligned crops, from one word to a few lines long, uniformly across languages."""
    labels = rng.integers(len(groups), size=n_crops)
    lengths = np.exp(rng.uniform(*np.log(_CROP_CHARS), n_crops)).astype(int)
    crops = []
    for label, length, (passage_frac, start_frac) in zip(
        labels.tolist(), lengths.tolist(), rng.random((n_crops, 2)).tolist()
    ):
        passage = groups[label][int(passage_frac * len(groups[label]))]
        start = int(start_frac * max(len(passage) - length, 0))
        end = passage.find(" ", start + length)
        crops.append(
            passage[
                passage.rfind(" ", 0, start) + 1
                or start : end if end > 0 else start + length
            ]
        )
    return crops, labels


def _run_sgd(
    model: LanguageModel, texts: list[str], labels: np.ndarray, config: TrainingConfig
) -> None:
    """Update the model in place with one cross-entropy SGD step per text, decaying the learning rates to zero."""
    code_points, offsets, _ = _to_code_points(texts, model.char_kinds)
    subwords = _hash_subwords(code_points, len(model.embeddings))
    embeddings = model.embeddings
    softmax = model.softmax
    for step, (start, end) in enumerate(pairwise(offsets)):
        text_subwords = subwords[:, start:end]
        buckets, counts = np.unique(
            text_subwords[text_subwords > 0], return_counts=True
        )
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings[buckets]
        mean_embedding = frequencies @ vectors
        error = np.exp(_log_softmax(mean_embedding @ softmax))
        error[labels[step]] -= 1
        error *= 1 - step / len(texts)
        embeddings[buckets] = vectors - frequencies[:, None] * (
            config.embedding_rate * (softmax @ error)
        )
        softmax -= mean_embedding[:, None] * (config.softmax_rate * error)


def _calibrate(
    model: LanguageModel, texts: list[str], labels: np.ndarray
) -> LanguageModel:
    """Calibrate the model by temperature scaling (Guo et al., 2017), using a higher temperature for shorter texts."""
    logits, counts = model.logits(texts)

    def loss(params: tuple[float, float]) -> float:
        return -_log_softmax(logits * _inverse_temperature(counts, *params))[
            np.arange(len(labels)), labels
        ].mean()

    grid = [
        (scale, smoothing)
        for scale in np.geomspace(0.25, 4, 13)
        for smoothing in np.geomspace(1, 256, 9)
    ]
    scale, smoothing = min(grid, key=loss)
    return replace(model, sharpness=scale, half_trust=smoothing)


def _inverse_temperature(
    counts: np.ndarray, scale: float, smoothing: float
) -> np.ndarray:
    return (scale * counts / (counts + smoothing))[:, None]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _char_kinds() -> np.ndarray:
    """Classify each code point as letter, combining mark or other. Marks beyond plane 1 do not affect spelling."""
    kinds = np.where(
        np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1")),
        _LETTER,
        _OTHER,
    )
    kinds[
        [code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"]
    ] = _MARK
    return kinds.astype(np.uint8)


def _to_code_points(
    texts: list[str], char_kinds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode all lowercased words as code points, prefixing each word with 0.

    Return the code points, the text offsets and a mask of the texts that contain a letter.
    """
    lowercased = [f" {text.lower()}" for text in texts]
    code_points = np.frombuffer(
        "".join([*lowercased, " " * (MAX_NGRAM_LENGTH - 1)]).encode("utf-32-le"),
        np.uint32,
    )
    kinds = char_kinds[code_points]
    starts = lengths_to_offsets([len(text) for text in lowercased])[:-1]
    is_word_char = kinds != _OTHER
    keep_mask = is_word_char | np.roll(is_word_char, -1)
    offsets = lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int32))
    keep_mask[1 - MAX_NGRAM_LENGTH :] = True
    return (
        (code_points * is_word_char)[keep_mask],
        offsets,
        np.maximum.reduceat(kinds, starts) == _LETTER,
    )


def _hash_subwords(code_points: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash n-grams into buckets. Row n - 1 holds each position's n-gram bucket, or 0 if it crosses into the next word."""
    size = len(code_points) - MAX_NGRAM_LENGTH + 1
    shift = np.uint32(33 - n_buckets.bit_length())
    buckets = np.empty((MAX_NGRAM_LENGTH, size), np.uint32)
    hashes = np.zeros(size, np.uint32)
    in_word = np.ones(size, bool)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + code_points[offset : offset + size]) * _NGRAM_HASH_MULTIPLIER
        if offset > 1:
            in_word &= code_points[offset - 1 : offset - 1 + size] != 0
        np.multiply(hashes >> shift, in_word, out=buckets[offset])
    return buckets
