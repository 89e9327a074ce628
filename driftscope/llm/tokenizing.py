"""Exact token ids and token counts for full texts, using a ``tokenizers`` or SentencePiece file.

Texts are split at boundaries that the tokenizer provably never crosses, so it never has to encode a long text at once.
The resulting pieces are about a word long and highly repetitive, so each worker encodes a piece once, in batches sized
by bytes, and caches the result. Texts are left unsplit if splitting is not provably safe for the tokenizer.
"""

import json
import os
import re
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from driftscope.llm.batches import (
    lengths_to_offsets,
    slice_by_bytes,
    map_texts,
    null_to_empty,
    cache_per_worker,
)

TEXT_BYTES = 4 * 2**20
_ENCODE_BATCH_BYTES = 2**15
_CACHE_BYTES = 64 * 2**20
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# A text can be split where one byte's end flags share a bit with the next byte's start flags: between a visible
# character and a space or newline (1), and between an ASCII letter and punctuation (2).
_PIECE_END_FLAGS = bytes(
    (byte > 32) | 2 * (chr(byte) in string.ascii_letters) for byte in range(256)
)
_PIECE_START_FLAGS = bytes(
    (chr(byte) in " \n") | 2 * (chr(byte) in '!"#$%&()*+,-.:;=?@')
    for byte in range(256)
)
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(code).encode())
    for code in range(128, 0x3001)
    if chr(code).isspace()
]

# Tokenizer pipeline steps that process the two sides of a split point independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# SentencePiece's whitespace marker.
_SPACE_MARK = "\u2581"


class _TokenizerBackend(NamedTuple):
    """Tokenizer-specific encoding and splitting.

    ``encode`` maps pieces to token ids, ``cuts`` finds split points (``None`` if splitting is unsafe), and ``lead`` is
    the prefix prepended to each text before splitting.
    """

    encode: Callable[[list[str]], list[list[int]]]
    cuts: Callable[[bytes], np.ndarray] | None
    lead: bytes = b""


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``n_bytes`` and ``n_tokens`` for the full ``text``, using the tokenizer at ``tokenizer_path``.

    No special tokens are added and nothing is truncated; special tokens that appear literally in a text are counted
    as the tokenizer encodes them. Null is treated as an empty string. Counting is per row, without a shuffle, and only
    the lengths are returned from Python.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    n_tokens = map_texts(
        docs["text"],
        lambda texts: pa.array(get_encoder().lengths(texts)),
        "long",
        TEXT_BYTES,
    )
    return docs.withColumns(
        {
            "n_bytes": octet_length(null_to_empty(docs["text"])).cast("long"),
            "n_tokens": n_tokens,
        }
    )


class Encoder:
    """Encodes batches of non-null texts, keeping a size-bounded cache of encoded pieces."""

    def __init__(
        self,
        content: bytes,
        is_sentencepiece: bool = False,
        memo_bytes: int = _CACHE_BYTES,
    ) -> None:
        self._encode, self._cuts, self._lead = (
            _load_sentencepiece_backend(content)
            if is_sentencepiece
            else _load_huggingface_backend(content)
        )
        self.splits = self._cuts is not None
        self._memo_bytes = memo_bytes
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        return np.diff(self._look_up(texts)[1])

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        cache_indices, token_offsets = self._look_up(texts)
        return np.split(
            self._ids.take(cache_indices).flatten().to_numpy(), token_offsets[1:-1]
        )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache index of each piece, and the text boundaries as token offsets."""
        pieces, piece_offsets = self._split(texts)
        dict_encoded = pieces.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        return (
            cache_indices,
            lengths_to_offsets(self._ids.value_lengths().to_numpy()[cache_indices])[
                piece_offsets
            ],
        )

    def _entries(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses."""
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._ids.nbytes > self._memo_bytes
        ):
            # Evict the newer half, since frequent pieces tend to be cached first.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1, np.int32)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        encoded = [
            pa.array(self._encode(misses[batch].to_pylist()), _TOKEN_IDS_TYPE)
            for batch in slice_by_bytes(_ENCODE_BATCH_BYTES, misses)
        ]
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        return cache_indices

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into non-empty pieces. Return the pieces, and the text boundaries as piece offsets."""
        data = self._lead.join([b"", *texts.cast(pa.large_binary()).to_pylist()])
        text_offsets = lengths_to_offsets(
            pc.binary_length(texts).to_numpy() + len(self._lead)
        )
        is_boundary = self._cuts(data) if self.splits else np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return pieces, np.searchsorted(boundaries, text_offsets)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a getter for a per-worker encoder. The file is read on the driver, so executors need no copy of it."""
    return _get_cached_encoder(
        spark, Path(path).read_bytes(), Path(path).suffix == ".model"
    )


@lru_cache(maxsize=2)
def _get_cached_encoder(
    spark: SparkSession, content: bytes, is_sentencepiece: bool
) -> Callable[[], Encoder]:
    """Share the encoder across a session's jobs, so that workers do not hold a tokenizer and cache per job."""
    return cache_per_worker(spark, lambda: Encoder(content, is_sentencepiece))


def safe_cuts(data: bytes) -> np.ndarray:
    """Return a mask of safe split points for word-splitting tokenizers, over UTF-8 byte offsets including the end."""
    is_boundary = np.zeros(len(data) + 1, bool)
    ends, starts = (
        np.frombuffer(data.translate(flags), np.uint8)
        for flags in (_PIECE_END_FLAGS, _PIECE_START_FLAGS)
    )
    is_boundary[1:-1] = ends[:-1] & starts[1:]
    # Whitespace runs are tokenized together, so do not split after a non-ASCII whitespace character.
    values = np.frombuffer(data, np.uint8)
    positions = np.flatnonzero(is_boundary[1:] & (values > 127))
    tail = sum(
        values[np.maximum(positions - lag, 0)].astype(np.int32) << 8 * lag
        for lag in range(3)
    )
    is_boundary[positions + 1] = ~(
        np.isin(tail, _MULTIBYTE_SPACES) | np.isin(tail & 0xFFFF, _MULTIBYTE_SPACES)
    )
    return is_boundary


def _is_split_safe(config: dict[str, Any]) -> bool:
    """Check that every tokenizer step is known to give the same ids when texts are split at :func:`safe_cuts`."""

    def get_steps(stage: str, steps_key: str) -> list[dict[str, Any]]:
        return (
            config[stage].get(steps_key, [config[stage]]) if config.get(stage) else []
        )

    def is_safe_added_token(token: dict[str, Any]) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not (is_context_sensitive or safe_cuts(token["content"].encode()).any())

    def is_safe_pre_tokenizer(step: dict[str, Any]) -> bool:
        return step == _WORD_SPLIT or (
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(is_safe_pre_tokenizer, pre_tokenizers))
        and any(
            step == _WORD_SPLIT or step.get("use_regex", True)
            for step in pre_tokenizers[:1]
        )
        and all(map(is_safe_added_token, config.get("added_tokens", [])))
    )


def _load_huggingface_backend(content: bytes) -> _TokenizerBackend:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]

    return _TokenizerBackend(
        encode, safe_cuts if _is_split_safe(json.loads(content)) else None
    )


def _load_sentencepiece_backend(content: bytes) -> _TokenizerBackend:
    """Load a SentencePiece model. Each piece's leading space is stripped, since the model prepends its own."""
    processor = SentencePieceProcessor(model_proto=content)

    def encode(pieces: list[str]) -> list[list[int]]:
        return processor.encode([piece[1:] for piece in pieces], num_threads=1)

    return _TokenizerBackend(
        encode,
        _single_space_mask if _merges_within_words(processor) else None,
        lead=b" ",
    )


def _single_space_mask(data: bytes) -> np.ndarray:
    """Return a mask of spaces between visible ASCII and any visible character, over byte offsets including the end."""
    values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        (values[:-2] > 32)
        & (values[:-2] < 127)
        & (values[1:-1] == 32)
        & (values[2:] > 32)
    )
    return is_boundary


def _merges_within_words(processor: SentencePieceProcessor) -> bool:
    """Check for a BPE model that marks the start of every word and has no token spanning a word boundary.

    BPE scores are integer ranks. A unigram model sums fractional scores over the whole text, so splitting could change
    the rounding.
    """
    ids = list(range(len(processor)))
    return (
        processor.normalize("a b") == f"{_SPACE_MARK}a{_SPACE_MARK}b"
        and processor.piece_to_id(_SPACE_MARK) != processor.unk_id()
        and all(score.is_integer() for score in processor.get_score(ids))
        and not any(
            re.search(f"[^{_SPACE_MARK}][ {_SPACE_MARK}]", token)
            for token in processor.id_to_piece(ids)
        )
    )
