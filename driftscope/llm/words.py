"""Vectorized tokenization of text batches into 64-bit word hashes.

A word is a sequence of ASCII letters, digits and non-ASCII characters. Only ``A`` to ``Z`` are lowercased.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from driftscope.llm.batches import lengths_to_offsets, ragged_indices

# SplitMix64 state increment: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word i is ``folded[starts[i]:ends[i]]``. Text t spans word indices ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def phrase(self, start_index: int, n_words: int) -> str:
        """Return ``n_words`` consecutive words from ``start_index``, joined by single spaces."""
        span = self.folded[
            self.starts[start_index] : self.ends[start_index + n_words - 1]
        ]
        return b" ".join(span.split()).decode(errors="replace")


def split_words(texts: pa.Array) -> Words:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    normalized = b" ".join([b"", *raw_texts, bytes(8)]).translate(_CASE_FOLD_TABLE)
    is_word_byte = np.frombuffer(normalized, np.uint8) != _SPACE
    word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = word_boundaries[0::2] + 1
    ends = word_boundaries[1::2] + 1
    text_bounds = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in raw_texts])
    )
    return Words(
        normalized, starts, ends, _hash_ranges(normalized, starts, ends), text_bounds
    )


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range in 8-byte blocks. ``data`` must have 8 bytes of padding after the last range."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64(
            uint64_view[start] << (8 * np.maximum(start + 8 - end, 0)).view(np.uint64)
        )

    hashes = hash_block(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    long_word_idx, block_idx = ragged_indices(
        (ends[long_words] - starts[long_words] - 1) // 8
    )
    word_idx = long_words[long_word_idx]
    offsets = 8 * (block_idx + 1)
    np.add.at(
        hashes,
        word_idx,
        mix64(
            hash_block(starts[word_idx] + offsets, ends[word_idx])
            + offsets.view(np.uint64)
        ),
    )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of ``ngram_size`` consecutive values."""
    ngrams = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[offset : offset + len(ngrams)]
    return mix64(ngrams)
