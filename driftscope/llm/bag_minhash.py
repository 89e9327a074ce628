"""Word shingle multisets (bags) and their BagMinHash signatures (Ertl, 2018).

Each element seeds its own Poisson process over weight and time, and each point is assigned to one signature slot. For
each slot, a multiset keeps the minimum arrival time among points below their element's weight. The probability that
two multisets collide in a slot is then exactly their weighted Jaccard similarity.

Weights are integers, and the weight axis is split into dyadic intervals: (0, 1], (1, 2], (2, 4], and so on. Each
interval has a process with a rate equal to its width, and random bits select a point's weight level within it. An
element of weight w thus needs only about log w processes, and each stops once its time exceeds every slot's minimum.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from driftscope.llm.batches import lengths_to_offsets, ragged_indices
from driftscope.llm.words import GOLDEN_GAMMA, ngram_hashes, mix64, split_words

_BAGS_PER_BATCH = 64


@dataclass(frozen=True)
class Bags:
    """A batch of non-empty multisets, where multiset i is the sorted slice ``items[bounds[i]:bounds[i + 1]]``."""

    items: np.ndarray
    bounds: np.ndarray

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each multiset's distinct elements, their counts as weights, and the offsets into both arrays."""
        is_run_start = self.items != np.roll(self.items, 1)
        is_run_start[self.bounds[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        return (
            self.items[run_starts],
            np.diff(run_starts, append=len(self.items)),
            np.searchsorted(run_starts, self.bounds),
        )

    def tokens(self) -> np.ndarray:
        """Salt each item with its occurrence index so that set overlap equals multiset overlap."""
        _, occurrence_idx = ragged_indices(self.weighted()[1])
        return (self.items + occurrence_idx.view(np.uint64) * GOLDEN_GAMMA).view(
            np.int64
        )

    def digests(self) -> list[bytes]:
        return [
            xxhash.xxh3_128_digest(self.items[start:end])
            for start, end in pairwise(self.bounds.tolist())
        ]


def shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Build a multiset of hashed word shingles for each text.

    A text with fewer than ``shingle_size`` words yields a single shingle. A text with no words is hashed from its raw
    bytes, so it matches only identical texts.
    """
    words = split_words(texts)
    pad_offsets = np.arange(len(texts)) * shingle_size
    padded_hashes = np.zeros(len(words.hashes) + len(texts) * shingle_size, np.uint64)
    padded_hashes[
        np.arange(len(words.hashes)) + np.repeat(pad_offsets, words.counts)
    ] = words.hashes
    shingle_counts = np.maximum(words.counts - shingle_size + 1, 1)
    offsets = lengths_to_offsets(shingle_counts)
    shingle_starts = np.arange(offsets[-1]) + np.repeat(
        words.bounds[:-1] + pad_offsets - offsets[:-1], shingle_counts
    )
    shingle_hashes = ngram_hashes(padded_hashes, shingle_size)[shingle_starts]
    for row in np.flatnonzero(words.counts == 0):
        shingle_hashes[offsets[row]] = xxhash.xxh3_64_intdigest(texts[row].as_buffer())
    for start, end in pairwise(offsets.tolist()):
        shingle_hashes[start:end].sort()
    return Bags(shingle_hashes, offsets)


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray, slots: int
) -> np.ndarray:
    """Compute one signature row of ``slots`` values per multiset from the output of :meth:`Bags.weighted`."""
    batch_results = []
    for batch_start in range(0, len(bounds) - 1, _BAGS_PER_BATCH):
        batch_bounds = bounds[batch_start : batch_start + _BAGS_PER_BATCH + 1]
        batch = slice(batch_bounds[0], batch_bounds[-1])
        batch_results.append(
            _min_arrival_times(
                elements[batch], weights[batch], np.diff(batch_bounds), slots
            )
        )
    # Round to float32 because the last bit of a logarithm can differ between CPUs.
    return np.vstack(batch_results).astype(np.float32).view(np.uint32)


def _min_arrival_times(
    elements: np.ndarray, weights: np.ndarray, bag_sizes: np.ndarray, slots: int
) -> np.ndarray:
    elem_idx, interval = ragged_indices(np.frexp(weights - 1)[1] + 1)
    lower_bound = (1 << interval) >> 1
    bag_idx, width = np.repeat(np.arange(len(bag_sizes)), bag_sizes)[
        elem_idx
    ], np.maximum(lower_bound, 1)
    levels, seeds = weights[elem_idx] - lower_bound, mix64(
        elements[elem_idx] + interval.view(np.uint64) * GOLDEN_GAMMA
    )
    min_times, last_times, num_draws = (
        np.full((len(bag_sizes), slots), np.inf),
        np.zeros(len(seeds)),
        0,
    )

    while len(seeds):
        # A small multiset has few processes and needs many draws from each, so increase the draws per iteration.
        draw_idx = np.arange(
            num_draws + 1, num_draws + max(num_draws // 3, 1) + 1, dtype=np.uint64
        )
        bits = mix64(seeds + (draw_idx * GOLDEN_GAMMA)[:, None])
        times = (
            np.log(((bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40) / -width
        )
        times = last_times + (times.cumsum(axis=0) if len(draw_idx) > 1 else times)
        flat_slot_idx = bag_idx * slots + (
            (bits.view(np.int64) & 0xFFFFFF) * slots >> 24
        )
        last_times, num_draws = times[-1].copy(), num_draws + len(draw_idx)

        partial_idx = np.flatnonzero(levels < width)
        exceeds_weight = (
            mix64(bits[:, partial_idx]).view(np.int64) & (width[partial_idx] - 1)
            >= levels[partial_idx]
        )
        times[:, partial_idx] = np.where(exceeds_weight, np.inf, times[:, partial_idx])
        np.minimum.at(min_times.ravel(), flat_slot_idx.ravel(), times.ravel())

        active = np.flatnonzero(last_times < min_times.max(axis=1)[bag_idx])
        bag_idx, width, levels, seeds, last_times = (
            arr[active] for arr in (bag_idx, width, levels, seeds, last_times)
        )
    return min_times


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return an LSH bucket key for each band of each signature, hashing the band's index and values."""
    keys = mix64(np.arange(num_bands, dtype=np.uint64))
    for values in signatures.reshape(len(signatures), -1, num_bands).swapaxes(0, 1):
        keys = mix64(keys + values)
    return keys.view(np.int64)
