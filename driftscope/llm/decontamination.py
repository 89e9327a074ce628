"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is the minimum hash of its k-grams. It depends only on that window, so a window
shared by a document and a benchmark item has the same fingerprint in both, and there are no false negatives.

A single corpus scan probes a Bloom filter of the benchmark fingerprints and extends each hit to the span of all
windows that selected it. The scan emits only these candidate spans. They are joined to the benchmark on both the
fingerprint and the exact words, so hash collisions and Bloom filter false positives never produce a match.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    split,
    struct,
)

from driftscope.llm.batches import (
    lengths_to_offsets,
    map_texts,
    cache_per_worker,
    to_lists,
    to_structs,
)
from driftscope.llm.rows import filter_by_key, skew_join, row_key
from driftscope.llm.words import Words, ngram_hashes, mix64, split_words
from driftscope.runtime import MaterializedTable, materialize, store

WINDOW_WORDS = 10
_SPAN_WINDOWS = 64
_SCAN = "n_words long, spans array<struct<first: long, length: long, phrase: string, fingerprints: array<long>>>"
# The Bloom filter uses 1 to 32 MiB. An oversized benchmark causes more false positives but does not change the result.
_FILTER_BITS = (2**23, 2**28)
_BITS_PER_WINDOW = 128
_PROBE_SHIFTS = (0, 32)


@dataclass(frozen=True)
class _Span:
    """Fingerprints of consecutive ``length``-word windows in text ``row``, starting at word index ``first``."""

    row: int
    first: int
    length: int
    fingerprints: np.ndarray


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_spans``, ``n_hit`` and the sorted matching ``item_ids`` for each document.

    A window is ``window`` consecutive words of an item's ``text``, or the whole item if it is shorter. ``hit_spans``
    are the maximal end-exclusive word ranges covered by matching windows; ``n_hit`` is the number of words in them.

    Null texts have no words, and an empty benchmark matches nothing. Documents are not deduplicated. Each ``item_id``
    is listed once; items with a null ID still match but are not listed. Other columns are ignored.
    """
    scanned, hits = _match_windows(docs, benchmark, window)
    hit_span = struct(col("start"), (col("start") + col("length")).alias("end"))
    hits_by_row = hits.groupBy("row").agg(
        sort_array(collect_set(hit_span)).alias("covered"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    merge_spans_sql = """aggregate(covered, slice(covered, 1, 1), (spans, next) -> if(
        next.start > element_at(spans, -1).end,
        array_append(spans, next),
        array_append(slice(spans, 1, size(spans) - 1), named_struct(
            'start', element_at(spans, -1).start, 'end', greatest(next.end, element_at(spans, -1).end)))))"""
    overlaps = store(
        hits_by_row.select("row", expr(merge_spans_sql).alias("hit_spans"), "item_ids")
    )
    return overlaps.attach(scanned.drop("spans"), ["row"], "left").selectExpr(
        "key.doc_id",
        "n_words",
        "nvl(hit_spans, array()) AS hit_spans",
        "nvl(aggregate(hit_spans, 0L, (total, span) -> total + span.end - span.start), 0) AS n_hit",
        "nvl(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows for which :func:`find_overlaps` finds no match, with their columns unchanged."""
    _, hits = _match_windows(docs, benchmark, window)
    return filter_by_key(docs, store(hits.select("key").distinct()), "left_anti")


def winnow(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint the ``length``-word window at each position, using k-grams of 3/5 that length, rounded up."""
    k = (3 * length + 4) // 5
    kgram_hashes = ngram_hashes(hashes, k)
    min_hashes = kgram_hashes[: max(len(hashes) - length + 1, 0)].copy()
    for offset in range(1, length - k + 1):
        np.minimum(
            min_hashes, kgram_hashes[offset : offset + len(min_hashes)], out=min_hashes
        )
    return mix64(min_hashes).view(np.int64)


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents, each with a ``row`` ID, and all occurrences of benchmark windows in them."""
    if window < 1:
        raise ValueError("a window has at least one word")
    item_spans = map_texts(col("text"), partial(_item_spans, window=window), _SCAN)[
        "spans"
    ]
    item_windows = _explode_windows(
        benchmark.select("item_id", item_spans.alias("spans")), "item_id"
    )
    items = store(item_windows.drop("start").distinct(), lengths=collect_set("length"))

    bloom_filter = _bloom_filter(items)
    lengths = sorted(items.figures["lengths"])
    get_bloom_filter = cache_per_worker(docs.sparkSession, lambda: bloom_filter)
    scan = map_texts(
        docs["text"],
        lambda texts: _find_candidate_spans(texts, lengths, get_bloom_filter()),
        _SCAN,
    )
    keyed = docs.select(row_key(docs).alias("key"), scan.alias("scan"))
    scanned = materialize(
        keyed.select(monotonically_increasing_id().alias("row"), "key", "scan.*")
    )
    return scanned, skew_join(
        _explode_windows(scanned, "row", "key"),
        items,
        ["fingerprint", "length", "words"],
    )


def _explode_windows(texts: DataFrame, *keep: str) -> DataFrame:
    """Explode ``spans`` into one row per window, with ``start``, ``length``, ``fingerprint`` and ``words``."""
    spans = texts.select(*keep, inline("spans")).withColumn(
        "phrase", split("phrase", " ")
    )
    windows = spans.select(
        "*", posexplode("fingerprints").alias("place", "fingerprint")
    )
    words_sql = "array_join(slice(phrase, place + 1, int(length)), ' ') AS words"
    return windows.selectExpr(
        *keep, "first + place AS start", "length", "fingerprint", words_sql
    )


def _bloom_filter(items: MaterializedTable) -> np.ndarray:
    n_bits = int(
        np.clip(2 ** (items.n_rows * _BITS_PER_WINDOW).bit_length(), *_FILTER_BITS)
    )
    probes = [
        shiftright("fingerprint", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    bits_by_cell = items.frame.select(explode(array(*probes)).alias("bit")).groupBy(
        expr("bit DIV 64 AS cell")
    )
    cell_masks = bits_by_cell.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    ).toArrow()
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bitset


def _probe_filter(fingerprints: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the positions of the fingerprints that the Bloom filter might contain."""
    positions = np.arange(len(fingerprints))
    for shift in _PROBE_SHIFTS:
        bit = (fingerprints[positions] >> shift) & (64 * len(bloom_filter) - 1)
        positions = positions[(bloom_filter[bit >> 6] >> (bit & 63)) & 1 == 1]
    return positions


def _item_spans(texts: pa.Array, window: int) -> pa.StructArray:
    words = split_words(texts)
    window_lengths = np.repeat(np.minimum(words.counts, window), words.counts)
    spans = []
    for length in np.unique(window_lengths).tolist():
        spans += _merge_windows(
            words,
            length,
            winnow(words.hashes, length),
            np.flatnonzero(window_lengths == length),
        )
    return _build_scan_result(words, spans)


def _find_candidate_spans(
    texts: pa.Array, lengths: list[int], bloom_filter: np.ndarray
) -> pa.StructArray:
    words = split_words(texts)
    spans = []
    for length in lengths:
        fingerprints = winnow(words.hashes, length)
        spans += _merge_windows(
            words, length, fingerprints, _probe_filter(fingerprints, bloom_filter)
        )
    return _build_scan_result(words, spans)


def _merge_windows(
    words: Words, length: int, fingerprints: np.ndarray, positions: np.ndarray
) -> list[_Span]:
    """Merge consecutive windows at ``positions`` into size-bounded spans, skipping windows that cross a text boundary."""
    rows = np.searchsorted(words.bounds, positions, side="right") - 1
    in_bounds = positions + length <= words.bounds[rows + 1]
    positions, rows = positions[in_bounds], rows[in_bounds]
    word_offsets = positions - words.bounds[rows]
    starts = np.flatnonzero(
        (np.diff(positions, prepend=-2) > 1) | (word_offsets % _SPAN_WINDOWS == 0)
    )
    runs = np.split(fingerprints[positions], starts)[1:]
    return [
        _Span(row, offset, length, run)
        for row, offset, run in zip(
            rows[starts].tolist(), word_offsets[starts].tolist(), runs
        )
    ]


def _build_scan_result(words: Words, spans: list[_Span]) -> pa.StructArray:
    spans = sorted(spans, key=lambda span: span.row)
    phrases = [
        words.phrase(words.bounds[s.row] + s.first, len(s.fingerprints) + s.length - 1)
        for s in spans
    ]
    span_structs = to_structs(
        first=pa.array([span.first for span in spans], pa.int64()),
        length=pa.array([span.length for span in spans], pa.int64()),
        phrase=pa.array(phrases, pa.string()),
        fingerprints=pa.array(
            [span.fingerprints for span in spans], pa.list_(pa.int64())
        ),
    )
    spans_per_text = np.bincount(
        np.array([span.row for span in spans], int), minlength=len(words.counts)
    )
    return to_structs(
        n_words=words.counts,
        spans=to_lists(span_structs, lengths_to_offsets(spans_per_text)),
    )
