"""Vector bin packing of examples into training sequences, using the dot-product heuristic (Panigrahy et al., 2011).

A sequence has three capacity limits: tokens, segments and loss tokens. It is filled greedily by adding the pending
example whose demand vector has the largest dot product with the remaining capacity. Each task packs its own
partition in chunks of bounded size, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from driftscope.llm.batches import (
    lengths_to_offsets,
    slice_by_bytes,
    null_to_empty,
    release_memory,
    to_lists,
    to_structs,
)
from driftscope.llm.tokenizing import TEXT_BYTES, broadcast_encoder

# Token ids are stored in the format that trainers memory-map: little-endian uint32.
ID_TYPE = np.dtype("<u4")
_SEQUENCES_PER_TASK = 2**32

# A token range of one example: (example index, start, exclusive end).
Piece = tuple[int, int, int]


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for a packed sequence.

    An example is split if it exceeds the limits on its own. If ``padding`` is set, an example is also split to fill a
    gap of more than ``padding`` tokens when no whole example fits.
    """

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096
    padding: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(f"every limit must be at least 1: {self}")


def pack_examples(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: PackingLimits = PackingLimits(),
    prompt: str | None = None,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per sequence: ``sequence_id``, ``n_tokens``, ``token_ids`` as :data:`ID_TYPE` bytes, and
    ``segments``. Sequences are padded to the token limit unless their length is a power of two. Sequence ids are
    unique but not consecutive.

    An example concatenates the token ids of the optional ``prompt`` column, those of ``text``, and ``end_id``. Prompt
    tokens are excluded from the loss. A segment records that ``length`` tokens of ``doc_id``, beginning at ``start``
    out of ``doc_tokens`` in total, are placed at ``offset``. Its last ``loss_tokens`` tokens contribute to the loss.

    Null text is treated as empty and yields only ``end_id``. Every row is an example, including duplicates and rows
    with a null id. Ties are broken by the smaller ``doc_id``, so task retries are deterministic. Other columns are
    ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)
    eos = np.array([end_id], ID_TYPE)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in slice_by_bytes(
                    TEXT_BYTES, batch["prompt"], batch["text"]
                )
            ):
                prompt_ids = (
                    get_encoder().ids(chunk["prompt"])
                    if prompt
                    else [eos[:0]] * len(chunk)
                )
                examples = [
                    np.concatenate([*ids, eos])
                    for ids in zip(prompt_ids, get_encoder().ids(chunk["text"]))
                ]
                packed = _build_sequences(
                    chunk["doc_id"],
                    examples,
                    np.array([len(ids) for ids in prompt_ids]),
                    limits,
                    pad_id,
                )
                yield packed.add_column(
                    0, "sequence_id", pa.array(next_id + np.arange(len(packed)))
                )
                next_id += len(packed)
                release_memory()

    text_cols = {
        "prompt": null_to_empty(docs[prompt]) if prompt else lit(""),
        "text": null_to_empty(docs["text"]),
    }
    input_df = docs.select(
        "doc_id", *(col.alias(name) for name, col in text_cols.items())
    )
    segment_fields = (
        f"doc_id: {input_df.schema['doc_id'].dataType.simpleString()}, "
        "start: long, length: long, offset: long, loss_tokens: long, doc_tokens: long"
    )
    output_schema = f"sequence_id long, n_tokens long, token_ids binary, segments array<struct<{segment_fields}>>"
    return input_df.sortWithinPartitions(*input_df.columns).mapInArrow(
        pack_partition, output_schema
    )


def place(
    lengths: np.ndarray, prompt_lengths: np.ndarray, limits: PackingLimits
) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence. Each example's first ``prompt_lengths`` tokens are excluded from the loss."""
    example_idx, start, end = np.array(
        list(_split_to_limits(lengths, prompt_lengths, limits))
    ).T
    prompt_end = prompt_lengths[example_idx]
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demand = _required_capacity(start, end, prompt_end)
    # Normalize demand and remaining capacity by the limits, and weight each dimension by its mean normalized demand.
    weights = demand.mean(axis=1) / capacity**3
    pending = np.ones(len(example_idx), bool)

    while pending.any():
        remaining, pieces = capacity.copy(), []
        while remaining[0] and remaining[1]:
            fits = pending & (demand[0] <= remaining[0]) & (demand[2] <= remaining[2])
            best = np.argmax(fits * ((weights * remaining) @ demand))
            stop = end[best]
            if not fits[best]:
                if limits.padding is None or remaining[0] <= limits.padding:
                    break
                stops = _max_prefix_end(
                    start, end, prompt_end, int(remaining[0]), int(remaining[2])
                )
                best = np.argmax(stops - start)
                if (stop := stops[best]) == start[best]:
                    break
            pieces.append((example_idx[best], start[best], stop))
            remaining -= _required_capacity(start[best], stop, prompt_end[best])
            start[best], pending[best] = stop, stop < end[best]
            if pending[best]:
                demand[:, best] = _required_capacity(stop, end[best], prompt_end[best])
        yield pieces


def _split_to_limits(
    lengths: np.ndarray, prompt_lengths: np.ndarray, limits: PackingLimits
) -> Iterator[Piece]:
    for example_idx, (length, prompt_end) in enumerate(zip(lengths, prompt_lengths)):
        start = 0
        while start < length:
            stop = _max_prefix_end(
                start, length, prompt_end, limits.tokens, limits.loss_tokens
            )
            yield example_idx, start, stop
            start = stop


def _max_prefix_end(
    start: np.ndarray,
    end: np.ndarray,
    prompt_end: np.ndarray,
    max_tokens: int,
    max_loss_tokens: int,
) -> np.ndarray:
    """Return the end offset of the longest prefix of a piece that fits within both token limits."""
    return np.minimum(
        np.minimum(end, start + max_tokens),
        np.maximum(start, prompt_end) + max_loss_tokens,
    )


def _required_capacity(
    start: np.ndarray, end: np.ndarray, prompt_end: np.ndarray
) -> np.ndarray:
    """Return the number of tokens, segments and loss tokens that a piece requires."""
    return np.array(
        [
            end - start,
            end > start,
            np.maximum(end, prompt_end) - np.maximum(start, prompt_end),
        ],
        float,
    )


def _build_sequences(
    doc_ids: pa.Array,
    examples: list[np.ndarray],
    prompt_lengths: np.ndarray,
    limits: PackingLimits,
    pad_id: int,
) -> pa.RecordBatch:
    lengths = np.array([len(ids) for ids in examples])
    sequences = list(place(lengths, prompt_lengths, limits))
    sequence_bounds = lengths_to_offsets([len(pieces) for pieces in sequences])
    example_idx, start, end = np.concatenate(sequences).T
    token_offsets = lengths_to_offsets(end - start)

    def serialize_sequence(pieces: list[Piece]) -> bytes:
        ids = np.concatenate(
            [examples[idx][first:stop] for idx, first, stop in pieces], dtype=ID_TYPE
        )
        padding = 0 if len(ids).bit_count() == 1 else limits.tokens - len(ids)
        return ids.tobytes() + np.full(padding, pad_id, ID_TYPE).tobytes()

    segments = to_structs(
        doc_id=doc_ids.take(example_idx),
        start=start,
        length=end - start,
        offset=token_offsets[:-1]
        - np.repeat(token_offsets[sequence_bounds[:-1]], np.diff(sequence_bounds)),
        loss_tokens=_required_capacity(start, end, prompt_lengths[example_idx])[
            2
        ].astype(np.int64),
        doc_tokens=lengths[example_idx],
    )
    return pa.record_batch(
        {
            "n_tokens": np.diff(token_offsets[sequence_bounds]),
            "token_ids": pa.array(map(serialize_sequence, sequences), pa.binary()),
            "segments": to_lists(segments, sequence_bounds),
        }
    )
