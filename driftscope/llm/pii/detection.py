"""PII detection and redaction in documents, combining rule-based matches with a gradient-boosted classifier.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always detected. For
ambiguous cases, patterns generate overlapping candidate spans, the model scores each from its format and context,
and a per-kind threshold is applied to the calibrated probability. Rows are processed independently, without a shuffle.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64

from driftscope.llm.batches import map_texts
from driftscope.llm.pii.boosting import Forest, fit_forest, fit_platt, sigmoid
from driftscope.llm.pii.examples import Example, generate_synthetic_examples
from driftscope.llm.pii.features import features
from driftscope.llm.pii.spans import (
    KINDS,
    LEARNED_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_rule_based_spans,
    find_candidate_spans,
)

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, probability: double>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
    }
)
_SCORING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on ``made_up`` synthetic lines and up to ``sample_rows`` labelled lines, if provided.

    A quarter of the examples is held out to calibrate the scores and select the lowest-cost threshold for each kind.
    ``miss_cost`` is the cost of a false negative relative to a false positive.
    """

    made_up: int = 8000
    sample_rows: int = 20_000
    trees: int = 50
    depth: int = 5
    rate: float = 0.4
    miss_cost: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class Detector:
    forest: Forest
    scale: float
    shift: float
    thresholds: dict[str, float]

    def find(self, text: str) -> dict[Span, float]:
        """Return the PII spans in a text with their probabilities, ordered by kind and then start.

        Rule-based spans are always kept, and candidates they fully cover are skipped. Among overlapping candidates,
        the most probable is kept, with ties going to the longer span.
        """
        results = {}
        for offset, line in _iter_candidate_lines(text):
            selected = dict.fromkeys(find_rule_based_spans(line), 1.0)
            rule_mask, model_mask = bytearray(len(line)), bytearray(len(line))
            for _, start, end in selected:
                rule_mask[start:end] = b"\1" * (end - start)
            candidates = (
                span
                for span in find_candidate_spans(line)
                if 0 in rule_mask[span.start : span.end]
            )
            for prob, length, span in sorted(
                self._accepted(line, candidates), reverse=True
            ):
                if 1 not in model_mask[span.start : span.end]:
                    selected[span], model_mask[span.start : span.end] = (
                        prob,
                        b"\1" * length,
                    )
            results |= {
                Span(kind, start + offset, end + offset): prob
                for (kind, start, end), prob in selected.items()
            }
        return {
            span: results[span]
            for span in sorted(
                results, key=lambda span: (KINDS.index(span.kind), span.start)
            )
        }

    def _accepted(
        self, line: str, spans: Iterable[Span]
    ) -> Iterator[tuple[float, int, Span]]:
        for batch in batched(spans, _SCORING_BATCH_SIZE):
            margins = self.forest.margins(
                np.array([features(line, span) for span in batch])
            )
            for span, prob in zip(
                batch, sigmoid(self.scale * margins + self.shift).tolist()
            ):
                if prob >= self.thresholds[span.kind]:
                    yield prob, span.end - span.start, span


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add or replace a ``pii`` column with the ``kind``, ``start``, ``end`` and ``probability`` of each span.

    Offsets count code points in ``text``, and ends are exclusive. A null text has no spans.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans = [
            [(*span, prob) for span, prob in detector.find(text).items()]
            for text in _prefilter_texts(texts)
        ]
        return pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))

    return docs.withColumn("pii", map_texts(docs["text"], detect_batch, _SPANS_SCHEMA))


def redact(docs: DataFrame, detector: Detector, length: str | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. If ``length`` names a column, it is updated with the
    new character count. No rows are dropped. Rows without PII, including null texts, are unchanged, and their texts
    are not serialized back from the Python worker.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        detections = ((text, detector.find(text)) for text in _prefilter_texts(texts))
        return pa.array(
            [_mask_spans(text, spans) if spans else None for text, spans in detections],
            pa.string(),
        )

    redacted_col = map_texts(docs["text"], redact_batch, "string")
    updates = {"text": redacted_col} | (
        {length: F.length(redacted_col)} if length else {}
    )
    return docs.withColumns(
        {name: coalesce(value, docs[name]) for name, value in updates.items()}
    )


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _prefilter_texts(texts: pa.Array) -> list[str]:
    """Return the texts as a list, replacing those that cannot contain a span with empty strings."""
    return pc.if_else(
        pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, ""
    ).to_pylist()


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    offset = 0
    for line in text.split("\n"):
        if re.search(PREFILTER_PATTERN, line):
            yield offset, line
        offset += len(line) + 1


def fit_detector(
    labelled_df: DataFrame | None = None, config: TrainingConfig = TrainingConfig()
) -> Detector:
    """Fit and calibrate a detector. ``labelled_df`` holds short ``text`` lines and their ground-truth ``pii`` spans."""
    examples = list(
        chain(
            generate_synthetic_examples(config.made_up, config.seed),
            _sample_examples(labelled_df, config),
        )
    )
    rows, labels = _build_training_set(
        example for idx, example in enumerate(examples) if idx % 4
    )
    forest = fit_forest(rows, labels, config.trees, config.depth, config.rate)

    rows, labels = _build_training_set(examples[::4])
    scale, shift = fit_platt(forest.margins(rows), labels)
    probs = sigmoid(scale * forest.margins(rows) + shift)
    kind_masks = {kind: rows[:, 0] == idx for idx, kind in enumerate(LEARNED_KINDS)}
    thresholds = {
        kind: _select_threshold(probs[mask], labels[mask], config.miss_cost)
        for kind, mask in kind_masks.items()
    }
    return Detector(forest, scale, shift, thresholds)


def _sample_examples(
    labelled_df: DataFrame | None, config: TrainingConfig
) -> list[Example]:
    if labelled_df is None:
        return []
    ordered_df = (
        labelled_df.select("text", "pii")
        .where("text IS NOT NULL")
        .orderBy(xxhash64("text", lit(config.seed)))
    )
    sample = ordered_df.take(config.sample_rows)
    return [
        (text, [Span(span.kind, span.start, span.end) for span in spans or []])
        for text, spans in sample
    ]


def _build_training_set(examples: Iterable[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for all candidates. Only exact matches of a ground-truth span are positive."""
    samples = [
        (features(line, span), span in true_spans)
        for line, true_spans in examples
        for span in find_candidate_spans(line)
    ]
    return tuple(map(np.array, zip(*samples)))


def _select_threshold(probs: np.ndarray, labels: np.ndarray, miss_cost: float) -> float:
    """Return the lowest-cost threshold, breaking ties by distance from the optimum under perfect calibration."""

    def cost(threshold: float) -> tuple[float, float]:
        predicted = probs >= threshold
        return (predicted & ~labels).sum() + miss_cost * (
            ~predicted & labels
        ).sum(), abs(threshold - 1 / (1 + miss_cost))

    return min((step / 20 for step in range(1, 20)), key=cost)
