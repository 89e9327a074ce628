"""Batch inference with a pretrained sentence encoder that the caller supplies."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from driftscope.operators.arrays import to_arrow
from driftscope.operators.chunks import result_schema
from driftscope.operators.encoding import unit_rows

# Encodes texts as a matrix with one row per text.
EncodeFn = Callable[[Sequence[str]], np.ndarray]


def embed_with_model(
    docs: DataFrame, load_encoder: Callable[[], EncodeFn], batch_size: int = 256
) -> DataFrame:
    """Replace each non-null ``text`` with its ``embedding``, without a shuffle. The encoder is loaded once per task."""

    def embed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                encode = encode or load_encoder()
                rows = batch.slice(start, batch_size)
                vectors = np.asarray(encode(rows["text"].to_pylist()), np.float32)
                yield rows.drop_columns("text").append_column(
                    "embedding", to_arrow(vectors)
                )

    schema = result_schema(docs, docs.drop("text").columns, "embedding array<float>")
    return docs.where("text IS NOT NULL").mapInArrow(embed, schema)


@dataclass(frozen=True)
class OnnxEncoder:
    """A loader for a transformer exported to ONNX, with its ``tokenizer.json``.

    The model's first output must hold one vector per token. A text longer than ``max_tokens`` is split into
    segments, and its embedding is mean-pooled over the tokens of all segments and L2-normalized.
    """

    model_file: str
    tokenizer_file: str
    max_tokens: int = 256
    pieces_per_run: int = 64

    @classmethod
    def distribute(
        cls, spark: SparkSession, model_path: str, tokenizer_path: str, **options: int
    ) -> OnnxEncoder:
        """Distribute the model and tokenizer files to each executor once, and return their loader."""
        for path in (model_path, tokenizer_path):
            spark.sparkContext.addFile(path)
        return cls(
            os.path.basename(model_path), os.path.basename(tokenizer_path), **options
        )

    def __call__(self) -> EncodeFn:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(SparkFiles.get(self.model_file), options)
        input_names = [model_input.name for model_input in model.get_inputs()]
        tokenizer = Tokenizer.from_file(SparkFiles.get(self.tokenizer_file))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_text_tokens = self.max_tokens - tokenizer.num_special_tokens_to_add(False)

        def tokenize_segments(text: str) -> list[list[int]]:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            encoding.truncate(max_text_tokens)
            first_segment = tokenizer.post_process(encoding)
            return [
                segment.ids for segment in (first_segment, *first_segment.overflowing)
            ]

        def sum_token_embeddings(segments: Sequence[list[int]]) -> np.ndarray:
            lengths = np.array([len(segment) for segment in segments])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            ids = np.zeros(mask.shape, np.int64)
            ids[mask] = np.concatenate(segments)
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            hidden_states = model.run(
                None, {name: inputs[name] for name in input_names}
            )[0]
            return hidden_states.sum(axis=1, where=mask[:, :, None], dtype=np.float64)

        def encode(texts: Sequence[str]) -> np.ndarray:
            # Batch segments of similar length together to minimize padding.
            indexed_segments = [
                (segment, i)
                for i, text in enumerate(texts)
                for segment in tokenize_segments(text)
            ]
            segments, text_indices = zip(
                *sorted(indexed_segments, key=lambda item: len(item[0]))
            )
            sums = np.concatenate(
                [
                    sum_token_embeddings(batch)
                    for batch in batched(segments, self.pieces_per_run)
                ]
            )
            totals = np.zeros((len(texts), sums.shape[1]))
            np.add.at(totals, list(text_indices), sums)
            return unit_rows(totals)

        return encode
