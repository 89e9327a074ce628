"""Test batch inference with a user-supplied encoder."""

from types import SimpleNamespace

import numpy as np
import pytest

from driftscope.operators.neural import OnnxEncoder
from driftscope.plans import corpus, drift
from driftscope.plans.common import WIDTH_SETTING, NeuralModel
from tests.made_up import make_edge_case_tables
from tests.support import assert_frames_close, to_pandas


def test_custom_encoder_receives_every_text_untruncated(spark, awkward):
    length_model = NeuralModel(
        load=lambda: lambda texts: [[len(text), 1] for text in texts]
    )
    embedded = to_pandas(corpus.embed_text_neural(spark, awkward, neural=length_model))
    expected = {
        article_id: [len(text), 1]
        for article_id, *_, text in make_edge_case_tables()["articles"]
        if text is not None
    }
    assert (
        dict(zip(embedded["article_id"], embedded["embedding"].map(list))) == expected
    )


def test_drift_jobs_support_custom_embedding_dimension(spark, awkward, tmp_path):
    letter_count_model = NeuralModel(
        load=lambda: lambda texts: [
            [text.count(letter) for letter in "aeo"] for text in texts
        ]
    )
    session = spark.newSession()
    session.conf.set(WIDTH_SETTING, "3")
    corpus.embed_articles(
        session, awkward, output=str(tmp_path), neural=letter_count_model
    )
    direct_scores = to_pandas(
        corpus.corpus_drift_run(session, awkward, neural=letter_count_model)
    )
    assert len(direct_scores) > 0
    stored_vector_scores = drift.drift_scores(
        session, {"article_vectors": f"{tmp_path}/embedded_articles.parquet"}
    )
    assert_frames_close(
        to_pandas(stored_vector_scores),
        direct_scores[["pair", "n_a", "wkcs"]],
        wkcs=5.01e-5,
    )


def test_missing_model_raises(spark, awkward):
    with pytest.raises(ValueError, match="ONNX model"):
        corpus.embed_text_neural(spark, awkward)


def test_long_texts_are_chunked_with_special_tokens_and_padding_is_ignored(
    spark, tmp_path, monkeypatch
):
    onnxruntime = pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(
            {"[PAD]": 0, "[CLS]": 1, "alba": 2, "brio": 3}, "[PAD]"
        )
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.enable_truncation(2)
    tokenizer.save(f"{tmp_path}/tokenizer.json")

    def one_hot_encode(_outputs, input_feed):
        assert input_feed["input_ids"].shape[1] <= 4
        return [np.eye(4)[input_feed["input_ids"]]]

    model = SimpleNamespace(
        get_inputs=lambda: [SimpleNamespace(name="input_ids")], run=one_hot_encode
    )
    monkeypatch.setattr(onnxruntime, "InferenceSession", lambda *_: model)
    encode = OnnxEncoder(
        "model.onnx", f"{tmp_path}/tokenizer.json", max_tokens=4, pieces_per_run=2
    )()
    counts = np.array([[0, 3, 7, 1], [0, 1, 0, 0], [0, 1, 0, 1]])
    np.testing.assert_allclose(
        encode(["alba " * 7 + "brio", "", "brio"]),
        counts / np.linalg.norm(counts, axis=1, keepdims=True),
    )
