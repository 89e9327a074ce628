import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from driftscope.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    token_counts,
    tokenizer_file,
)
from driftscope.llm.tokenizing import Encoder, count_tokens
from tests.llm.made_up import get_physical_plan, read_rows, collect_rows, to_multiset

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
# Inputs that could make splitting a text unsafe: whitespace variants, contractions, combining marks and special tokens.
FRAGMENTS = [
    *" \n\t\r\0\x1f\x7f\x85\xa0\u1680\u180e\u2000\u200b\u2028\u202f\u3000\ufeff\u0301\u0338",
    *"aZ7.,!='éΣİ。🙂",
    *(
        "  ",
        " \n",
        "'s",
        "'re",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "</s>",
        "\u2581",
    ),
]


@pytest.fixture(
    scope="module", params=[COUNTING_TOKENIZER, PACKING_TOKENIZER, SENTENCEPIECE_MODEL]
)
def encoders(request):
    """Return an encoder with a tiny cache and a reference function that encodes unsplit texts with the library."""
    path = tokenizer_file(request.param)
    is_sentencepiece = request.param == SENTENCEPIECE_MODEL
    encoder = Encoder(Path(path).read_bytes(), is_sentencepiece, memo_bytes=2000)
    if is_sentencepiece:
        return encoder, SentencePieceProcessor(path).encode
    tokenizer = Tokenizer.from_file(path)
    return encoder, lambda texts: [
        enc.ids for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_splitting_texts_preserves_token_ids(encoders, texts):
    encoder, reference_encode = encoders
    expected = reference_encode(texts)
    assert encoder.splits
    assert [ids.tolist() for ids in encoder.ids(pa.array(texts))] == expected
    assert encoder.lengths(pa.array(texts)).tolist() == list(map(len, expected))


def test_token_ids_match_reference_for_all_fragment_triples(encoders):
    encoder, reference_encode = encoders
    texts = [
        f"x{first}{second}{third}"
        for first in FRAGMENTS
        for second in FRAGMENTS
        for third in FRAGMENTS
    ]
    assert [ids.tolist() for ids in encoder.ids(pa.array(texts))] == reference_encode(
        texts
    )


def test_document_token_ids_match_reference(encoders, corpus):
    encoder, reference_encode = encoders
    texts = [row["text"] or "" for row in read_rows(corpus, "documents")]
    assert [ids.tolist() for ids in encoder.ids(pa.array(texts))] == reference_encode(
        texts
    )


def test_splitting_is_disabled_when_tokenizer_adds_prefix_space():
    config = json.loads(Path(tokenizer_file(COUNTING_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(config).encode())
    tokenizer = Tokenizer.from_str(json.dumps(config))
    assert not encoder.splits
    assert (
        encoder.ids(pa.array(["one.\ntwo"]))[0].tolist()
        == tokenizer.encode("one.\ntwo").ids
    )


def test_token_counts_match_reference(spark, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_file(COUNTING_TOKENIZER))
    expected = []
    for row in read_rows(corpus, "documents"):
        text = row["text"] or ""
        n_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        expected.append(
            dict(
                doc_id=row["doc_id"],
                n_bytes=len(text.encode()),
                n_tokens=n_tokens,
                over_limit=n_tokens > 1024,
            )
        )
    assert to_multiset(collect_rows(token_counts(spark, corpus))) == to_multiset(
        expected
    )


def test_count_tokens_supports_sentencepiece_models(spark):
    path = tokenizer_file(SENTENCEPIECE_MODEL)
    texts = ["two  spaces </s>\n🙂", "", None]
    counts_df = count_tokens(
        spark.createDataFrame([(text,) for text in texts], "text string"), path
    )
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(SentencePieceProcessor(path).encode(texts[0])),
        0,
        0,
    ]
    assert "Exchange" not in get_physical_plan(counts_df)
