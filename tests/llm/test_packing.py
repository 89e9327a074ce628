import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftscope.llm.packing import ID_TYPE, PackingLimits, pack_examples, place
from driftscope.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    packing_plan,
    tokenizer_file,
)
from tests.llm.made_up import get_physical_plan, read_rows, collect_rows

LIMITS = st.builds(
    PackingLimits,
    st.integers(1, 40),
    st.integers(1, 5),
    st.integers(1, 40),
    st.none() | st.integers(0, 5),
)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 50), st.integers(1, 50)), min_size=1, max_size=30
    ),
    LIMITS,
)
def test_every_token_is_packed_once_within_token_segment_and_loss_limits(
    examples, limits
):
    prompt_lengths, answer_lengths = np.array(examples).T
    spans_by_example = defaultdict(list)
    for segments in place(prompt_lengths + answer_lengths, prompt_lengths, limits):
        loss_mask = [
            pos >= prompt_lengths[example]
            for example, start, end in segments
            for pos in range(start, end)
        ]
        assert (
            0 < len(segments) <= limits.segments
            and len(loss_mask) <= limits.tokens
            and sum(loss_mask) <= limits.loss_tokens
        )
        for example, start, end in segments:
            spans_by_example[example].append(range(start, end))
    for example, (prompt_len, answer_len) in enumerate(examples):
        assert sorted(
            pos for span in spans_by_example[example] for pos in span
        ) == list(range(prompt_len + answer_len))
        if (
            limits.padding is None
            and prompt_len + answer_len <= limits.tokens
            and answer_len <= limits.loss_tokens
        ):
            assert len(spans_by_example[example]) == 1


def test_loss_heavy_examples_are_paired_with_prompt_heavy_examples():
    lengths = np.full(20, 50)
    prompt_lengths = np.repeat([0, 45], 10)
    assert (
        len(
            list(
                place(
                    lengths, prompt_lengths, PackingLimits(tokens=100, loss_tokens=55)
                )
            )
        )
        == 10
    )


def test_splitting_equal_length_examples_eliminates_padding():
    lengths = np.full(100, 51)
    assert len(list(place(lengths, 0 * lengths, PackingLimits(tokens=100)))) == 100
    assert (
        len(list(place(lengths, 0 * lengths, PackingLimits(tokens=100, padding=0))))
        == 51
    )


def test_segments_match_reference_tokenizer_with_little_padding(spark, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    documents = read_rows(corpus, "documents")
    expected_ids, doc_counts = {}, Counter()
    for row in documents:
        token_ids = np.array(
            [
                *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
                END_ID,
            ],
            ID_TYPE,
        )
        expected_ids[row["doc_id"], len(token_ids)] = token_ids
        doc_counts[row["doc_id"], len(token_ids)] += 1

    plan = packing_plan(spark, corpus)
    coverage = {
        key: np.zeros(len(token_ids)) for key, token_ids in expected_ids.items()
    }
    sequence_lengths = Counter()
    for segment in sorted(collect_rows(plan), key=lambda segment: segment["offset"]):
        key, span = (segment["doc_id"], segment["doc_tokens"]), slice(
            segment["start"], segment["start"] + segment["length"]
        )
        assert segment["ids_crc32"] == zlib.crc32(expected_ids[key][span].tobytes())
        assert segment["offset"] == sequence_lengths[segment["sequence_id"]]
        coverage[key][span] += 1
        sequence_lengths[segment["sequence_id"]] += segment["length"]
    assert all((coverage[key] == doc_counts[key]).all() for key in expected_ids)
    assert (
        max(sequence_lengths.values()) <= 4096
        and len(sequence_lengths) <= sequence_lengths.total() / 4080 + 1
    )
    assert "Exchange" not in get_physical_plan(plan)


def test_prompts_are_excluded_from_loss_and_sequences_are_padded(spark):
    # These instructions are synthetic test data.
    rows = [
        ("a", "name a colour", "blue"),
        ("b", None, "one two three"),
        ("c", "say nothing", None),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id string, question string, text string"
    ).coalesce(1)
    limits = PackingLimits(tokens=12, segments=1)
    packed = pack_examples(
        docs, tokenizer_file(PACKING_TOKENIZER), END_ID, limits, "question", pad_id=9
    ).collect()
    trailing_ids = {
        row.segments[0]
        .doc_id: np.frombuffer(row.token_ids, ID_TYPE)[row.n_tokens - 1 :]
        .tolist()
        for row in packed
    }
    assert trailing_ids == {
        "a": [END_ID] + [9] * 7,
        "b": [END_ID],
        "c": [END_ID] + [9] * 9,
    }
    assert {row.segments[0].doc_id: row.segments[0].loss_tokens for row in packed} == {
        "a": 2,
        "b": 4,
        "c": 1,
    }
