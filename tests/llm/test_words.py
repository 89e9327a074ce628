import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from driftscope.llm.batches import slice_by_bytes
from driftscope.llm.words import split_words

TEXTS = st.lists(
    st.text("aAbZ09 \n\0_é🙂", max_size=40) | st.text("ab", min_size=7, max_size=26),
    min_size=1,
)


@given(TEXTS)
def test_split_words_matches_regex_without_hash_collisions(texts):
    words = split_words(pa.array(texts))
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    flattened = sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert [
        words.folded[start:end] for start, end in zip(words.starts, words.ends)
    ] == flattened
    assert (
        len(set(flattened))
        == len(set(words.hashes.tolist()))
        == len(set(zip(flattened, words.hashes.tolist())))
    )


@given(st.lists(st.integers(0, 3000)), st.integers(100, 2000))
def test_batches_cover_all_rows_and_exceed_limit_by_at_most_one_row(sizes, max_bytes):
    batches = [
        sizes[rows]
        for rows in slice_by_bytes(
            max_bytes, pa.array(["x" * size for size in sizes], pa.string())
        )
    ]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch[:-1]) <= max_bytes for batch in batches)
