import random

import numpy as np

from driftscope import runtime
from driftscope.llm import decontamination, queries_sql
from driftscope.llm.decontamination import drop_contaminated, find_overlaps
from driftscope.llm.queries import contamination_report, read_input
from tests.llm.made_up import collect_rows, to_multiset


def test_report_matches_sql_reference(spark, corpus, corpus_sql):
    report = collect_rows(contamination_report(spark, corpus))
    assert to_multiset(report) == to_multiset(
        corpus_sql(queries_sql.CONTAMINATION_REPORT)
    )
    assert 0 < sum(row["contaminated"] for row in report) < len(report) / 4


def test_ten_word_overlap_is_flagged_but_nine_is_not(spark):
    def make_text(start, end):
        return " ".join(f"w{i}" for i in range(start, end))

    texts = [
        make_text(3, 12),
        f"a {make_text(3, 13).upper()} b {make_text(15, 27)}",
        make_text(0, 5),
        make_text(5, 10),
        None,
    ]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").coalesce(
        1
    )
    benchmark = spark.createDataFrame(
        [("x", make_text(0, 30))], "item_id string, text string"
    )
    overlaps = find_overlaps(docs, benchmark).collect()
    actual = {
        row.doc_id: (row.n_hit, list(map(tuple, row.hit_spans)), row.item_ids)
        for row in overlaps
    }
    assert actual == dict.fromkeys(range(5), (0, [], [])) | {
        1: (22, [(1, 11), (12, 24)], ["x"])
    }
    assert [row.doc_id for row in drop_contaminated(docs, benchmark).collect()] == [
        0,
        2,
        3,
        4,
    ]


def test_overlaps_are_exact_with_saturated_bloom_filter_and_salted_joins(
    spark, monkeypatch
):
    rng = random.Random(3)
    texts = [rng.choices("abc", k=rng.randrange(200)) for _ in range(60)]
    items = [rng.choices("abc", k=length) for length in (3, 4, 5, 6, 7, 20, 90)]
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(runtime, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(decontamination, "_bloom_filter", lambda items: np.full(4, -1))
    docs, benchmark = (
        spark.createDataFrame(
            enumerate(map(" ".join, rows)), f"{id_col} long, text string"
        )
        for rows, id_col in ((texts, "doc_id"), (items, "item_id"))
    )
    overlaps = find_overlaps(docs, benchmark, window=6).collect()
    assert len(overlaps) == len(texts)
    for row in overlaps:
        words, matched_positions, matched_item_ids = texts[row.doc_id], set(), set()
        for item_id, item in enumerate(items):
            length = min(len(item), 6)
            ngrams = [
                item[start : start + length] for start in range(len(item) - length + 1)
            ]
            for start in (
                start
                for start in range(len(words))
                if words[start : start + length] in ngrams
            ):
                matched_positions.update(range(start, start + length))
                matched_item_ids.add(item_id)
        assert (row.n_hit, row.item_ids) == (
            len(matched_positions),
            sorted(matched_item_ids),
        )


def test_empty_benchmark_drops_no_documents(spark, odd, empty):
    docs = read_input(spark, odd, "documents")
    assert (
        drop_contaminated(docs, read_input(spark, empty, "benchmark")).count()
        == docs.count()
    )
