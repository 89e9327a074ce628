import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from driftscope.llm.language import (
    MARGIN,
    TrainingConfig,
    drop_rejected,
    fit_language_model,
    identify_languages,
)
from driftscope.llm.queries import language_report, read_input
from tests.llm.made_up import (
    make_edge_case_tables,
    get_physical_plan,
    generate_text,
    read_rows,
    collect_rows,
    to_multiset,
    write_tables,
)


@pytest.fixture(scope="module")
def model(spark, odd):
    return fit_language_model(
        read_input(spark, odd, "documents"), TrainingConfig(steps=3000)
    )


def test_predicts_language_of_held_out_documents(spark, given):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(given, "documents")}
    report = collect_rows(language_report(spark, given))
    assert sorted(row["doc_id"] for row in report) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in report
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in report
                if row["held_out"]
            ]
        )
        > 0.98
    )
    assert np.mean([row["rejected"] for row in report]) < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, odd, tmp_path):
    def corrupt_label(doc_id, text, lang, *rest):
        return (
            doc_id,
            text,
            "wrong" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else lang,
            *rest,
        )

    corrupted_dir = write_tables(
        tmp_path,
        {
            "documents": [
                corrupt_label(*row) for row in make_edge_case_tables()["documents"]
            ]
        },
    )
    assert to_multiset(
        collect_rows(language_report(spark, corrupted_dir))
    ) == to_multiset(collect_rows(language_report(spark, odd)))


def test_single_word_scores_are_calibrated(spark, given):
    model = fit_language_model(
        read_input(spark, given, "documents").where("doc_id % 2 = 0")
    )
    held_out = [row for row in read_rows(given, "documents") if row["doc_id"] % 2]
    words, labels = zip(
        *((word, row["lang"]) for row in held_out for word in row["text"].split()[-12:])
    )
    predictions = model.predict(pa.array(words), MARGIN).to_pylist()
    scores = np.array([prediction["score"] for prediction in predictions])
    is_correct = np.array(
        [
            prediction["lang_pred"] == label
            for prediction, label in zip(predictions, labels)
        ]
    )
    assert abs(scores.mean() - is_correct.mean()) < 0.05
    assert is_correct[scores < 0.6].mean() < 0.7 < 0.9 < is_correct[scores > 0.9].mean()


def test_texts_without_letters_or_in_an_unknown_script_are_rejected(model):
    predictions = model.predict(
        pa.array(["", "12 + 3", "\u0301", "совсем другой язык " * 50, "kaku tikvak"]),
        MARGIN,
    ).to_pylist()
    assert predictions[:3] == [{"lang_pred": "und", "score": 0.0, "rejected": True}] * 3
    assert predictions[3]["rejected"] and predictions[3]["lang_pred"] in model.languages
    assert (predictions[4]["lang_pred"], predictions[4]["rejected"]) == ("north", False)


def test_logits_use_full_text_and_are_independent_of_batching(model):
    rng = random.Random(1)
    texts = [
        "ka",
        f"{generate_text(rng, 10_000, 'east')} {generate_text(rng, 40_000, 'south')}",
        "",
        "lomo",
    ]
    batch_logits = model.logits(texts)[0]
    assert model.languages[batch_logits[1].argmax()] == "south"
    np.testing.assert_allclose(
        batch_logits, np.vstack([model.logits([text])[0] for text in texts]), atol=1e-4
    )


def test_edge_case_rows_preserve_columns_and_need_no_shuffle(spark, odd, model):
    docs = read_input(spark, odd, "documents")
    predictions_df = identify_languages(docs, model)
    accepted_df = drop_rejected(docs, model)
    assert (
        "Exchange" not in get_physical_plan(predictions_df)
        and get_physical_plan(predictions_df).count("apply(") == 1
    )
    rows = collect_rows(predictions_df)
    assert all(
        (row["lang_pred"] == "und") != any(map(str.isalpha, row["text"] or ""))
        for row in rows
    )
    assert accepted_df.columns == docs.columns
    assert to_multiset(collect_rows(accepted_df), "doc_id") == to_multiset(
        [row for row in rows if not row["rejected"]], "doc_id"
    )


def test_without_labels_only_texts_without_letters_are_rejected(spark):
    docs = spark.createDataFrame(
        [("kaku", None), ("12", "north"), (None, None)], "text string, lang string"
    )
    predictions = identify_languages(docs, fit_language_model(docs)).collect()
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
        ("und", True),
    ]
