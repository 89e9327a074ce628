"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftscope.llm.pii.boosting import fit_forest
from driftscope.llm.pii.detection import TrainingConfig, fit_detector, redact
from driftscope.llm.pii.examples import generate_synthetic_examples
from driftscope.llm.pii.spans import CERTAIN_KINDS
from driftscope.llm.queries import personal_data_report
from tests.llm.made_up import get_physical_plan, read_rows, collect_rows, to_multiset

FRAGMENTS = [
    *"a_@.-+ ()0\n🙂",
    "b.c",
    "255",
    "256",
    "1.2",
    "4111 1111",
    "41111111",
    "+49 30",
    "x@y.z",
]


@pytest.fixture(scope="module")
def detector():
    return fit_detector()


def find_reference_spans(text):
    """Return the expected rule-based PII spans by applying reference regexes to the full text."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value):
        return (
            sum(
                d if index % 2 == 0 else 2 * d - 9 * (d > 4)
                for index, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    # These two patterns take quadratic time on a long run that cannot match.
    should_skip = {"email": "@" not in text, "ip": "." not in text}
    searches = (
        (kind, re.finditer(rules[kind][0], text))
        for kind in rules
        if not should_skip.get(kind)
    )
    return [
        (kind, *match.span())
        for kind, matches in searches
        for match in matches
        if rules[kind][1](match[0])
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=40).map("".join))
def test_rule_based_spans_match_reference_regexes(detector, text):
    assert [
        span for span in detector.find(text) if span.kind in CERTAIN_KINDS
    ] == find_reference_spans(text)


def test_report_matches_reference_spans_and_does_not_flag_plain_prose(spark, corpus):
    documents = read_rows(corpus, "documents")
    expected = []
    for row in documents:
        spans = find_reference_spans(row["text"] or "")
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in CERTAIN_KINDS
        }
        expected.append({"doc_id": row["doc_id"], **counts, "base_sha256": digest})
    report = collect_rows(personal_data_report(spark, corpus))
    assert to_multiset(report, *expected[0]) == to_multiset(expected)
    candidate_ids = {
        row["doc_id"] for row in documents if re.search(r"@|\d\d", row["text"] or "")
    }
    assert {row["doc_id"] for row in report if row["spans"]} <= candidate_ids


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (
            "Write to jo.doe [at] example [dot] org today.",
            [("mailbox", "jo.doe [at] example [dot] org")],
        ),
        (
            "It came from 2001:db8::8a2e:370 last night.",
            [("host", "2001:db8::8a2e:370")],
        ),
        (
            "Both 4111111111111111 5500005555555559 work.",
            [("account", "4111111111111111"), ("account", "5500005555555559")],
        ),
        (
            "Pay into DE89 3704 0044 0532 0130 00 please.",
            [("account", "DE89 3704 0044 0532 0130 00")],
        ),
        ("Reach the desk at (212) 555-0142.", [("telephone", "(212) 555-0142")]),
        ("My phone is 2125550142, thanks.", [("telephone", "2125550142")]),
        ("My order is 2125550142, thanks.", []),
        (
            'token = "9f86d081884c7d659a2feaa0c55ad015"',
            [("secret", "9f86d081884c7d659a2feaa0c55ad015")],
        ),
        ("see commit 9f86d081884c7d659a2feaa0c55ad015", []),
        ("On 2021-03-14 at 12:30:45 it cost 1299.50, under Version 2.0.", []),
    ],
)
def test_detects_pii_by_format_and_context(detector, line, expected):
    assert [
        (kind, line[start:end]) for kind, start, end in detector.find(line)
    ] == expected


def test_precision_and_recall_on_held_out_examples(detector):
    n_true = n_covered = n_predicted = n_correct = 0
    for line, true_spans in generate_synthetic_examples(3000, seed=99):
        spans = detector.find(line)
        model_spans = [span for span in spans if span.kind not in CERTAIN_KINDS]
        n_true += len(true_spans)
        n_covered += sum(
            any(span.start <= start and end <= span.end for span in spans)
            for _, start, end in true_spans
        )
        n_predicted += len(model_spans)
        n_correct += sum(span in true_spans for span in model_spans)
    assert n_covered / n_true > 0.96 and n_correct / n_predicted > 0.96


def test_detection_runs_in_linear_time_on_repetitive_input(detector):
    start_time = time.process_time()
    for text in (
        "a" * 200_000 + " @",
        "1" * 200_000 + ".",
        "+1" + " " * 200_000,
        "1-" * 10_000,
    ):
        detector.find(text)
    assert time.process_time() - start_time < 10


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(10, size=(2000, 3)).astype(float)
    labels = (features[:, 0] > 4) != (features[:, 1] > 6)
    forest = fit_forest(features[:1000], labels[:1000], trees=20, depth=3, rate=0.5)
    assert ((forest.margins(features[1000:]) > 0) == labels[1000:]).all()


def test_detector_learns_new_format_from_labeled_examples(spark, detector):
    examples = [
        (f"ring {number}-{number}-{number} now", [("telephone", 5, 13)])
        for number in range(10, 99)
    ]
    labeled_df = spark.createDataFrame(
        examples, "text string, pii array<struct<kind: string, start: long, end: long>>"
    )
    retrained = fit_detector(labeled_df, TrainingConfig(made_up=2000))
    assert (
        list(detector.find("try 47-11-23")),
        list(retrained.find("try 47-11-23")),
    ) == ([], [("telephone", 4, 12)])


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, detector):
    rows = [
        ("🙂 a@example.org,\n+4222222222222 or 192.0.2.1", 0),
        ("clean", -1),
        (None, None),
    ]
    redacted_df = redact(
        spark.createDataFrame(rows, "text string, n_chars long"),
        detector,
        length="n_chars",
    )
    assert list(map(tuple, redacted_df.collect())) == [
        ("🙂 [EMAIL],\n[PHONE] or [IP]", 26),
        *rows[1:],
    ]
    assert get_physical_plan(redacted_df).count("apply(") == 1
