"""Tests for chat formatting. All conversations built here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from driftscope.llm.chat import (
    CONTROL_STRINGS,
    TOKENS_PER_TURN,
    TokenBudget,
    escape,
    format_chats,
    unescape,
)
from driftscope.llm.queries import chat_round_trip, read_input
from tests.llm.made_up import get_physical_plan, read_rows, collect_rows, to_multiset


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_round_trip_and_loss_covers_each_assistant_turn_once(spark, corpus):
    conversations, expected = defaultdict(list), []
    for row in read_rows(corpus, "conversations"):
        conversations[row["conv_id"]].append(
            (row["turn"] is None, row["turn"], row["role"] or "", row["text"] or "")
        )
    for conv_id, turns in conversations.items():
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digest = sha256(
            "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        )
        expected.append(
            dict(
                conv_id=conv_id,
                n_turns=len(turns),
                turns_sha256=digest,
                loss_chars=len(loss_text),
                loss_sha256=sha256(loss_text),
            )
        )
    audit_df = chat_round_trip(
        read_input(spark, corpus, "conversations"), TokenBudget(tokens=600)
    )
    assert to_multiset(collect_rows(audit_df), *expected[0]) == to_multiset(expected)


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, given):
    plan = get_physical_plan(format_chats(read_input(spark, given, "conversations")))
    assert plan.count("Exchange") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "|end|>",
        "$1",
        "a",
        "🙂",
    ]
    texts = ["a < b[0] \\n"] + [
        "".join(rng.choices(fragments, k=8)) for _ in range(2000)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string").select(
        escape(col("text")).alias("safe")
    )
    escaped, restored = zip(*df.select("safe", unescape(col("safe"))).collect())
    assert list(restored) == texts and escaped[0] == texts[0]
    assert not any(control in text for text in escaped for control in CONTROL_STRINGS)


def greedy_windows(roles, token_counts, budget):
    """Assign turns to windows greedily and return the (repeated, new) turn indices of each window."""
    pinned = [0] if roles[0] == "system" else []
    windows = []

    def count_tokens(turns):
        return sum(token_counts[turn] for turn in turns)

    for turn in range(len(roles)):
        if turn % budget.part_turns and (
            windows[-1][1] == pinned
            or count_tokens(sum(windows[-1], [turn])) <= budget.tokens
        ):
            windows[-1][1].append(turn)
            continue
        history = list(range(max(turn - budget.history_turns, len(pinned)), turn))
        while history and (
            count_tokens(history) > budget.history_tokens
            or count_tokens([*pinned, *history, turn]) > budget.tokens
        ):
            history.pop(0)
        windows.append((pinned + history if turn else [], [turn]))
    return windows


@pytest.mark.parametrize(
    "budget",
    [
        TokenBudget(60, 2, 25),
        TokenBudget(45, 3, 40, part_turns=7),
        TokenBudget(30, 0, 0, part_turns=1),
    ],
)
def test_windows_match_greedy_reference(spark, budget):
    rng, rows, expected = random.Random(2), [], []
    for conv_id in range(40):
        roles = rng.choices(["system", "user", "assistant"], k=rng.randint(1, 30))
        token_counts = [rng.choice([0, 3, 9, 20, 70]) + TOKENS_PER_TURN for _ in roles]
        rows += [
            (conv_id, 3 * turn, role, f"t{turn}", token_counts[turn] - TOKENS_PER_TURN)
            for turn, role in enumerate(roles)
        ]
        for repeated, new in greedy_windows(roles, token_counts, budget):
            text = "".join(
                f"<|start|>{roles[turn]}<|message|>t{turn}<|end|>"
                for turn in repeated + new
            )
            loss_texts = [f"t{turn}" for turn in new if roles[turn] == "assistant"]
            expected.append(
                (
                    conv_id,
                    new[0],
                    len(repeated),
                    sum(token_counts[turn] for turn in repeated + new),
                    text,
                    loss_texts,
                )
            )

    turns = spark.createDataFrame(
        rng.sample(rows, len(rows)),
        "conv_id long, turn long, role string, text string, n long",
    )
    windows = format_chats(turns, budget, tokens=col("n")).collect()
    actual = [
        (*row[:4], row.text, [row.text[start:end] for start, end in row.loss_spans])
        for row in windows
    ]
    assert sorted(actual) == expected
    assert all(row.over_budget == (row.n_tokens > budget.tokens) for row in windows)
