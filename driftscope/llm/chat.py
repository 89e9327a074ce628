"""Format conversations as training windows within a token budget, using only DataFrame functions.

Prefix sums of token counts split each conversation into spans of whole turns. Each span becomes a window prefixed
with the system turn and recent history. These repeated turns provide context but are excluded from the loss mask,
so each assistant message contributes to the loss exactly once.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    lit,
    regexp_count,
    regexp_replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
    xxhash64,
)

from driftscope.operators.ordering import with_row_index
from driftscope.runtime import store

# Chat template: each turn is rendered as START role BODY text END.
START = "<|start|>"
BODY = "<|message|>"
END = "<|end|>"
# The template markers, plus strings that common tokenizers treat as special tokens.
CONTROL_STRINGS = (
    START,
    BODY,
    END,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)
# Per-turn overhead: three markers and the role.
TOKENS_PER_TURN = 4

_CONTROL_FIRST_CHARS = re.escape(
    "".join(sorted({control[0] for control in CONTROL_STRINGS}))
)
_CONTROL_START_PATTERN = rf"([{_CONTROL_FIRST_CHARS}])(?=\\*+(?:{'|'.join(re.escape(control[1:]) for control in CONTROL_STRINGS)}))"


@dataclass(frozen=True)
class TokenBudget:
    """Window limits: ``tokens`` in total, with history capped at ``history_turns`` turns and ``history_tokens`` tokens.

    A new window also starts every ``part_turns`` turns, so a very long conversation can be split across tasks.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    part_turns: int = 512

    def __post_init__(self) -> None:
        if self.tokens < 1 or not 0 <= self.history_turns < self.part_turns:
            raise ValueError(
                f"a budget needs tokens, and a history shorter than a part: {self}"
            )


def escape(text: Column) -> Column:
    r"""Escape control strings with a backslash: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``."""
    return regexp_replace(text, _CONTROL_START_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_START_PATTERN + r"\\", "$1")


def estimated_tokens(text: Column) -> Column:
    """Estimate one token per run of up to four letters or digits, and one per other non-whitespace character."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,4}|\S"))


def format_chats(
    turns: DataFrame, budget: TokenBudget = TokenBudget(), tokens: Column | None = None
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each window has ``conv_id``, ``first_turn`` (the index of its first new turn), ``n_repeated`` (the number of
    leading turns repeated from earlier windows), ``n_tokens``, ``text`` and ``loss_spans`` (the end-exclusive code
    point ranges of its new assistant messages). A system turn is repeated if it is the conversation's first turn.
    Token counts are estimated unless ``tokens`` is given.

    Turns are never truncated or dropped: a turn that exceeds the budget gets a window flagged ``over_budget``. A null
    role or text is treated as empty. Null turn numbers sort last, ties are broken by role and then text, and duplicate
    rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    role, text = (
        coalesce(turns[name].cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    n_tokens = (
        greatest(estimated_tokens(text) if tokens is None else tokens, lit(0)).cast(
            "long"
        )
        + TOKENS_PER_TURN
    )
    turn = struct(
        turns["turn"].isNull().alias("unnumbered"),
        turns["turn"],
        role,
        text,
        n_tokens.alias("tokens"),
    )
    parts = _split_into_parts(
        turns.select(struct("conv_id").alias("conversation"), turn.alias("turn")),
        budget,
    )
    # Repartition by a hash: partitioning by `part` directly would cause a second shuffle when it is a constant.
    partitioned = parts.withColumn(
        "place", xxhash64("conversation", "part")
    ).repartition("place")
    grouped = partitioned.groupBy("place", "conversation", "part").agg(
        sort_array(collect_list("turn")).alias("turns"),
        count_if("is_context").cast("int").alias("n_context"),
        bool_or("may_open").alias("has_opening"),
    )
    return _render_windows(_choose_windows(grouped, budget), budget)


def _split_into_parts(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Assign each turn to a ``part``, copying the system turn and the preceding turns into later parts as context."""
    part_size = budget.part_turns
    long_conversations = store(
        turns.groupBy("conversation").count().where(col("count") > part_size)
    )
    single_part_exprs = (
        "conversation",
        "turn",
        "0L AS part",
        "false AS is_context",
        "true AS may_open",
    )
    if not long_conversations.n_rows:
        return turns.selectExpr(*single_part_exprs)

    # The source partition ID breaks ties between duplicates, so even a heavily duplicated row is spread across tasks.
    long_turns = long_conversations.attach_skewed(
        turns, ["conversation"], col("count")
    ).withColumn("source", spark_partition_id())
    indexed = with_row_index(long_turns, ["conversation"], ["turn", "source"])
    last_position = f"if(position = 0 AND turn.role = 'system', count, position + {budget.history_turns})"
    last_part = f"least({last_position}, count - 1) DIV {part_size}"
    exploded = indexed.selectExpr(
        "*", f"explode(sequence(position DIV {part_size}, {last_part})) AS part"
    )
    parts = exploded.selectExpr(
        "conversation", "turn", "part", f"position < part * {part_size}", "position = 0"
    )
    return (
        long_conversations.attach(turns, ["conversation"], "left_anti")
        .selectExpr(*single_part_exprs)
        .union(parts)
    )


def _choose_windows(parts: DataFrame, budget: TokenBudget) -> DataFrame:
    """Greedily split each part into windows. A span's history starts at ``since`` and its new turns at ``first``."""
    with_sums = parts.selectExpr(
        "*",
        f"{_prefix_sums('turns.tokens')} AS sums",
        "int(has_opening AND turns[0].role = 'system') AS pinned",
    )

    def fits_budget(start: str) -> str:
        return f"sums[pinned] + sums[next + 1] - sums[{start}] <= {budget.tokens}"

    history_size_sql = f"""size(filter(sequence(0, {budget.history_turns}), back -> back > 0 AND next - back >= pinned
        AND sums[next] - sums[next - back] <= {budget.history_tokens} AND {fits_budget("next - back")}))"""
    spans_sql = f"""aggregate(
        sequence(n_context, size(turns) - 1),
        CAST(array() AS array<struct<since: int, first: int>>),
        (spans, next) -> if(
            size(spans) > 0 AND (next = element_at(spans, -1).since OR {fits_budget("element_at(spans, -1).since")}),
            spans,
            array_append(spans, named_struct('since', greatest(pinned, next - {history_size_sql}), 'first', next))))"""
    windows_sql = f"""transform(spans, (span, number) -> named_struct(
        'first_turn', part * {budget.part_turns} + span.first - n_context,
        'n_repeated', pinned + span.first - span.since,
        'turns', concat(
            slice(turns, 1, pinned),
            slice(turns, span.since + 1, nvl(get(spans, number + 1).first, size(turns)) - span.since))))"""
    # Parts are never empty. With an inner explode, Spark would compute the windows a second time to check that.
    return with_sums.selectExpr("*", f"{spans_sql} AS spans").selectExpr(
        "conversation.conv_id", f"inline_outer({windows_sql})"
    )


def _render_windows(windows: DataFrame, budget: TokenBudget) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        return concat(
            lit(START), escape(turn["role"]), lit(BODY), escape(turn["text"]), lit(END)
        )

    rendered = windows.withColumn("blocks", transform("turns", render_turn)).selectExpr(
        "*",
        f"{_prefix_sums('transform(blocks, block -> length(block))')} AS starts",
        "aggregate(turns.tokens, 0L, (total, tokens) -> total + tokens) AS n_tokens",
    )
    targets_sql = "filter(sequence(n_repeated, size(turns) - 1), number -> turns[number].role = 'assistant')"
    loss_spans_sql = f"""transform({targets_sql}, number -> named_struct(
        'start', starts[number] + {len(START + "assistant" + BODY)}, 'end', starts[number + 1] - {len(END)}))"""
    return rendered.selectExpr(
        "conv_id",
        "first_turn",
        "n_repeated",
        "n_tokens",
        f"n_tokens > {budget.tokens} AS over_budget",
        "array_join(blocks, '') AS text",
        f"{loss_spans_sql} AS loss_spans",
    )


def _prefix_sums(array_sql: str) -> str:
    """Return a SQL expression for the prefix sums of an array, starting with 0."""
    return f"aggregate({array_sql}, array(0L), (totals, value) -> array_append(totals, element_at(totals, -1) + value))"


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse rendered windows, adding unescaped ``new_turns`` (``role`` and ``text`` structs) and ``loss_text``."""

    def parse_turn(block: Column) -> Column:
        content = substr(block, lit(len(START) + 1))
        role, text = (
            unescape(substring_index(content, BODY, side)) for side in (1, -1)
        )
        return struct(role.alias("role"), text.alias("text"))

    def extract_span(span: Column) -> Column:
        return unescape(
            substr(
                "text",
                (span["start"] + 1).cast("int"),
                (span["end"] - span["start"]).cast("int"),
            )
        )

    blocks = split("text", re.escape(END))
    new_blocks = F.filter(
        blocks, lambda block, index: (index >= col("n_repeated")) & (block != "")
    )
    loss_text = array_join(transform("loss_spans", extract_span), "")
    return windows.withColumns(
        {"new_turns": transform(new_blocks, parse_turn), "loss_text": loss_text}
    )
