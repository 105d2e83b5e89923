"""Example-based and round-trip tests for chat formatting. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from starloom.llm.chat import format_conversations, extract_masked_texts, parse_turns
from tests.helpers import make_df
from tests.llm.corpus import (
    get_physical_plan,
    uses_python_workers,
    with_clashing_columns,
)

MARKERS = ["<turn>", "</turn>\n", "<text>", "<more>"]
FRAGMENTS = [*MARKERS, "<", "\\", "<\\", "turn>", "more>", "é🙂", "\n"]


def make_turns_df(spark, rows):
    df = make_df(spark, rows, "conv_id long, turn long, role string, text string")
    return with_clashing_columns(df).withColumns({"part": lit(9), "formatted": lit(9)})


def test_merges_adjacent_turns_and_loss_mask_covers_only_assistant_text(spark):
    rows = [(1, 3, "assistant", "</turn>"), (1, 0, "user", "Hé")]
    rows += [(1, 2, "assistant", "🙂"), (1, 1, "user", None)]
    formatted_df = format_conversations(make_turns_df(spark, rows))
    [row] = formatted_df.collect()
    assert row.formatted == (
        "<turn>user<text>Hé<more></turn>\n<turn>assistant<text>🙂<more><\\/turn></turn>\n"
    )
    assert (row.part, row.n_turns, row.n_blocks) == (0, 4, 2)
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "🙂",
        "<\\/turn>",
    ]
    assert not uses_python_workers(formatted_df)
    assert (
        get_physical_plan(formatted_df.groupBy("conv_id").count()).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("turns_per_part", [1000, 7])
def test_format_and_parse_round_trip(spark, turns_per_part):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([0] * 10 + [None, *range(20)]),
            rng.choice([None, *range(12)]),
            rng.choice(["user", "assistant", "assistant", None, "<text>"]),
            rng.choice([None, "", *["".join(rng.choices(FRAGMENTS, k=5))] * 6]),
        )
        for _ in range(200)
    ]
    rows += [*rows[:5], (99, 0, "assistant", "very <more> long " * 100_000)]
    expected = defaultdict(list)
    sorted_rows = sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    )
    for conv_id, _, role, text in sorted_rows:
        expected[conv_id].append((role or "", text or ""))

    parts_df = format_conversations(
        make_turns_df(spark, rows), turns_per_part=turns_per_part
    ).orderBy("part")
    turns_by_conv = defaultdict(list)
    masked_texts_by_conv = defaultdict(list)
    masked_texts_col = extract_masked_texts(parts_df.formatted, parts_df.loss_spans)
    turns_col = parse_turns(parts_df.formatted, parts_df.continued_role)
    parsed_df = parts_df.select("conv_id", "n_turns", turns_col, masked_texts_col)
    for conv_id, n_turns, turns, masked_texts in parsed_df.collect():
        assert len(turns) == n_turns <= turns_per_part
        turns_by_conv[conv_id] += map(tuple, turns)
        masked_texts_by_conv[conv_id] += masked_texts
    assert turns_by_conv == expected
    for conv_id, turns in expected.items():
        assert masked_texts_by_conv[conv_id] == [
            text for role, text in turns if role == "assistant"
        ]


@pytest.mark.parametrize("turns_per_part", [1, 3])
def test_concatenated_parts_match_unsplit_conversation(spark, turns_per_part):
    roles = (
        ["user"] * 2
        + ["assistant"] * 7
        + ["user", None, None, None, "assistant", "user"]
    )
    turns_df = make_turns_df(
        spark, [(1, n, role, "é<" * (n % 4)) for n, role in enumerate(roles)]
    )
    [unsplit] = format_conversations(turns_df).collect()
    parts = format_conversations(turns_df, turns_per_part=turns_per_part).collect()
    text, spans = "", []
    for part in sorted(parts, key=lambda row: row.part):
        spans += [
            (len(text) + start, len(text) + end) for start, end in part.loss_spans
        ]
        text += part.formatted
    assert (text, spans) == (unsplit.formatted, unsplit.loss_spans)
    assert sum(part.n_blocks for part in parts) == unsplit.n_blocks == 6


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_turns_df(spark, [])).isEmpty()
