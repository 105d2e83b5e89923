"""Test token allocation against a per-token reference based on Hugging Face tokenizer offsets."""

import re
from collections import Counter

import pytest
import tokenizers

from starloom.llm.token_counts import (
    PARAGRAPH_PATTERN,
    ALLOCATION_RULES,
    count_field_tokens,
    count_section_tokens,
)
from starloom.llm.vocabularies import get_tokenizer_path
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    check_passthrough_and_collect,
    get_physical_plan,
    random_text,
)

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "Title\n\n\nInternationalization matters.\n  Indented <|endoftext|> line\n"),
    (2, "\nnaïve café 🙂🙂 日本語"),
]


def allocate_tokens_to_sections(text, sections, rule):
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    char_to_section = [i for i, section in enumerate(sections) for _ in section]
    token_counts = [0.0] * len(sections)
    n_crossing = 0
    for start, end in tokenizer.encode(text, add_special_tokens=False).offsets:
        overlaps = Counter(char_to_section[start:end])
        n_crossing += len(overlaps) > 1
        [(majority_section, _)] = overlaps.most_common(1)
        target_section = {
            "first": min(overlaps),
            "last": max(overlaps),
            "majority": majority_section,
        }.get(rule)
        for section, overlap in overlaps.items():
            token_counts[section] += (
                overlap / (end - start)
                if target_section is None
                else section == target_section
            )
    return token_counts, n_crossing


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_boundary_crossing_tokens_follow_allocation_rule(spark, rule):
    docs = documents(spark, ROWS)
    rows = check_passthrough_and_collect(
        count_section_tokens(
            docs, get_tokenizer_path(BPE_RANKS_FILE), "(?s).{1,3}", rule
        )
    )
    assert len(rows) == len(ROWS) and any(row["n_crossing"] for row in rows)
    for row in rows:
        text = row["text"] or ""
        token_counts, n_crossing = allocate_tokens_to_sections(
            text, re.findall("(?s).{1,3}", text), rule
        )
        assert [section["tokens"] for section in row["sections"]] == pytest.approx(
            token_counts
        )
        assert (row["n_tokens"], row["n_crossing"]) == (
            round(sum(token_counts)),
            n_crossing,
        )


@pytest.mark.parametrize(
    "name", [BPE_RANKS_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_paragraphs_cover_text_and_counts_sum_to_total(spark, name):
    counts_df = count_section_tokens(documents(spark, ROWS), get_tokenizer_path(name))
    assert "Exchange" not in get_physical_plan(counts_df)
    for row in check_passthrough_and_collect(counts_df):
        text, sections = row["text"] or "", row["sections"]
        paragraphs = [text[section["start"] : section["end"]] for section in sections]
        assert paragraphs == re.findall(PARAGRAPH_PATTERN, text)
        assert sum(section["tokens"] for section in sections) == row["n_tokens"]


def test_text_between_matches_forms_sections(spark):
    docs = documents(spark, [(1, "say [this] and [that]")])
    [row] = check_passthrough_and_collect(
        count_section_tokens(docs, get_tokenizer_path(BPE_RANKS_FILE), r"\[\w+\]")
    )
    assert [section["end"] for section in row["sections"]] == [4, 10, 15, 21]


def test_token_spanning_fields_is_allocated_proportionally(spark):
    df = make_df(
        spark,
        [("hel", "lo", 7), (None, "world", 7)],
        "a string, b string, n_tokens int",
    )
    counts_df = count_field_tokens(
        df, ["a", "b"], get_tokenizer_path(BPE_RANKS_FILE), "", "proportional"
    )
    actual = counts_df.select("b", "n_tokens", "sections.tokens").collect()
    assert sorted(map(tuple, actual)) == [
        ("lo", 1, [0.6, 0.4]),
        ("world", 1, [0.0, 1.0]),
    ]


def test_encodes_long_texts_without_truncation(spark):
    docs = documents(
        spark,
        [(1, " the" * 600_000), (2, " " * 1_100_000 + "x"), (3, random_text(0, 9))],
    )
    counts_df = count_section_tokens(
        docs.coalesce(1), get_tokenizer_path(BPE_RANKS_FILE)
    )
    counts = dict(counts_df.select("doc_id", "n_tokens").collect())
    assert (counts[1], counts[2]) == (600_000, 1_100_000)


def test_empty_input_returns_no_rows_and_invalid_arguments_raise(spark):
    empty_df = documents(spark, [])
    assert (
        check_passthrough_and_collect(
            count_section_tokens(empty_df, get_tokenizer_path(BPE_RANKS_FILE))
        )
        == []
    )
    with pytest.raises(ValueError, match="rule"):
        count_section_tokens(
            empty_df, get_tokenizer_path(BPE_RANKS_FILE), rule="middle"
        )
    with pytest.raises(ValueError, match="tokenizer file"):
        count_section_tokens(empty_df, "vocabulary.txt")
