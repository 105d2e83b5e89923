"""Test suffix arrays against a naive sort and contamination matches against brute force."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.decontamination import SuffixArray, decontaminate, find_contamination
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    check_passthrough_and_collect,
    get_physical_plan,
    random_text,
)


def benchmark(spark, items):
    return make_df(spark, items, "item_id long, text string")


def words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_maximal_matches(doc_words, item_words, window):
    spans = set()
    for start, offset in product(range(len(doc_words)), range(len(item_words))):
        end = start
        while (
            end < len(doc_words)
            and doc_words[end : end + 1] == item_words[offset + end - start :][:1]
        ):
            end += 1
        if end - start >= min(window, len(item_words)):
            spans.add((start, end))
    return [(a, b) for a, b in spans if sum(c <= a and b <= d for c, d in spans) == 1]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(ids):
    sequence = [*ids, 3]
    expected = sorted(range(len(sequence)), key=lambda start: sequence[start:])
    assert SuffixArray(np.array(sequence)).order.tolist() == expected


@pytest.mark.parametrize("block_bytes", [2**20, 500])
def test_find_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(5)
    items = [
        (n, random_text(-n, rng.randint(3, 14), vocabulary=3)) for n in range(1, 13)
    ]
    items += [
        (20, "W0, " * 9),
        (21, "第二。"),
        (None, "row that"),
        (22, None),
        (23, "?!"),
        items[0],
    ]
    rows = [(n, random_text(100 + n, n, vocabulary=3 + n % 3)) for n in range(40)]
    rows += [(50, "w0-" * 30), (51, items[3][1]), *EDGE_CASE_ROWS]
    input_dfs = documents(spark, rows), benchmark(spark, items)
    actual = check_passthrough_and_collect(
        find_contamination(*input_dfs, 5, block_bytes)
    )
    assert len(actual) == len(rows)
    for row in actual:
        doc_words = words(row["text"])
        matches = {
            (start, end - start, item_id and str(item_id))
            for item_id, text in items
            for start, end in find_maximal_matches(doc_words, words(text), 5)
        }
        matched_positions = {
            n for start, length, _ in matches for n in range(start, start + length)
        }
        assert_rows_equal([tuple(match.values()) for match in row["matches"]], matches)
        assert row["n_words"] == len(doc_words)
        assert row["n_hit"] == len(matched_positions)
        assert row["longest_match"] == max(
            (length for _, length, _ in matches), default=0
        )
        assert row["item_ids"] == sorted(
            {item_id for _, _, item_id in matches if item_id}
        )


def test_drops_contaminated_documents_without_shuffle_or_truncation(spark):
    item_words = random_text(1, 30).split()
    rows = [(1, " ".join(item_words[:9])), (2, " ".join(item_words[9:18])), (3, None)]
    rows.append((4, f"{random_text(2, 800_000)} {' '.join(item_words[5:15])}"))
    docs = documents(spark, rows).coalesce(1)
    clean_df = decontaminate(docs, benchmark(spark, [(1, " ".join(item_words))]))
    assert [
        (row["doc_id"], row["text"]) for row in check_passthrough_and_collect(clean_df)
    ] == rows[:3]
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, "some words")])
    assert check_passthrough_and_collect(
        decontaminate(docs, benchmark(spark, []))
    ) == check_passthrough_and_collect(docs)
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "item")])
    ).isEmpty()
