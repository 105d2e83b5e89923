"""Test the Jaccard join against a brute-force comparison of all pairs of shingle sets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from starloom.llm import jaccard_join
from starloom.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from tests.helpers import AT_SCALE_SETTINGS, assert_rows_equal, make_df, settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_in_corpus_order,
    check_passthrough_and_collect,
    random_text,
    reference_connected_components,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def make_near_duplicate_texts():
    """Generate texts of varied length by mutating earlier ones, so many pairs are near the threshold."""
    rng, texts = random.Random(4), []
    for size in (1, 3, 6, 8, 9, 12, 14, 17, 20, 24, 40, 70):
        variants = [random_text(size, size, vocabulary=30).split()]
        for _ in range(24):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 2)):
                end = len(words)
                pos = rng.choice([0, end - 1, end, rng.randrange(end + 1)])
                words[pos : pos + 1] = random_text(
                    rng.random(), rng.randint(0, 2), 4
                ).split()
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    texts += [texts[-1]] * 40 + [texts[-2].upper().replace(" ", "\t\n")]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), (5, texts[1]), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("width", "similarity", "boundary", "scale"),
    [
        (5, 0.75, None, AT_SCALE_SETTINGS),
        (5, 0.75, 16, {}),
        (2, 0.5, 1000, {}),
        (3, 0.8, 0, {}),
    ],
)
def test_groups_match_brute_force(
    spark, monkeypatch, width, similarity, boundary, scale
):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 1000)
    rows = make_near_duplicate_texts()
    sorted_rows = sort_in_corpus_order(spark, rows)
    shingle_sets = [shingles(text, width) for _, text in sorted_rows]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left
        and Fraction(len(left & right), len(left | right)) >= Fraction(str(similarity))
    ]
    roots = reference_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        (
            sorted_rows[n][0],
            len(shingle_sets[n]),
            sorted_rows[roots[n]][0],
            roots[n] == n,
            degrees[n],
        )
        for n in map(sorted_rows.index, rows)
    ]
    with settings(spark, scale):
        docs = documents(spark, rows)
        groups_df = near_duplicate_groups(
            docs, width, similarity, boundary, count_links=boundary == 16
        )
        assert_rows_equal(
            groups_df, [row[: len(groups_df.columns)] for row in expected]
        )


def test_enumerates_subsets_only_for_long_posting_lists(spark):
    def choose_boundary(frequency):
        rows = [(size, list(range(size)), [frequency] * size) for size in (6, 20, 3000)]
        sets_df = make_df(
            spark, rows, "size long, shared array<long>, frequencies array<int>"
        )
        return jaccard_join._choose_size_boundary(
            sets_df, jaccard_join._JaccardThreshold(3, 4)
        )

    assert [choose_boundary(frequency) for frequency in (2, 1000, 10**9)] == [1, 8, 32]


def test_keeps_one_row_per_group_without_truncating_long_texts(spark):
    prefix = random_text(1, 150_000)
    suffix = random_text(2, 250_000)
    rows = [
        (3, f"{prefix} {suffix}"),
        (2, f"new {prefix} {suffix}"),
        (4, prefix),
        *EDGE_CASE_ROWS,
    ]
    actual = check_passthrough_and_collect(drop_near_duplicates(documents(spark, rows)))
    assert_rows_equal([(row["doc_id"], row["text"]) for row in actual], set(rows[1:]))


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
