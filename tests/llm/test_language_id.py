"""Test the lattice against exhaustive segmentation and the classifier on held-out texts."""

import math
import random

import numpy as np
import pytest

from starloom.llm.language_id import fit_languages, identify_languages, keep_languages
from starloom.llm.lattice import Lattice, PieceTrie
from starloom.llm.queries import LANGUAGE_VOCABULARY
from starloom.llm.vocabularies import get_tokenizer_path
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    check_passthrough_and_collect,
    with_clashing_columns,
)

TRIE = PieceTrie([b"ab", b"ba", b"aba", b" a", b"abab", "é".encode()])
WORDS = [b" ababab", b"", b"b", " éaba".encode(), b"aaaa"]

# Three synthetic languages.
SYLLABLES = {
    "north": ["sch", "ung", "ein", "ä", "ber"],
    "south": ["ción", "os", "la", "ñ", "ber"],
    "east": ["при", "вет", "ско", "ый", "да"],
}


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(TRIE.pieces):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def make_sentence(language, seed, n_words=12):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def fit_language_model(spark, rows, **options):
    labelled_df = with_clashing_columns(
        make_df(spark, rows, "lang string, text string")
    )
    return fit_languages(
        labelled_df, get_tokenizer_path(LANGUAGE_VOCABULARY), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, make_sentence(language, n))
        for language in SYLLABLES
        for n in range(40)
    ]
    edge_cases = [
        (None, "no language"),
        ("north", None),
        ("digits", "123 ..."),
        rows[0],
    ]
    return fit_language_model(spark, rows + edge_cases, texts_per_language=25)


def test_forward_pass_sums_over_all_segmentations():
    weights = np.random.default_rng(0).uniform(-6, -1, (len(TRIE.pieces), 2))
    likelihoods = [
        sum(np.exp(weights[path].sum(0)) for path in segmentations(word))
        for word in WORDS
    ]
    assert Lattice(WORDS, TRIE).log_likelihoods(weights) == pytest.approx(
        np.log(likelihoods)
    )


def test_expected_counts_weight_segmentations_by_posterior():
    weights = np.random.default_rng(1).uniform(-6, -1, len(TRIE.pieces))
    word_counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(weights))
    for word, count in zip(WORDS, word_counts, strict=True):
        paths = [(path, math.exp(weights[path].sum())) for path in segmentations(word)]
        for path, likelihood in paths:
            np.add.at(expected, path, count * likelihood / sum(p for _, p in paths))
    lattice = Lattice(WORDS, TRIE)
    edge_counts = lattice.expected_uses(weights[lattice.piece], word_counts)
    assert np.bincount(lattice.piece, edge_counts, len(weights)) == pytest.approx(
        expected
    )


def test_classifies_held_out_texts_without_truncation(spark, model):
    assert model.languages == sorted(SYLLABLES)
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx(1)
    lang_by_text = {
        make_sentence(lang, n).upper(): lang
        for lang in SYLLABLES
        for n in range(100, 120)
    }
    lang_by_text[
        f"{make_sentence('north', 0, 50_000)} {make_sentence('south', 0, 200_000)}"
    ] = "south"
    lang_by_text["ско" * 5000] = "east"
    actual = check_passthrough_and_collect(
        identify_languages(documents(spark, enumerate(lang_by_text)), model)
    )
    assert {row["text"]: row["lang_pred"] for row in actual} == lang_by_text
    assert all(0.99 < row["score"] <= 1 for row in actual)


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 → 🙂 …"), (2, "́")]
    actual = check_passthrough_and_collect(
        identify_languages(documents(spark, rows), model)
    )
    assert len(actual) == len(rows)
    for row in actual:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == (row["score"] > 0) == has_letter


def test_keeps_only_requested_languages(spark, model):
    docs = documents(
        spark,
        enumerate([None, make_sentence("north", 7), make_sentence("east", 7), "?"]),
    )
    assert sorted(
        row["doc_id"]
        for row in check_passthrough_and_collect(keep_languages(docs, model))
    ) == [1, 2]
    assert [
        row["doc_id"]
        for row in check_passthrough_and_collect(keep_languages(docs, model, ["east"]))
    ] == [2]


def test_breaks_ties_by_language_order(spark):
    tied_model = fit_language_model(spark, [("b", "same"), ("a", "same")], iterations=1)
    [row] = check_passthrough_and_collect(
        identify_languages(documents(spark, [(1, "same")]), tied_model)
    )
    assert (row["lang_pred"], row["score"]) == ("a", 0.5)


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(spark, [])
    docs = documents(spark, [(1, "words"), (2, "1")])
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert check_passthrough_and_collect(keep_languages(docs, empty_model)) == [
        {"doc_id": 1, "text": "words"}
    ]
    assert (
        check_passthrough_and_collect(identify_languages(documents(spark, []), model))
        == []
    )
