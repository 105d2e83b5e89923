"""Test the domain classifier on held-out texts and fitted sampling rates against their targets."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import when

from starloom.llm.domains import fit_domains
from starloom.llm.mixing import fit_mixture, resample, with_rates
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    check_passthrough_and_collect,
    with_clashing_columns,
)

DOMAINS = ["code", "law", "news"]
TRUE_DOMAINS = {n: DOMAINS[min(n % 6, 2)] for n in range(600)}


def text(doc_id):
    rng = random.Random(doc_id)
    stems = rng.choices([TRUE_DOMAINS[doc_id], "any"], k=rng.randint(15, 60))
    return " ".join(f"{stem}{rng.randrange(30)}" for stem in stems)


def labels(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "doc_id long, domain string"))


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [*((n, text(n)) for n in TRUE_DOMAINS), *EDGE_CASE_ROWS]
    ).coalesce(2)


@pytest.fixture(scope="module")
def classifier(spark, docs):
    train_labels = [(n, TRUE_DOMAINS[n]) for n in range(300)]
    edge_cases = [
        (None, "ghost"),
        (900, "ghost"),
        (5000, "ghost"),
        (400, None),
        train_labels[0],
    ]
    return fit_domains(docs, labels(spark, train_labels + edge_cases), max_examples=200)


def as_arrays(rows):
    posteriors = np.array([[prob for _, prob in row["posteriors"]] for row in rows])
    numeric_columns = ("n_words", "rate", "n_copies")
    return posteriors, *(
        np.array([row[name] for row in rows]) for name in numeric_columns
    )


def test_classifies_held_out_documents_and_rates_meet_targets(docs, classifier):
    weights = {"code": 4, "law": 3, "news": 3, "unknown": 5}
    mixture = fit_mixture(docs, classifier, weights, budget=20_000)
    rows = check_passthrough_and_collect(with_rates(docs, mixture))
    posteriors, n_words, rates, n_copies = as_arrays(rows)
    assert classifier.domains == DOMAINS and len(rows) == len(TRUE_DOMAINS) + len(
        EDGE_CASE_ROWS
    )
    predictions = {
        row["doc_id"]: DOMAINS[posteriors[n].argmax()] for n, row in enumerate(rows)
    }
    assert sum(predictions[n] == TRUE_DOMAINS[n] for n in range(300, 600)) >= 290

    assert (n_words * rates) @ posteriors == pytest.approx(
        [8000, 6000, 6000], rel=0.002
    )
    assert (n_words * rates) @ posteriors == pytest.approx(
        list(mixture.expected.values())
    )
    assert (n_words * n_copies) @ posteriors == pytest.approx(
        [8000, 6000, 6000], rel=0.15
    )
    assert (
        rates.min() == 0 == rates[n_words == 0].max()
        and np.abs(n_copies - rates).max() < 1
    )
    assert len(check_passthrough_and_collect(resample(docs, mixture))) == n_copies.sum()


def test_clips_rates_to_bounds_for_infeasible_targets(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"code": 1}, max_rate=2, max_steps=12, tolerance=0
    )
    posteriors, n_words, rates, _ = as_arrays(
        check_passthrough_and_collect(with_rates(docs, mixture))
    )
    assert (n_words * rates) @ posteriors == pytest.approx(
        list(mixture.expected.values())
    )
    assert set(rates[(posteriors[:, 0] > 0.9) & (n_words > 0)]) == {2}
    assert set(rates[posteriors[:, 0] < 0.0001]) == {0}
    assert mixture.expected["code"] < mixture.wanted["code"]


def test_accepts_token_count_column_and_does_not_truncate_long_texts(spark, classifier):
    docs = documents(spark, [(1, "any1 " * 500_000 + text(0)), (2, text(1))])
    counts_df = docs.withColumn("tokens", when(docs.doc_id == 1, 50))
    mixture = fit_mixture(counts_df, classifier, {}, tokens="tokens")
    assert sum(mixture.wanted.values()) == pytest.approx(50)
    [row] = check_passthrough_and_collect(
        with_rates(docs, mixture).filter("doc_id = 1")
    )
    assert (
        row["n_words"] > 500_000
        and dict(row["posteriors"])["code"] > 0.5
        and row["rate"] == 1
    )


def test_no_reweighting_without_labels_or_documents(spark, docs, classifier):
    uniform_mixture = fit_mixture(
        docs, fit_domains(docs, labels(spark, [])), {"code": 1}
    )
    assert all(
        row.n_copies == (row.n_words > 0)
        for row in with_rates(docs, uniform_mixture).collect()
    )
    empty_df = documents(spark, [])
    assert resample(empty_df, fit_mixture(empty_df, classifier, {"code": 1})).isEmpty()
