"""Test the corpus queries on the sample tables against reference SQL or expected invariants."""

import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
import tokenizers

from starloom.definitions import build_definition_sql
from starloom.llm import queries
from starloom.llm.vocabularies import get_tokenizer_path
from tests.helpers import assert_rows_equal
from tests.llm.corpus import passes_luhn, get_physical_plan, uses_python_workers

# Matches the identifier types present in the sample data.
IDENTIFIER_PATTERN = (
    r"(?i)[\w.]+@[\w.]+\w|\b[\da-f]{40}\b|\b\d{16}\b|\+1 \(\d+\) [\d-]+|(?:\d+\.){3}\d+"
)


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(sample):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }


def assert_one_row_per_document(result_df, docs):
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    return rows


@pytest.mark.parametrize(
    "name", ["near_duplicate_documents", "benchmark_contamination"]
)
def test_query_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'"
            )
        expected = connection.sql(build_definition_sql(name))
        result_df = getattr(queries, name)(spark, sample)
        assert_rows_equal(result_df.select(expected.columns), expected.fetchall())


def test_token_totals_match_hugging_face_tokenizer(spark, sample, docs):
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    rows = assert_one_row_per_document(
        queries.paragraph_token_counts(spark, sample), docs
    )
    encodings = tokenizer.encode_batch_fast([docs[row.doc_id]["text"] for row in rows])
    assert [row.n_tokens for row in rows] == list(map(len, encodings))


def test_language_id_is_accurate_on_held_out_documents(spark, sample, docs):
    rows = assert_one_row_per_document(queries.document_languages(spark, sample), docs)
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(is_correct) > len(rows) / 4 and sum(is_correct) >= 0.99 * len(is_correct)


def test_dedup_keeps_each_long_sentence_exactly_once(spark, sample, docs):
    def count_long_sentences(texts):
        sentences = (
            sentence
            for text in texts
            for sentence in re.split(r"(?<=[.!?])\s+|\n", text)
        )
        return Counter(
            sentence.strip() for sentence in sentences if len(sentence) > 200
        )

    rows = assert_one_row_per_document(
        queries.deduplicated_passages(spark, sample), docs
    )
    input_counts = count_long_sentences(doc["text"] for doc in docs.values())
    assert max(input_counts.values()) > 1
    assert count_long_sentences(row.text for row in rows) == dict.fromkeys(
        input_counts, 1
    )


def test_replaces_all_identifiers_in_one_scan_and_preserves_other_text(
    spark, sample, docs
):
    masked_df = queries.pseudonymized_documents(spark, sample)
    assert not uses_python_workers(masked_df) and "Exchange" not in get_physical_plan(
        masked_df
    )
    for row in assert_one_row_per_document(masked_df, docs):
        source_text = docs[row.doc_id]["text"]
        values, pseudonyms = (
            re.findall(IDENTIFIER_PATTERN, text) for text in (source_text, row.text)
        )
        for value, pseudonym in zip(values, pseudonyms, strict=True):
            assert value not in row.text
            assert not value.isdigit() or passes_luhn(pseudonym) == passes_luhn(value)
        assert re.split(IDENTIFIER_PATTERN, row.text) == re.split(
            IDENTIFIER_PATTERN, source_text
        )


def test_expected_token_shares_match_domain_weights(spark, sample, docs):
    rows = assert_one_row_per_document(queries.mixing_rates(spark, sample), docs)
    budget = sum(row.n_words for row in rows)
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        expected_tokens = sum(
            row.rate * row.n_words * row.posteriors[domain] for row in rows
        )
        assert expected_tokens / budget == pytest.approx(weight, abs=0.002)
