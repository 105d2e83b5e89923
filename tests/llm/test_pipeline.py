"""Test the pipeline on a synthetic corpus with a targeted case for each stage."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.helpers import make_df
from tests.llm.corpus import with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": ["th", "ing", "wh", "ly", "ed", "ou"],
    "de": ["sch", "ung", "ä", "keit", "pf", "ie"],
}


def make_paragraph(seed, lang="en"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(60))


def make_document(doc_id, text, lang="en"):
    return doc_id, text, lang, "web", len(text)


CLEAN_DOCUMENTS = [
    make_document(n, make_paragraph(n, lang), lang)
    for n, lang in enumerate(["en", "de"] * 30)
]
BENCHMARK_ITEM = make_paragraph("item")
DIRTY_DOCUMENTS = [
    make_document(100, "12345 !!!"),
    (101, None, None, None, None),
    make_document(102, CLEAN_DOCUMENTS[0][1]),
    make_document(103, f"{make_paragraph(103)}\n{CLEAN_DOCUMENTS[2][1]}"),
    make_document(104, f"{CLEAN_DOCUMENTS[4][1]} thing"),
    make_document(105, f"{make_paragraph(105)} {BENCHMARK_ITEM[:150]}"),
    *[(106, make_paragraph(106), None, None, None)] * 2,
    make_document(None, make_paragraph(107)),
]


def write_tables(spark, data_dir, rows):
    labels = [(row[0], 1, 0) for row in rows[:40]] + [(None, None, None)] * bool(rows)
    tables = {
        "documents": make_df(spark, rows, DOCUMENTS_SCHEMA),
        "benchmark": make_df(
            spark, [(1, BENCHMARK_ITEM)] * bool(rows), "item_id long, text string"
        ),
        "labels": make_df(spark, labels, "doc_id long, quality int, toxic int"),
    }
    for name, df in tables.items():
        with_clashing_columns(df).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [100, 101]),
        ("line_dedup", [102]),
        ("jaccard_join", [102, 104, 106]),
        ("decontamination", [105]),
    ],
)
def test_stage_drops_only_expected_documents(spark, tmp_path, name, dropped):
    data_dir = write_tables(spark, tmp_path, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS)
    result_df = dict(STAGES)[name](
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    expected = CLEAN_DOCUMENTS + DIRTY_DOCUMENTS
    for doc_id in dropped:
        expected.remove(next(row for row in expected if row[0] == doc_id))
    if name == "line_dedup":
        expected[expected.index(DIRTY_DOCUMENTS[3])] = make_document(
            103, make_paragraph(103)
        )
    assert result_df.dtypes == make_df(spark, [], DOCUMENTS_SCHEMA).dtypes
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


def test_drops_unseen_languages_and_keeps_clean_documents(spark):
    # Synthetic data: gibberish and sentences in languages absent from the training set.
    rng = random.Random(4)
    unseen_language_texts = [
        " ".join(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(200)
        ),
        "La vecchia scheda della biblioteca si chiede ogni giorno insieme alle chiavi. "
        * 5,
        "Vanha kirjasto on tänään kiinni, mutta pieni kahvila pysyy auki. " * 5,
        "Старая библиотека сегодня закрыта, но кафе работает. " * 5 + "thing",
    ]
    clean_rows = [
        *CLEAN_DOCUMENTS,
        make_document(200, make_paragraph(200), None),
        make_document(201, "Thingly.", None),
    ]
    rows = clean_rows + [
        make_document(300 + n, text, None)
        for n, text in enumerate(unseen_language_texts)
    ]
    result_df = corpus_pipeline.identify_language(
        spark, make_df(spark, rows, DOCUMENTS_SCHEMA), ""
    )
    assert sorted(row.doc_id for row in result_df.collect()) == [
        row[0] for row in clean_rows
    ]


def test_mixed_corpus_reflects_all_stages(spark, tmp_path):
    rows = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS)
    ).collect()
    texts = {row.doc_id: row.text for row in rows}
    assert {doc_id for doc_id, *_ in DIRTY_DOCUMENTS} & set(texts) == {103, 106, None}
    assert texts[103] == make_paragraph(103)
    assert sum(row.lang == "de" for row in rows) / len(rows) == pytest.approx(
        0.25, abs=0.1
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert result_df.isEmpty() and result_df.columns == [
        *DOCUMENT_COLUMNS,
        "rate",
        "copy_no",
    ]
