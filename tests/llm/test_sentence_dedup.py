"""Test passage deduplication against a brute-force search over sentence spans of any length."""

import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql.functions import spark_partition_id

from starloom.llm.sentence_dedup import SpanRule, remove_repeated_passages
from tests.helpers import settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_in_corpus_order,
    check_passthrough_and_collect,
    random_text,
)

RULE = SpanRule(sentences=3, min_bytes=14, long_bytes=26)


def solid(text):
    return re.sub(r"\s", "", text or "")


def brute_force_sentence_dedup(sorted_rows):
    seen, results = set(), {}
    for doc_id, text in sorted_rows:
        sentences = list(
            filter(None, map(solid, re.split(r"(?<=[.!?])\s|\n", text or "")))
        )
        removed_indices = set()
        for start, end in combinations(range(len(sentences) + 1), 2):
            passage = "".join(sentences[start:end]).encode().lower()
            is_long = len(passage) >= RULE.long_bytes
            if is_long or (
                end - start >= RULE.sentences and len(passage) >= RULE.min_bytes
            ):
                removed_indices.update(range(start, end) if passage in seen else ())
                seen.add(passage)
        deduped_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        results[doc_id, text] = (deduped_text, len(sentences), len(removed_indices))
    return results


def test_removed_sentences_match_brute_force(spark):
    rng = random.Random(2)
    sentences = [
        "Yes.",
        "YES.",
        "No!",
        "Où ça?",
        "A rather long sentence, this one.",
        "So so so.",
    ]
    separators = [" ", "  ", "\n", " \n\n"]
    rows = [
        (
            n,
            "".join(
                rng.choice(sentences) + rng.choice(separators) for _ in range(n % 9)
            ),
        )
        for n in range(80)
    ]
    rows += [(None, rows[8][1]), (7, rows[17][1]), rows[5], *EDGE_CASE_ROWS]
    expected = brute_force_sentence_dedup(sort_in_corpus_order(spark, rows))

    docs = documents(spark, rows)
    actual = check_passthrough_and_collect(
        remove_repeated_passages(docs.withColumn("old", docs.text), RULE)
    )
    assert len(actual) == len(rows)
    for row in actual:
        deduped_text = solid(row["text"])
        source_text = row["old"]
        assert (deduped_text, row["n_sentences"], row["n_removed"]) == expected[
            row["doc_id"], source_text
        ]
        assert row["n_removed"] or row["text"] == source_text
        for span in reversed(row["removed"]):
            source_text = source_text[: span["start"]] + source_text[span["end"] :]
        assert solid(source_text) == deduped_text


def test_preserves_line_breaks_and_does_not_truncate_long_texts(spark):
    passage = " ".join(f'"{random_text(n, 8)}."' for n in range(3))
    cjk_text = "这是一个足够长的句子可以算作重复。" * 2 + "这是另一个同样很长的句子。"
    long_text = " ".join(f"Sentence number {n} is its own." for n in range(80_000))
    cases = {
        f"{passage}\n{cjk_text}": f"{passage}\n{cjk_text}",
        f"Before. {passage} After.": "Before. After.",
        f"Above. {passage}\nBelow.": "Above.\nBelow.",
        f"{passage} Rest.": "Rest.",
        f"{long_text}\n{passage}": long_text,
        f"开头。{cjk_text}结尾。": "开头。结尾。",
        passage: "",
    }
    actual = check_passthrough_and_collect(
        remove_repeated_passages(documents(spark, enumerate(cases)))
    )
    assert {row["doc_id"]: row["text"] for row in actual} == dict(
        enumerate(cases.values())
    )


def test_removes_three_repeated_sentences_regardless_of_length(spark):
    short_passage = "The shop is shut. It opens on Monday. Please call again."
    tiny_passage = "Stop. Look. Listen."
    cases = {
        f"{short_passage} {tiny_passage}": f"{short_passage} {tiny_passage}",
        f"Before. {short_passage} After.": "Before. After.",
        f"Above. {tiny_passage} Below.": "Above. Below.",
        "Stop. Look. Two are too few.": "Stop. Look. Two are too few.",
    }
    actual = check_passthrough_and_collect(
        remove_repeated_passages(documents(spark, enumerate(cases)))
    )
    assert {row["doc_id"]: row["text"] for row in actual} == dict(
        enumerate(cases.values())
    )


def test_treats_duplicate_rows_as_one_document_without_partition_skew(spark, at_scale):
    passage = f"{random_text(1, 30)}."
    docs = documents(spark, [(1, passage), *[(2, f"{passage} Own.")] * 600])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        deduped_df = remove_repeated_passages(docs).withColumn(
            "task", spark_partition_id()
        )
        actual = check_passthrough_and_collect(deduped_df)
    assert Counter(row["text"] for row in actual) == {passage: 1, "Own.": 600}
    assert max(Counter(row["task"] for row in actual).values()) <= 200


def test_empty_input_returns_no_rows(spark):
    assert (
        check_passthrough_and_collect(remove_repeated_passages(documents(spark, [])))
        == []
    )
