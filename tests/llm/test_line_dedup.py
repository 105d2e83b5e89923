"""Test line deduplication against a brute-force comparison of each position with all earlier ones."""

import random
from collections import Counter

import pytest

from starloom.llm import suffixes
from starloom.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_in_corpus_order,
    check_passthrough_and_collect,
)


def common_prefix_length(left, right):
    min_length = min(len(left), len(right))
    return next((n for n in range(min_length) if left[n] != right[n]), min_length)


def brute_force_line_dedup(sorted_rows, min_lines, min_chars, min_copies):
    line_counts = Counter(
        line for _, text in sorted_rows if text for line in text.split("\n")
    )
    boilerplate = {
        line for line in line_counts if line_counts[line] >= min_copies and line.strip()
    }
    seen_suffixes, results = [], {}
    for doc_id, text in sorted_rows:
        lines = text.split("\n") if text else []
        runs, removed_indices, max_end = [], set(), 0
        for start in range(len(lines)):
            suffix = lines[start:]
            length = max(
                (common_prefix_length(suffix, other) for other in seen_suffixes),
                default=0,
            )
            seen_suffixes.append(suffix)
            is_maximal = start + length > max_end
            max_end = max(max_end, start + length)
            n_chars = sum(len(line.strip()) for line in suffix[:length])
            if not (is_maximal and n_chars >= min_chars):
                length = next(
                    (n for n in range(length) if suffix[n] not in boilerplate), length
                )
            if length >= min_lines and start + length - 1 not in removed_indices:
                runs.append({"start": start, "length": length})
                removed_indices.update(range(start, start + length))
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            None if text is None else deduped_text,
            len(lines),
            len(removed_indices),
            runs,
        )
    return results


@pytest.mark.parametrize(
    "min_copies", [100, 10**6], ids=["some_boilerplate", "no_boilerplate"]
)
def test_removed_runs_match_brute_force(spark, at_scale, monkeypatch, min_copies):
    monkeypatch.setattr(suffixes, "_BLOCKS_PER_MERGE", 8)
    rng = random.Random(1)
    lines = ["hot"] * 5 + ["b", "b", "cé", "", " dd "]
    rows = [
        (
            n,
            "\n".join(
                rng.choice([*lines, f"only {rng.random()}"]) for _ in range(n % 15)
            ),
        )
        for n in range(70)
    ]
    rows += [(100 + n, rows[14][1]) for n in range(12)]
    rows += [
        (200, "\n".join(["hot"] * 16)),
        (None, rows[13][1]),
        (13, rows[28][1]),
        *EDGE_CASE_ROWS,
    ]
    thresholds = {"min_lines": 2, "min_chars": 4, "min_copies": min_copies}
    expected = brute_force_line_dedup(sort_in_corpus_order(spark, rows), **thresholds)

    docs = documents(spark, rows)
    actual = check_passthrough_and_collect(
        remove_repeated_lines(docs.withColumn("old", docs.text), **thresholds)
    )
    assert len(actual) == len(rows)
    for row in actual:
        result = row["text"], row["n_lines"], row["n_removed"], row["runs"]
        assert result == expected[row["doc_id"], row["old"]]


def test_removes_short_lines_only_in_long_runs_without_truncating_long_texts(spark):
    notice = "This notice is long enough to count as a repeat by itself."
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    rows = [
        (1, f"{notice}\n}}\nfirst"),
        (2, "}\nsecond"),
        (3, f"{long_text}\n{notice}\n}}"),
    ]
    rows.append((4, notice))
    actual = check_passthrough_and_collect(
        remove_repeated_lines(documents(spark, rows))
    )
    assert {row["doc_id"]: row["text"] for row in actual} == dict(rows) | {
        3: long_text,
        4: "",
    }


def test_keeps_short_boilerplate_footer_only_in_first_document(spark):
    footer = "All rights reserved."
    bodies = {
        n: f"head {n}\n\n}}\nbody {n}" + "\nrare" * (n in (3, 4)) for n in range(60)
    }
    rows = [(n, f"{body}\n{footer}") for n, body in bodies.items()]
    actual = check_passthrough_and_collect(
        remove_repeated_lines(documents(spark, rows))
    )
    assert {row["doc_id"]: row["text"] for row in actual} == bodies | dict(rows[:1])


def test_empty_input_returns_no_rows(spark):
    assert (
        check_passthrough_and_collect(remove_repeated_lines(documents(spark, []))) == []
    )
