"""Deduplicate repeated runs of lines using a suffix array over the corpus's line ids.

A line's id is its 128-bit hash. Unique lines cannot be part of a repeat, so they only split
documents into segments of duplicate lines, and only the suffixes of those segments are sorted.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    make_valid_utf8,
    md5,
    posexplode,
    row_number,
    split,
    struct,
    transform,
    unhex,
)

from starloom.llm.documents import apply_findings, document_key, make_text_udf
from starloom.llm.suffixes import find_longest_previous_matches
from starloom.operators.joins import lookup
from starloom.operators.lineage import checkpoint

_REWRITE_SCHEMA = "text string, n_lines long, n_removed long, runs array<struct<start:long,length:long>>"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 40, min_copies: int = 5
) -> DataFrame:
    """Remove each maximal run of lines that occurred earlier, if it is long enough or boilerplate.

    Lines are split on line feeds and compared exactly. A run must have at least `min_lines` lines
    and `min_chars` characters, excluding each line's leading and trailing whitespace. Boilerplate
    (lines with a letter or digit that occur at least `min_copies` times in the corpus) is exempt
    from `min_chars`. Rare short lines, blank lines and `}` are therefore removed only as part of a
    longer run. The earliest copy in the lowest `doc_id` is kept, so a line's first occurrence is
    never removed.

    Overwrites `text` and adds `n_lines`, `n_removed` and the removed `runs`, each with a zero-based
    `start` line and a `length`; runs may overlap. No rows are dropped: the text is empty if all its
    lines are removed. Null texts stay null and, like empty texts, have no lines. Texts are never
    truncated. Rows with the same id and text are treated as one document and get the same result.
    Null ids sort last, and ties on id are broken by text hash. Other columns are preserved unless
    an output column has the same name. Empty input returns an empty DataFrame.
    """
    lines = _explode_lines(docs)
    repeats = find_longest_previous_matches(_find_duplicate_line_segments(lines))
    frequent_symbols = (
        lines.groupBy("symbol").count().filter(col("count") >= min_copies)
    )
    frequent_lines = lookup(
        lines, frequent_symbols.select("symbol"), "symbol", "left_semi"
    )
    matches = repeats.select(
        "doc", array("position", "length").alias("repeats")
    ).unionByName(
        frequent_lines.select("doc", col("position").alias("frequent")),
        allowMissingColumns=True,
    )
    agg_exprs = (collect_list(name).alias(name) for name in ("repeats", "frequent"))
    findings = matches.groupBy("doc").agg(struct(*agg_exprs))
    rewrite_udf = make_text_udf(
        partial(_rewrite_batch, min_lines, min_chars), _REWRITE_SCHEMA
    )
    text = make_valid_utf8("text")
    return apply_findings(
        docs,
        findings,
        lambda finding: rewrite_udf(text, finding["repeats"], finding["frequent"]),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Explode documents to one row per line, with its `position` and its hash as `symbol`."""
    line_hashes = transform(split("text", "\n"), lambda line: unhex(md5(line)))
    hashed_docs = docs.filter(col("text") != "").select(
        document_key(), line_hashes.alias("ids")
    )
    sequences = checkpoint(hashed_docs.dropDuplicates(["doc"]))
    return sequences.select("doc", posexplode("ids").alias("position", "symbol"))


def _find_duplicate_line_segments(lines: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, with the bounds of their contiguous segment.

    Uses an anti-join against the unique lines to avoid joining on frequent lines (hot keys).
    """
    unique_lines = (
        lines.groupBy("symbol")
        .agg(
            count("*").alias("count"),
            struct(F.min("doc.id").alias("id"), F.min("doc.tag").alias("tag")).alias(
                "doc"
            ),
            F.min("position").alias("position"),
        )
        .filter(col("count") == 1)
    )
    doc_window = Window.partitionBy("doc").orderBy("position")
    segment_window = Window.partitionBy("doc", "skipped")
    return (
        lines.join(unique_lines, ["doc", "position"], "left_anti")
        .withColumn("skipped", col("position") - row_number().over(doc_window))
        .select(
            *lines.columns,
            F.min("position").over(segment_window).alias("start"),
            (F.max("position").over(segment_window) + 1).alias("end"),
        )
    )


def _rewrite_batch(
    min_lines: int,
    min_chars: int,
    texts: pa.Array,
    repeats: pa.Array,
    frequent: pa.Array,
) -> list[tuple]:
    rows = zip(
        texts.to_pylist(), repeats.to_pylist(), frequent.to_pylist(), strict=True
    )
    return [
        _remove_runs(
            text,
            doc_repeats or [],
            sorted(frequent_positions or []),
            min_lines,
            min_chars,
        )
        for text, doc_repeats, frequent_positions in rows
    ]


def _find_candidate_runs(
    lines: list[str], repeats: list[list[int]], frequent: list[int], min_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, length) for maximal runs meeting `min_chars` and boilerplate in shorter ones."""
    char_offsets = list(accumulate((len(line.strip()) for line in lines), initial=0))
    boilerplate = [pos for pos in frequent if any(map(str.isalnum, lines[pos]))]
    max_end = 0
    for start, length in sorted(repeats):
        end = start + length
        if end <= max_end:
            continue
        max_end = end
        if char_offsets[end] - char_offsets[start] >= min_chars:
            yield start, length
        else:
            run_boilerplate = boilerplate[
                bisect_left(boilerplate, start) : bisect_left(boilerplate, end)
            ]
            for _, consecutive in groupby(
                enumerate(run_boilerplate), lambda pair: pair[1] - pair[0]
            ):
                positions = [pos for _, pos in consecutive]
                yield positions[0], len(positions)


def _remove_runs(
    text: str | None,
    repeats: list[list[int]],
    frequent: list[int],
    min_lines: int,
    min_chars: int,
) -> tuple:
    lines = text.split("\n") if text else []
    candidates = _find_candidate_runs(lines, repeats, frequent, min_chars)
    runs, kept_lines, max_end = [], [], 0
    for start, length in sorted(candidates, key=lambda run: (run[0], -run[1])):
        end = start + length
        if end > max_end and length >= min_lines:
            runs.append((start, length))
            kept_lines += lines[max_end:start]
            max_end = end
    kept_lines += lines[max_end:]
    return (
        "\n".join(kept_lines) if runs else text,
        len(lines),
        len(lines) - len(kept_lines),
        runs,
    )
