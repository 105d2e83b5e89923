"""Per-section and per-field token counts that sum to the document's total.

Tokens can merge across boundaries, so encoding sections separately would not produce the tokens a
model sees. Instead, each document is encoded once and the tokens' character spans are joined to
the section spans. A token that overlaps multiple sections is allocated by one of these rules:

* `majority`: to the section containing most of its characters; ties go to the earliest section.
* `first`, `last`: to the section containing its first or last character.
* `proportional`: to each section in proportion to the overlap, so counts may be fractional.

Both sides of this interval join come from the same row and are sorted, so it needs no shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    transform,
)

from starloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    records,
    mark_run_starts,
    from_list_array,
)
from starloom.llm.documents import broadcast_model, make_text_udf, with_struct_fields
from starloom.llm.vocabularies import Tokenizer, load_tokenizer

ALLOCATION_RULES = ("majority", "first", "last", "proportional")

# Matches a line and its trailing line breaks.
PARAGRAPH_PATTERN = r"[^\n]*\n+|[^\n]+"

_SECTION_SCHEMA = "struct<start:long,end:long,tokens:double>"
_COUNTS_SCHEMA = f"n_tokens long, n_crossing long, sections array<{_SECTION_SCHEMA}>"


def count_section_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    section_pattern: str = PARAGRAPH_PATTERN,
    rule: str = "majority",
) -> DataFrame:
    """Count the tokens in each `text`, both in total and per match of `section_pattern`.

    Adds `n_tokens`, `n_crossing` (tokens that overlap multiple sections) and `sections`, each with
    `start` and `end` code point offsets and a `tokens` count. Text between matches forms its own
    sections, so the section counts always sum to `n_tokens`.

    Null or empty text has no tokens and no sections. Long texts are never truncated. Rows are
    counted independently, including duplicates. Other columns are preserved unless they share a
    name with an output column. Empty input produces empty output.
    """
    section_or_gap_pattern = (
        f"(?:{section_pattern})|(?s:.+?)(?=(?:{section_pattern})|\\z)"
    )
    sections = regexp_extract_all(
        make_valid_utf8("text"), lit(section_or_gap_pattern), 0
    )
    return _with_token_counts(docs, col("text"), sections, tokenizer_path, rule)


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    tokenizer_path: str,
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Count tokens as in `count_section_tokens`, over `fields` concatenated with `separator`.

    Each field forms one section, in order, including its trailing separator. Null fields are
    treated as empty strings.
    """
    values = [
        make_valid_utf8(coalesce(df[name].cast("string"), lit(""))) for name in fields
    ]
    sections = array(
        *(concat(value, lit(separator)) for value in values[:-1]), values[-1]
    )
    return _with_token_counts(
        df, array_join(sections, ""), sections, tokenizer_path, rule
    )


def _with_token_counts(
    df: DataFrame, text: Column, sections: Column, tokenizer_path: str, rule: str
) -> DataFrame:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}, not {rule!r}")
    tokenizer = broadcast_model(df.sparkSession, load_tokenizer(tokenizer_path))
    count_udf = make_text_udf(
        lambda *batch: _count_batch_tokens(tokenizer.value, rule, *batch),
        _COUNTS_SCHEMA,
    )
    return with_struct_fields(
        df, count_udf(make_valid_utf8(text), transform(sections, length))
    )


def _count_batch_tokens(
    tokenizer: Tokenizer, rule: str, texts: pa.Array, section_lengths: pa.Array
) -> pa.Array:
    offsets, lengths = from_list_array(section_lengths)
    ends = np.zeros(len(lengths), np.int64)
    token_counts = np.zeros(len(lengths))
    n_tokens, n_crossing = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(texts.to_pylist()):
        if text:
            section_slice = slice(offsets[row], offsets[row + 1])
            boundaries = lengths_to_offsets(lengths[section_slice])
            spans = tokenizer.spans(text)
            ends[section_slice], n_tokens[row] = boundaries[1:], len(spans[0])
            token_counts[section_slice], n_crossing[row] = _allocate_tokens(
                *spans, boundaries, rule
            )
    sections = to_list_array(
        offsets, records(start=ends - lengths, end=ends, tokens=token_counts)
    )
    return records(n_tokens=n_tokens, n_crossing=n_crossing, sections=sections)


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, int]:
    """Return the token count per section and the number of tokens that cross a section boundary.

    A zero-width token, such as a word-start marker, is assigned to the next character's section.
    """
    inner_boundaries = boundaries[1:-1]
    first_section = np.searchsorted(inner_boundaries, starts, "right")
    is_crossing = ends > boundaries[first_section + 1]
    token_counts = np.bincount(
        first_section[~is_crossing], minlength=len(boundaries) - 1
    ).astype(float)
    if not is_crossing.any():
        return token_counts, 0

    starts = starts[is_crossing]
    ends = ends[is_crossing]
    first_section = first_section[is_crossing]
    sections_per_token = (
        np.searchsorted(inner_boundaries, ends - 1, "right") - first_section + 1
    )
    token_idx = np.repeat(np.arange(len(first_section)), sections_per_token)
    section_idx = concat_ranges(first_section, sections_per_token)
    section_starts = boundaries[section_idx]
    section_ends = boundaries[section_idx + 1]
    overlap = np.minimum(ends[token_idx], section_ends) - np.maximum(
        starts[token_idx], section_starts
    )
    if rule == "proportional":
        np.add.at(token_counts, section_idx, overlap / (ends - starts)[token_idx])
    else:
        sort_key = {"majority": -overlap, "first": section_idx, "last": -section_idx}[
            rule
        ]
        np.add.at(
            token_counts,
            section_idx[np.lexsort((sort_key, token_idx))][mark_run_starts(token_idx)],
            1,
        )
    return token_counts, len(first_section)
