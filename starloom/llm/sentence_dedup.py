"""Passage deduplication using sliding spans of sentences (based on Raffel et al., 2020).

Every span is hashed, and a single corpus-wide aggregation selects the first occurrence of each
hash. Only first occurrences are joined back to their documents, where every other span must be a
duplicate. A span shared by a third of the corpus therefore costs just one shuffled row per task in
the aggregation and a single row in the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from starloom.llm.arrays import (
    offsets_to_parent_indices,
    mark_run_starts,
    from_list_array,
)
from starloom.llm.documents import (
    apply_findings,
    document_key,
    make_text_udf,
    text_slices,
)
from starloom.llm.words import NON_WHITESPACE, Words, encode_utf8

_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")

# These end a sentence without a space. Each maps to ASCII padded to the same byte length.
_FULLWIDTH_TERMINATORS = {
    "。".encode(): b".  ",
    "！".encode(): b"!  ",
    "？".encode(): b"?  ",
}

_SPAN_SCHEMA = "high long, low long, id long, tag long, span int"
_RANGE_SCHEMA = "struct<start:long,end:long>"
_REWRITE_SCHEMA = (
    f"text string, n_sentences long, n_removed long, removed array<{_RANGE_SCHEMA}>"
)


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds that a run of sentences must meet to be deduplicated.

    A run qualifies if it has at least `sentences` sentences and `min_bytes` non-whitespace bytes.
    A run of at least `long_bytes` always qualifies, which catches passages of one or two long
    sentences. By default, any run of `sentences` sentences qualifies. Raise `min_bytes` for texts
    such as source code, where a few short lines can repeat by chance.
    """

    sentences: int = 3
    min_bytes: int = 1
    long_bytes: int = 120

    def __post_init__(self):
        if min(self.sentences, self.min_bytes, self.long_bytes) < 1:
            raise ValueError(f"all lengths must be positive: {self}")

    def shortest_ends(self, offsets: np.ndarray) -> np.ndarray:
        """Return where the shortest qualifying run from each sentence ends (out of range if none)."""
        min_ends = np.searchsorted(offsets, offsets[:-1] + self.min_bytes)
        long_ends = np.searchsorted(offsets, offsets[:-1] + self.long_bytes)
        return np.minimum(
            np.maximum(np.arange(len(min_ends)) + self.sentences, min_ends), long_ends
        )


class _Sentences:
    """Sentence boundaries and candidate spans for a batch of texts.

    The spans are the shortest qualifying runs that start or end at each sentence. Together they
    cover every longer run, so no other runs need to be hashed.
    """

    def __init__(self, texts: list[bytes], rule: SpanRule):
        for fullwidth, replacement in _FULLWIDTH_TERMINATORS.items():
            texts = [text.replace(fullwidth, replacement) for text in texts]
        self.words = words = Words(texts, NON_WHITESPACE)
        source = np.frombuffer(words.source, np.uint8)
        last_byte_idx = words.ends - 1
        ends_sentence = np.isin(
            source[
                last_byte_idx - np.isin(source[last_byte_idx], _CLOSING_PUNCTUATION)
            ],
            _TERMINATORS,
        )
        line_end_words = (
            np.searchsorted(words.ends, np.flatnonzero(source == ord("\n")), "right")
            - 1
        )
        ends_sentence[line_end_words[line_end_words >= 0]] = True

        self.first_words = np.append(0, np.flatnonzero(ends_sentence) + 1)
        self.bounds = np.searchsorted(self.first_words, words.bounds)
        self.text_of = offsets_to_parent_indices(self.bounds)
        self._offsets = words.offsets[self.first_words]
        self.span_starts, self.span_ends = self._spans(rule)
        self.span_bounds = np.searchsorted(self.span_starts, self.bounds)

    def _spans(self, rule: SpanRule) -> tuple[np.ndarray, np.ndarray]:
        n_sentences = len(self.text_of)
        sentence_idx = np.arange(len(self.text_of))
        starts = np.append(
            sentence_idx, n_sentences - rule.shortest_ends(-self._offsets[::-1])[::-1]
        )
        ends = np.append(rule.shortest_ends(self._offsets), sentence_idx + 1)
        text_idx = np.tile(self.text_of, 2)
        in_bounds = (starts >= self.bounds[text_idx]) & (
            ends <= self.bounds[text_idx + 1]
        )
        span_keys = np.sort((starts * (n_sentences + 1) + ends)[in_bounds])
        return np.divmod(span_keys[mark_run_starts(span_keys)], n_sentences + 1)

    def span_hashes(self) -> np.ndarray:
        """Return the 128-bit span hashes as two rows, one for each 64-bit half."""
        packed = self.words.packed.tobytes()
        starts, ends = (
            self._offsets[idx].tolist() for idx in (self.span_starts, self.span_ends)
        )
        digests = [
            xxhash.xxh3_128_digest(packed[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]
        return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T

    def covered_by(self, span_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the sentences covered by at least one selected span."""
        start_counts, end_counts = (
            np.bincount(endpoints[span_mask], minlength=len(self.first_words))
            for endpoints in (self.span_starts, self.span_ends)
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0

    def stretches(self, sentence_mask: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start byte, end byte) per contiguous run of selected sentences."""
        sentence_idx = np.flatnonzero(sentence_mask)
        is_run_start = mark_run_starts(
            sentence_idx - np.arange(len(sentence_idx)), self.text_of[sentence_idx]
        )
        first = sentence_idx[is_run_start]
        last = sentence_idx[np.roll(is_run_start, -1)]
        text_idx = self.text_of[first]
        text_offsets = self.words.text_offsets[text_idx]
        starts = self.words.starts[self.first_words[first]] - text_offsets
        ends = self.words.ends[self.first_words[last + 1] - 1] - text_offsets
        return zip(text_idx.tolist(), starts.tolist(), ends.tolist(), strict=True)


def remove_repeated_passages(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate runs of sentences that satisfy `rule`, keeping the first occurrence.

    A sentence ends at a line feed, or at `.`, `!` or `?` followed by whitespace, optionally with
    one closing quote or bracket in between. Comparison ignores whitespace and ASCII case. The
    first occurrence is the earliest one in the document with the lowest `doc_id`.

    Replaces `text` and adds `n_sentences`, `n_removed` (a sentence count) and `removed` (code point
    ranges in the original text). All rows are kept, even if their text becomes empty. Null text
    stays null and, like empty text, has no sentences. Long texts are never truncated. Rows with
    the same id and text are treated as one document and get the same result. Null ids sort last,
    and ties on id are broken by a hash of the text. Other columns are preserved unless they share
    a name with an output column. Empty input produces empty output.
    """
    spans_df = docs.select(document_key(), "text").mapInArrow(
        partial(_hash_spans, rule), _SPAN_SCHEMA
    )
    first_spans_df = (
        spans_df.groupBy("high", "low")
        .agg(F.min(struct("id", "tag", "span")).alias("first"))
        .select(struct("first.id", "first.tag").alias("doc"), "first.span")
        .repartition("doc")
        .groupBy("doc")
        .agg(collect_list("span").alias("firsts"))
    )
    rewrite_udf = make_text_udf(partial(_rewrite_batch, rule), _REWRITE_SCHEMA)
    return apply_findings(
        docs, first_spans_df, lambda first_spans: rewrite_udf("text", first_spans)
    )


def _hash_spans(
    rule: SpanRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            sentences = _Sentences(encode_utf8(batch["text"][row_slice]), rule)
            text_idx = offsets_to_parent_indices(sentences.span_bounds)
            span_idx = (
                np.arange(len(text_idx)) - sentences.span_bounds[text_idx]
            ).astype(np.int32)
            columns = [
                *sentences.span_hashes(),
                *batch["doc"][row_slice].take(text_idx).flatten(),
                span_idx,
            ]
            yield pa.record_batch(columns, ["high", "low", "id", "tag", "span"])


def _rewrite_batch(rule: SpanRule, texts: pa.Array, firsts: pa.Array) -> list[tuple]:
    contents = encode_utf8(texts)
    sentences = _Sentences(contents, rule)
    offsets, first_spans = from_list_array(firsts)
    is_duplicate = np.ones(len(sentences.span_starts), bool)
    is_duplicate[
        sentences.span_bounds[offsets_to_parent_indices(offsets)] + first_spans
    ] = False
    is_removed = sentences.covered_by(is_duplicate)

    removed_ranges: list[list[tuple[int, int]]] = [[] for _ in contents]
    for text_idx, start, end in sentences.stretches(is_removed):
        ends_fullwidth = contents[text_idx][end - 1 : end + 2] in _FULLWIDTH_TERMINATORS
        removed_ranges[text_idx].append((start, end + 2 * ends_fullwidth))
    sentence_counts = np.diff(sentences.bounds).tolist()
    removed_counts = np.bincount(
        sentences.text_of[is_removed], minlength=len(texts)
    ).tolist()
    rows = zip(
        texts.is_valid().to_pylist(),
        contents,
        removed_ranges,
        sentence_counts,
        removed_counts,
        strict=True,
    )
    return [
        (
            _remove_ranges(content, ranges) if is_valid else None,
            n_sentences,
            n_removed,
            _to_code_point_offsets(content, ranges),
        )
        for is_valid, content, ranges, n_sentences, n_removed in rows
    ]


def _remove_ranges(content: bytes, byte_ranges: list[tuple[int, int]]) -> str:
    """Remove byte ranges, leaving one separator for each and never merging separate lines."""
    segments, position = [], 0
    for start, end in byte_ranges:
        segment = content[position:start]
        position = end
        while content[position : position + 1].isspace():
            position += 1
        stripped = segment.rstrip()
        if not stripped or position == len(content):
            segment = stripped
        elif b"\n" in content[start:position] and b"\n" not in segment[len(stripped) :]:
            segment = stripped + b"\n"
        segments.append(segment)
    return b"".join([*segments, content[position:]]).decode(errors="replace")


def _to_code_point_offsets(
    content: bytes, byte_ranges: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    char_ranges, byte_offset, char_offset = [], 0, 0
    for start, end in byte_ranges:
        char_start = char_offset + len(
            content[byte_offset:start].decode(errors="replace")
        )
        byte_offset = end
        char_offset = char_start + len(content[start:end].decode(errors="replace"))
        char_ranges.append((char_start, char_offset))
    return char_ranges
