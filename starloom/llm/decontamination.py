"""Benchmark decontamination with suffix arrays over the training text (Lee et al., 2022).

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary
searches it for every suffix of every benchmark item. Words are compared by exact ids, not by
hashes. Documents never span shards, so the corpus is read once and never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from starloom.llm.arrays import to_list_array, concat_ranges, records, mark_run_starts
from starloom.llm.documents import (
    apply_findings,
    bind,
    broadcast_model,
    document_key,
    make_text_udf,
    unique_column_name,
    with_struct_fields,
)
from starloom.llm.words import ALPHANUMERIC, Words, encode_utf8
from starloom.operators.grouping import union_all
from starloom.operators.joins import measure
from starloom.operators.lineage import checkpoint

# Approximate size of each broadcast benchmark block; larger benchmarks take multiple passes.
BLOCK_BYTES = 16 * 1024 * 1024
SHARD_BYTES = 4 * 1024 * 1024

_SEARCH_RESULT_SCHEMA = (
    "n_words long, matches array<struct<start:long,length:long,item_id:string>>"
)


class SuffixArray:
    """Suffix array over a sequence of non-negative ids that ends with a unique sentinel."""

    def __init__(self, sequence: np.ndarray):
        self._sequence = sequence
        self.order = self._sorted(sequence)

    @staticmethod
    def _sorted(sequence: np.ndarray) -> np.ndarray:
        """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane)."""
        size = len(sequence)
        order = np.arange(size)
        tied = np.arange(size)
        rank = sequence.copy()
        step = 1
        radix = max(size, int(sequence.max(initial=0)) + 1)
        while len(tied):
            suffixes = order[tied]
            keys = rank[suffixes] * radix + rank.take(suffixes + step, mode="clip")
            key_order = np.argsort(keys)
            order[tied] = suffixes = suffixes[key_order]
            run_starts = mark_run_starts(keys[key_order])
            rank[suffixes] = np.maximum.accumulate(tied * run_starts)
            tied = tied[~(run_starts & np.roll(run_starts, -1))]
            step = step * 2
        return order

    def starting_with(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of suffixes that start with each id."""
        first_ids = self._sequence[self.order]
        return np.searchsorted(first_ids, ids), np.searchsorted(first_ids, ids, "right")

    def narrowed(
        self, low: np.ndarray, high: np.ndarray, depth: int, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow ranges with a common prefix of length `depth` to suffixes continuing with `ids`."""
        low = self._bisect(low, high, depth, ids)
        return low, self._bisect(low, high, depth, ids + 1)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, ids: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below = self._sequence[self.order[middle] + depth] < ids[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        return low


@dataclass(frozen=True)
class _Benchmark:
    """A block of benchmark items encoded as one sequence of word ids, with -1 after each item."""

    item_ids: pa.Array
    vocabulary: pa.Array
    sequence: np.ndarray
    item_at: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Benchmark":
        words = Words(encode_utf8(items["text"]), ALPHANUMERIC)
        return cls(
            items["item_id"].combine_chunks(),
            words.vocabulary,
            np.insert(words.ids, words.bounds[1:], -1),
            np.repeat(np.arange(len(items), dtype=np.int32), words.counts + 1),
            np.minimum(words.counts, window),
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count and maximal matches for each text in a shard."""
        words = Words(encode_utf8(texts), ALPHANUMERIC)
        separators = len(words.vocabulary) + np.arange(len(texts))
        suffix_array = SuffixArray(
            np.insert(words.ids.astype(np.int64), words.bounds[1:], separators)
        )
        shard_word_ids = (
            pc.index_in(self.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
        )
        query_ids = np.append(shard_word_ids, -1)[self.sequence]
        item, start, length = _filter_maximal_matches(
            *self._longest_matches(suffix_array, query_ids)
        )

        text_starts = words.bounds + np.arange(len(words.bounds))
        offsets = np.searchsorted(start, text_starts)
        start -= np.repeat(text_starts[:-1], np.diff(offsets))
        matches = records(start=start, length=length, item_id=self.item_ids.take(item))
        return records(n_words=words.counts, matches=to_list_array(offsets, matches))

    def _longest_matches(
        self, suffix_array: SuffixArray, query_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the item, shard position and length of matches at least one window long.

        Each benchmark suffix narrows its range of shard suffixes one word at a time. A suffix is
        pruned when all its occurrences continue those of the previous suffix, which cover them.
        """
        suffix, depth = np.arange(len(query_ids)), 1
        low, high = suffix_array.starting_with(query_ids)
        active = low < high
        matched_ranges = [np.empty((4, 0), np.int64)]
        while active.any():
            suffix = suffix[active]
            low = low[active]
            high = high[active]
            item = self.item_at[suffix]
            occurrences = high - low
            is_match = self.windows[item] <= depth
            _, unique_indices = np.unique(
                (low * len(self.windows) + item)[is_match], return_index=True
            )
            ranges = np.array([item, low, high, np.full_like(low, depth)])
            matched_ranges.append(ranges[:, is_match][:, unique_indices])

            low, high = suffix_array.narrowed(
                low, high, depth, query_ids[suffix + depth]
            )
            is_covered = (np.diff(suffix) == 1) & ((high - low)[:-1] == occurrences[1:])
            active = (low < high) & ~(is_match & np.append(False, is_covered))
            depth += 1
        item, rank, length = _max_depth_per_rank(
            *np.hstack(matched_ranges), len(suffix_array.order)
        )
        return item, suffix_array.order[rank], length


def _max_depth_per_rank(
    item: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    depth: np.ndarray,
    n_suffixes: int,
) -> tuple[np.ndarray, ...]:
    """Return each covered item and suffix rank, with the maximum depth of any range containing it.

    Ranges must be sorted by depth, each nested in a range whose depth is one word less.
    """
    low = item * n_suffixes + low
    high = item * n_suffixes + high
    order = np.argsort(low, kind="stable")
    low = low[order]
    high = high[order]
    depth = depth[order]
    outermost = mark_run_starts(np.maximum.accumulate(high))
    widths = (high - low)[outermost]
    positions = concat_ranges(low[outermost], widths)
    range_counts = np.searchsorted(low, positions, "right") - np.searchsorted(
        np.sort(high), positions, "right"
    )
    return (
        *np.divmod(positions, n_suffixes),
        np.repeat(depth[outermost], widths) + range_counts - 1,
    )


def _filter_maximal_matches(
    item: np.ndarray, start: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return matches not contained in another match of the same item, sorted by position."""
    order = np.lexsort((start, item))
    ends = (start + length + item * ((start + length).max(initial=0) + 1))[order]
    maximal = order[mark_run_starts(np.maximum.accumulate(ends))]
    maximal = maximal[np.argsort(start[maximal], kind="stable")]
    return item[maximal], start[maximal], length[maximal]


def _search_benchmark_block(items: DataFrame, window: int) -> Column:
    block = broadcast_model(items.sparkSession, _Benchmark.of(items.toArrow(), window))
    return make_text_udf(
        lambda texts: block.value.search(texts), _SEARCH_RESULT_SCHEMA, SHARD_BYTES
    )("text")


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
    summarize: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the fields of `summarize(n_words, matches)`, searching the benchmark block by block."""
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    items = measure(benchmark.select(col("item_id").cast("string"), "text").distinct())
    n_blocks = max(1, ceil(items.byte_size / block_bytes))
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    final_block, *other_blocks = (
        items.rows.filter(block_id == i) for i in range(n_blocks)
    )
    if not other_blocks:
        search_result = _search_benchmark_block(final_block, window)
        return with_struct_fields(
            docs,
            bind(
                search_result,
                lambda result: summarize(result["n_words"], result["matches"]),
            ),
        )

    def find_block_matches(block_items: DataFrame) -> DataFrame:
        searched = docs.select(
            document_key(), _search_benchmark_block(block_items, window).alias("found")
        )
        return checkpoint(
            searched.select("doc", explode("found.matches").alias("match"))
        )

    def merge_final_block(prior_matches: Column) -> Column:
        prior_matches = coalesce(prior_matches, array())
        return bind(
            _search_benchmark_block(final_block, window),
            lambda result: summarize(
                result["n_words"], concat(result["matches"], prior_matches)
            ),
        )

    matches_by_doc = union_all(map(find_block_matches, other_blocks)).groupBy("doc")
    return apply_findings(
        docs,
        matches_by_doc.agg(collect_set("match").alias("matches")),
        merge_final_block,
    )


def _summarize_matches(n_words: Column, matches: Column) -> Column:
    def accumulate_coverage(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        added_words = end - greatest(acc["end"], match["start"])
        return struct(end.alias("end"), (acc["words"] + added_words).alias("words"))

    sorted_matches = sort_array(matches)
    initial = struct(*(lit(0).cast("long").alias(name) for name in ("end", "words")))
    return struct(
        n_words.alias("n_words"),
        aggregate(sorted_matches, initial, accumulate_coverage)["words"].alias("n_hit"),
        coalesce(array_max(matches["length"]), lit(0)).alias("longest_match"),
        sort_array(array_distinct(array_compact(matches["item_id"]))).alias("item_ids"),
        sorted_matches.alias("matches"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find spans of each `text` that match an item in `benchmark` (columns `item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    is at least `window` consecutive words of an item, or the entire item if it is shorter. Adds
    `n_words`, `n_hit` (the number of words covered by any match), `longest_match`, the sorted
    `item_ids` as strings, and the maximal `matches`, each with a zero-based `start` word offset,
    `length` and `item_id`.

    Null or empty document and item texts have no words. Texts are never truncated. Each document
    row is evaluated independently, including duplicates. Benchmark items are deduplicated; an item
    with a null id can match but is omitted from `item_ids`. Other columns are preserved unless an
    output column has the same name. An empty benchmark matches nothing, and empty `docs` produces
    an empty result.
    """
    return _with_matches(docs, benchmark, window, block_bytes, _summarize_matches)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the unmodified rows for which `find_contamination` finds no match."""
    clean_col = unique_column_name(docs, "clean")

    def flag_clean(_: Column, matches: Column) -> Column:
        return struct((F.size(matches) == 0).alias(clean_col))

    return (
        _with_matches(docs, benchmark, window, block_bytes, flag_clean)
        .filter(clean_col)
        .drop(clean_col)
    )
