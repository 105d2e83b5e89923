"""Word shingles for a corpus, with their document frequencies over distinct texts.

There is nearly one shingle per word, far too many to shuffle as individual rows, so they are
shuffled as packed arrays. They are first bucketed by shingle for counting, and those that occur in
more than one text are then bucketed by text. The number of buckets scales with the corpus size.

A shingle is identified by its bucket plus 48 bits of its hash. The output sets keep only those 48
bits, so two sets of 1,000 shingles have a 4e-9 probability of a collision inflating their overlap.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, count, desc, least, lit, xxhash64

from starloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mark_run_starts,
)
from starloom.llm.documents import text_slices, uniform
from starloom.llm.words import NON_WHITESPACE, Words, hash_bytes, encode_utf8
from starloom.session import rows_per_task, shuffle_partitions

# Approximate amount of input text per shingle-counting bucket.
BUCKET_BYTES = 8 * 1024 * 1024

# Cap on broadcast frequent shingles. Any other accounts for under a millionth of all occurrences.
MAX_FREQUENT_SHINGLES = 1_000_000

_FREQUENT_SAMPLE_COUNT = 100
_TASKS_PER_PARTITION = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TOKEN_BYTES = 6

# Sentinel frequencies: a shingle not yet counted, and an entry whose token holds the set size.
_UNCOUNTED, _SIZE = 0, -1

_SHUFFLE_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "nodes": pa.binary(),
        "tokens": pa.binary(),
        "frequencies": pa.binary(),
    }
)
_SHUFFLE_SCHEMA = "bucket long, nodes binary, tokens binary, frequencies binary"
_SHINGLE_SET_SCHEMA = "node long, size long, shared array<long>, frequencies array<int>"


def text_node_id() -> Column:
    """Return the node id of a text, a hash shared by all its exact duplicates."""
    return xxhash64("text").alias("node")


class _Entries(NamedTuple):
    """Parallel arrays of text node ids, shingle hashes and document frequencies."""

    nodes: np.ndarray
    tokens: np.ndarray
    frequencies: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "_Entries":
        return _Entries(*(column[rows] for column in self))

    def packed(self, buckets: np.ndarray) -> pa.Table:
        """Serialize the entries into one row per destination bucket."""
        buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
        order = np.argsort(buckets, kind="stable")
        bucket_starts = np.flatnonzero(mark_run_starts(buckets[order]))
        nodes, tokens, frequencies = self[order]
        truncated_tokens = (
            tokens.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :_TOKEN_BYTES].ravel()
        )

        def pack_column(values: np.ndarray, width: int) -> pa.Array:
            offsets = (np.append(bucket_starts, len(order)) * width).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
            return pa.Array.from_buffers(pa.binary(), len(bucket_starts), buffers)

        columns = [
            pack_column(nodes, 8),
            pack_column(truncated_tokens, _TOKEN_BYTES),
            pack_column(frequencies, 4),
        ]
        return pa.table(
            [buckets[order[bucket_starts]].astype(np.int64), *columns],
            schema=_SHUFFLE_ARROW_SCHEMA,
        )

    @classmethod
    def unpacked(cls, packed_rows: pa.Table) -> "_Entries":
        """Deserialize all the rows that `packed` produced for one bucket."""

        def unpack_column(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(b"".join(packed_rows[name].to_pylist()), dtype)

        nodes = unpack_column("nodes", np.int64)
        tokens = np.zeros((len(nodes), 8), np.uint8)
        tokens[:, :_TOKEN_BYTES] = unpack_column("tokens", np.uint8).reshape(
            -1, _TOKEN_BYTES
        )
        return cls(
            nodes, tokens.view("<i8").ravel(), unpack_column("frequencies", np.int32)
        )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every distinct shingle in each text."""
    words = Words(encode_utf8(texts), NON_WHITESPACE)
    # Zero-pad each text so that one shorter than `width` words still yields a single shingle.
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, words.counts)] = hash_bytes(words.vocabulary)[
        words.ids
    ]
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        window_hashes += padded[shift : shift - width]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(29)

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes[concat_ranges(starts, counts)].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    text_idx = offsets_to_parent_indices(offsets)
    distinct_mask = mark_run_starts(shingles, text_idx)
    return text_idx[distinct_mask], shingles[distinct_mask]


def build_shingle_sets(
    docs: DataFrame, corpus_bytes: int, width: int, min_shared_fraction: float
) -> DataFrame:
    """Return one row per distinct text that has words, with its `node` and shingle set `size`.

    If at least `min_shared_fraction` of the set also occurs in other texts, `shared` lists those
    shingles rarest first, in a globally consistent order, and `frequencies` holds their document
    frequencies. Otherwise both are empty. `corpus_bytes` determines the number of buckets.
    """
    spark = docs.sparkSession
    texts_df = docs.filter(col("text") != "").select(text_node_id(), "text")
    # An odd bucket count makes the bucket depend on the hash bits dropped before the shuffle.
    buckets = (
        max(ceil(corpus_bytes / BUCKET_BYTES), spark.sparkContext.defaultParallelism)
        | 1
    )
    n_tasks = min(buckets, _TASKS_PER_PARTITION * shuffle_partitions(spark))
    frequent = spark.sparkContext.broadcast(
        _estimate_frequent_shingles(texts_df, width)
    )
    packed_df = texts_df.mapInArrow(
        partial(_scatter_shingles, width, buckets, frequent), _SHUFFLE_SCHEMA
    )
    counts_df = _group_by_bucket(packed_df, n_tasks).applyInArrow(
        lambda group: _count_shingle_frequencies(group, buckets), _SHUFFLE_SCHEMA
    )
    return _group_by_bucket(counts_df, n_tasks).applyInArrow(
        lambda group: _gather_shingle_sets(group, min_shared_fraction),
        _SHINGLE_SET_SCHEMA,
    )


def _group_by_bucket(packed_df: DataFrame, n_tasks: int) -> GroupedData:
    """Group by bucket, assigning the equal-sized buckets round-robin to avoid hash skew."""
    assigned_df = packed_df.withColumn("task", (col("bucket") % n_tasks).cast("int"))
    return assigned_df.repartitionById(n_tasks, "task").groupBy("task", "bucket")


def _estimate_frequent_shingles(
    texts_df: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingles that would skew a bucket, with frequencies estimated by sampling.

    They are not recounted. Frequencies only order the shingles, so sampling never affects results.
    """
    skew_threshold = rows_per_task(texts_df.sparkSession)
    fraction = min(1.0, _FREQUENT_SAMPLE_COUNT / skew_threshold)

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, distinct_texts in _iter_distinct_texts(batches):
            yield pa.record_batch({"shingle": _hash_shingles(distinct_texts, width)[1]})

    frequent = (
        texts_df.filter(uniform("node") < fraction)
        .distinct()
        .mapInArrow(extract_shingles, "shingle long")
        .groupBy("shingle")
        .agg(
            least(count("*") / fraction, lit(2**31 - 1)).cast("int").alias("frequency")
        )
        .filter(col("frequency") > skew_threshold)
        .orderBy(desc("frequency"), "shingle")
        .limit(MAX_FREQUENT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return frequent["shingle"].to_numpy(), frequent["frequency"].to_numpy()


def _iter_distinct_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield slices of node ids and texts, deduplicated within the partition."""
    seen: set[int] = set()
    for batch in batches:
        row_by_node = {
            node: row
            for row, node in enumerate(batch["node"].to_pylist())
            if node not in seen
        }
        seen.update(row_by_node)
        deduped_batch = batch.take(pa.array(row_by_node.values(), pa.int64()))
        for row_slice in text_slices(deduped_batch["text"]):
            yield deduped_batch["node"][row_slice].to_numpy(), deduped_batch["text"][
                row_slice
            ]


def _scatter_shingles(
    width: int, buckets: int, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket shingles by hash for counting. Frequent shingles and set sizes are bucketed by text."""
    frequent_hashes, estimates = frequent.value
    for nodes, texts in _iter_distinct_texts(batches):
        text_idx, shingles = _hash_shingles(texts, width)
        frequencies = np.full(len(shingles), _UNCOUNTED, np.int32)
        if len(frequent_hashes):
            lookup_idx = np.searchsorted(frequent_hashes[:-1], shingles)
            frequencies = np.where(
                frequent_hashes[lookup_idx] == shingles,
                estimates[lookup_idx],
                frequencies,
            )
        sizes = np.bincount(text_idx, minlength=len(nodes))
        entries = _Entries(
            np.append(nodes[text_idx], nodes[sizes > 0]),
            np.append(shingles, sizes[sizes > 0]),
            np.append(frequencies, np.full(np.count_nonzero(sizes), _SIZE, np.int32)),
        )
        shuffle_keys = np.where(
            entries.frequencies == _UNCOUNTED, entries.tokens, entries.nodes
        )
        yield from entries.packed(shuffle_keys % buckets).to_batches()


def _count_shingle_frequencies(packed_rows: pa.Table, buckets: int) -> pa.Table:
    """Count document frequencies, drop shingles unique to one text, and rebucket by text."""
    entries = _Entries.unpacked(packed_rows)
    uncounted_idx = np.flatnonzero(entries.frequencies == _UNCOUNTED)
    token_order = uncounted_idx[np.argsort(entries.tokens[uncounted_idx])]
    is_run_start = mark_run_starts(entries.tokens[token_order])
    repeated = entries[token_order[~(is_run_start & np.roll(is_run_start, -1))]]

    repeated = repeated[np.lexsort((repeated.nodes, repeated.tokens))]
    repeated = repeated[mark_run_starts(repeated.nodes, repeated.tokens)]
    counts = np.diff(
        np.flatnonzero(mark_run_starts(repeated.tokens)), append=len(repeated.tokens)
    )
    counted = repeated._replace(frequencies=np.repeat(counts, counts).astype(np.int32))
    parts = counted[counted.frequencies > 1], entries[entries.frequencies != _UNCOUNTED]
    output = _Entries(*map(np.concatenate, zip(*parts, strict=True)))
    return output.packed(output.nodes % buckets)


def _gather_shingle_sets(packed_rows: pa.Table, min_shared_fraction: float) -> pa.Table:
    entries = _Entries.unpacked(packed_rows)
    is_size = entries.frequencies == _SIZE
    nodes, first_idx = np.unique(entries.nodes[is_size], return_index=True)
    sizes = entries.tokens[is_size][first_idx]

    # Duplicate texts in different tasks repeat frequent shingles, so this may keep extra texts.
    shared = entries[~is_size]
    text_idx = np.searchsorted(nodes, shared.nodes)
    shared = shared[
        (
            np.bincount(text_idx, minlength=len(nodes))
            >= np.floor(min_shared_fraction * sizes)
        )[text_idx]
    ]
    shared = shared[np.lexsort((shared.tokens, shared.frequencies, shared.nodes))]
    shared = shared[mark_run_starts(shared.nodes, shared.tokens)]
    offsets = np.append(np.searchsorted(shared.nodes, nodes), len(shared.nodes))
    list_values = {"shared": shared.tokens, "frequencies": shared.frequencies}
    columns = {
        name: to_list_array(offsets, values) for name, values in list_values.items()
    }
    return pa.table({"node": nodes, "size": sizes, **columns})
