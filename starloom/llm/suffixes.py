"""Longest previous matches, computed from a distributed suffix array and its common prefixes.

The input is a set of segments: sequences of symbols at consecutive positions in a document.
Each suffix stops at the end of its segment. The algorithm has three steps:

1. Prefix doubling (Manber and Myers, 1993) ranks the first 2, 4, 8, ... symbols of each suffix. A
   segment exits the loop once the prefixes cover it, so later iterations process few rows.
2. The longest common prefix (LCP) of adjacent suffixes is computed, comparing symbols only where
   it cannot be derived from the previous position (Kärkkäinen, Manzini and Puglisi, 2009).
3. LCP intervals are closed bottom-up (Crochemore and Ilie, 2008). Each propagates its earliest
   suffix to its parent, and its other suffixes match that one for the interval's depth.

No step collects all suffixes with the same symbol or prefix, so heavily skewed input is safe.
"""

from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    coalesce,
    col,
    concat,
    count,
    dense_rank,
    element_at,
    explode,
    expr,
    get,
    lag,
    lead,
    least,
    lit,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from starloom.llm.documents import uniform
from starloom.operators.grouping import union_all
from starloom.operators.lineage import checkpoint, checkpoint_with_metrics
from starloom.operators.ordering import add_surrogate_key
from starloom.session import rows_per_task, shuffle_partitions

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 8
_BLOCKS_PER_MERGE = 1024

_INTERVAL_SCHEMA = (
    "block long, index long, id long, tag long, position int, lcp int, settled boolean"
)


def _document_window() -> WindowSpec:
    return Window.partitionBy("doc").orderBy("position")


def find_longest_previous_matches(segments_df: DataFrame) -> DataFrame:
    """Return the `length` of the longest earlier match for each `doc` and `position`.

    `segments_df` has one row per symbol: `doc`, `position`, a fixed-width binary `symbol`, and
    the `start` and `end` of its segment. Positions with no earlier match are omitted.
    """
    level_dfs, n_suffixes = _rank_by_prefix_doubling(segments_df)
    ranked_df = union_all(level_dfs)
    suffix_array_df = add_surrogate_key(
        ranked_df, "index", ["ranks", "doc", "position"], start=0
    )
    spark = segments_df.sparkSession
    rows_per_slice = ceil(
        n_suffixes / (_SLICES_PER_PARTITION * shuffle_partitions(spark))
    )
    block_size = max(1, min(rows_per_slice, rows_per_task(spark)))
    lcp_df = _with_common_prefixes(_with_predecessors(suffix_array_df, block_size))
    return _close_intervals(lcp_df, ceil(n_suffixes / block_size))


def _rank_by_prefix_doubling(segments_df: DataFrame) -> tuple[list[DataFrame], int]:
    """Return each iteration's finished suffixes with their prefix `ranks`, and the total count.

    Sorting by `ranks` puts the suffixes in lexicographic order.
    """
    position = col("position")
    rank = element_at("ranks", -1)
    suffixes_df = segments_df.select(
        "doc",
        "position",
        (col("end") - col("start")).alias("stretch"),
        (col("end") - position).alias("length"),
        when(position > col("start"), lag("symbol").over(_document_window())).alias(
            "before"
        ),
        array("symbol").alias("ranks"),
    )
    finished_dfs, row_counts, step = [], [], 1
    while True:
        next_rank = when(
            col("length") > step, lead(rank, step).over(_document_window())
        )
        is_unfinished = col("stretch") > step
        suffixes_df, metrics = checkpoint_with_metrics(
            suffixes_df.withColumn("pair", concat(rank, coalesce(next_rank, lit(b"")))),
            rows=count("*"),
            unfinished=count(when(is_unfinished, 1)),
        )
        finished_dfs.append(suffixes_df.filter(~is_unfinished).drop("pair", "stretch"))
        row_counts.append(metrics["rows"])
        if not metrics["unfinished"]:
            return finished_dfs, row_counts[0]
        ranked_df = _with_pair_ranks(
            suffixes_df.filter(is_unfinished), metrics["unfinished"]
        )
        suffixes_df = ranked_df.withColumn(
            "ranks", array_append("ranks", col("rank"))
        ).drop("rank")
        step *= 2


def _with_pair_ranks(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add an eight-byte `rank` that preserves the ordering and equality of `pair`.

    Uses a sample sort with equality buckets (Sanders and Winkel, 2004). A frequent pair is bound
    to become a splitter. Its rows need no sorting, so they are salted to spread them across tasks.
    """
    n_slices = _SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    sample_df = rows.filter(
        uniform("doc", "position") < _SAMPLES_PER_SLICE * n_slices / n_rows
    )
    sampled_pairs = sorted(sample_df.select("pair").toArrow()["pair"].to_pylist())
    splitters = sorted({b"", *sampled_pairs[::_SAMPLES_PER_SLICE]})
    splitter_array = expr(
        "array({})".format(", ".join(f"X'{splitter.hex()}'" for splitter in splitters))
    )

    def binary_search_step(idx: Column, stride: Column) -> Column:
        next_idx = idx + stride
        return when(get(splitter_array, next_idx) <= col("pair"), next_idx).otherwise(
            idx
        )

    strides = [2**power for power in reversed(range(len(splitters).bit_length()))]
    is_splitter = splitter_array[col("splitter")] == col("pair")
    salt = when(
        is_splitter, pmod(xxhash64("doc", "position"), lit(n_slices))
    ).otherwise(-1)
    local_rank = dense_rank().over(
        Window.partitionBy("splitter", "salt").orderBy("pair")
    )
    global_rank = (
        shiftleft(col("splitter").cast("long"), 32)
        + local_rank
        - is_splitter.cast("int")
    )
    return (
        rows.withColumn("splitter", aggregate(lit(strides), lit(0), binary_search_step))
        .withColumn("salt", salt)
        .withColumn("rank", unhex(lpad(F.hex(global_rank), 16, "0")))
        .drop("splitter", "salt")
    )


def _with_predecessors(suffix_array_df: DataFrame, block_size: int) -> DataFrame:
    """Partition the suffix array into blocks and add each suffix's predecessor as `previous`.

    Each block's last suffix is replicated into the next block as its first suffix's predecessor.
    """
    current_block, successor_block = (
        expr(f"(index + {shift}) div {block_size}") for shift in (0, 1)
    )
    suffix = struct("doc", "position", "length", "before", "ranks")
    return (
        suffix_array_df.withColumn(
            "block", explode(sequence(current_block, successor_block))
        )
        .withColumn(
            "previous", lag(suffix).over(Window.partitionBy("block").orderBy("index"))
        )
        .filter(col("block") == current_block)
    )


def _with_common_prefixes(suffixes_df: DataFrame) -> DataFrame:
    """Add `lcp`, the length of the longest common prefix of each suffix and its predecessor.

    Matching ranks bound the LCP within a factor of two. Symbols between the bounds are compared
    only if the two suffixes are preceded by different symbols, for at most n log n comparisons in
    total. Otherwise the common prefix ends where the previous position's does.
    """
    rank_matches = zip_with(
        "ranks", "previous.ranks", lambda rank, prev_rank: rank == prev_rank
    )
    matched_levels = coalesce(
        array_size(F.filter(rank_matches, lambda is_match: is_match)), lit(0)
    )
    exclusive_bound = F.pow(2, matched_levels).cast("long")
    min_length = least("length", "previous.length")
    bounds_df = checkpoint(
        suffixes_df.select(
            *("block", "index", "doc", "position"),
            col("ranks")[0].alias("symbol"),
            struct("previous.doc", "previous.position").alias("previous"),
            coalesce(col("before") != col("previous.before"), lit(True)).alias(
                "compared"
            ),
            least(min_length, shiftright(exclusive_bound, 1))
            .cast("int")
            .alias("at_least"),
            least(min_length, exclusive_bound - 1).cast("int").alias("at_most"),
        )
    )
    mismatches_df = (
        bounds_df.filter(col("compared") & (col("at_least") < col("at_most")))
        .withColumn("offset", explode(sequence("at_least", col("at_most") - 1)))
        .withColumn("side", explode(array(struct("doc", "position"), "previous")))
        .select(
            "index",
            "offset",
            "side.doc",
            expr("side.position + offset").alias("position"),
        )
        .join(bounds_df.select("doc", "position", "symbol"), ["doc", "position"])
        .repartition("index")
        .groupBy("index", "offset")
        .agg((F.min("symbol") != F.max("symbol")).alias("differs"))
        .filter("differs")
        .groupBy("index")
        .agg(F.min("offset").alias("mismatch"))
    )
    prefix_end = when(
        col("compared"), col("position") + coalesce("mismatch", "at_most")
    )
    lcp = F.max(prefix_end).over(_document_window()) - col("position")
    return bounds_df.join(mismatches_df, "index", "left").select(
        "block", "index", "doc.id", "doc.tag", "position", lcp.alias("lcp")
    )


def _close_intervals(lcp_df: DataFrame, n_blocks: int) -> DataFrame:
    """Close the LCP intervals within each block, then merge the blocks' remaining rows and repeat.

    Each block retains one suffix per interval that is still open at either block boundary.
    """
    resolved_dfs = []
    while True:
        close_fn = _close_all_intervals if n_blocks <= 1 else _close_inner_intervals
        intervals_df = checkpoint(
            lcp_df.groupBy("block").applyInArrow(close_fn, _INTERVAL_SCHEMA)
        )
        resolved_dfs.append(intervals_df.filter("settled"))
        if n_blocks <= 1:
            doc_key = struct("id", "tag").alias("doc")
            return union_all(resolved_dfs).select(
                doc_key, "position", col("lcp").alias("length")
            )
        lcp_df = intervals_df.filter(~col("settled")).drop("settled")
        lcp_df = lcp_df.withColumn("block", expr(f"block div {_BLOCKS_PER_MERGE}"))
        n_blocks = ceil(n_blocks / _BLOCKS_PER_MERGE)


def _close_inner_intervals(block: pa.Table) -> pa.Table:
    return _close_block_intervals(block, to_the_end=False)


def _close_all_intervals(block: pa.Table) -> pa.Table:
    return _close_block_intervals(block, to_the_end=True)


def _close_block_intervals(block: pa.Table, to_the_end: bool) -> pa.Table:
    """Merge pairs of adjacent suffixes whose LCP is a local maximum.

    The later occurrence is marked `settled`, with the pair's `lcp` as its longest previous match.
    """
    block = block.sort_by([(name, "ascending") for name in ("id", "tag", "position")])
    lcps = block["lcp"].to_pylist()
    stack: list[tuple[int, int, int]] = []
    resolved: list[tuple[int, int, int]] = []

    def pop_closed_intervals(next_lcp: int) -> None:
        while len(stack) > 1 and stack[-2][1] <= stack[-1][1] >= next_lcp:
            (_, depth, right_row), (index, outer_depth, left_row) = (
                stack.pop(),
                stack.pop(),
            )
            stack.append((index, outer_depth, min(left_row, right_row)))
            if depth:
                resolved.append((index, depth, max(left_row, right_row)))

    for suffix in sorted(
        zip(block["index"].to_pylist(), lcps, range(len(block)), strict=True)
    ):
        pop_closed_intervals(suffix[1])
        stack.append(suffix)
    if to_the_end:
        pop_closed_intervals(0)

    indexes, depths, rows = zip(*resolved, *stack, strict=True)
    result = block.take(list(rows)).drop_columns(["index", "lcp"])
    return (
        result.append_column("index", pa.array(indexes, pa.int64()))
        .append_column("lcp", pa.array(depths, pa.int32()))
        .append_column(
            "settled", pa.array([True] * len(resolved) + [False] * len(stack))
        )
    )
