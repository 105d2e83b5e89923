"""Exact groups of near-duplicate texts by a size-aware set join (Deng, Tao and Li, 2018).

With shingles ordered from rare to frequent, two similar sets share one among the first few of
each, their prefix, and two among one more. Large sets meet in the inverted lists of their prefix.
Small sets have few prefix shingles, and these are often frequent, so they enumerate all pairs of
them instead and meet only on an equal pair. The size that divides the two is chosen by cost.

Sets that meet are never expanded into pairs. Each is compared with the most central set that it
meets on each signature, the pivot. Those that link to the pivot are connected already. Only the
others are compared with the rest of the pivot's group, by scanning inverted lists inside tiles of
bounded size. A crowd of near copies thus costs linear work, and no connection is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    least,
    lit,
    octet_length,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.arrays import (
    offsets_to_parent_indices,
    concat_ranges,
    from_list_array,
)
from starloom.llm.documents import document_key, join_findings
from starloom.llm.groups import (
    EDGE_SCHEMA,
    TILE_KEY,
    find_connected_components,
    find_spanning_edges,
    split_tile,
    assign_tiles,
    with_component_roots,
)
from starloom.llm.shingles import build_shingle_sets, text_node_id
from starloom.operators.joins import Measured, lookup, measure
from starloom.operators.lineage import checkpoint

Counts = TypeVar("Counts", Column, np.ndarray)

# Shuffling a signature costs about as much as scanning this many entries of an inverted list.
SIGNATURE_COST = 1000

# The shingles that one side of a tile holds. A set counts more than it has, to bound the pairs too.
TILE_SHINGLES = 2**17
_SET_OVERHEAD = 128

# Longer inverted lists are settled by their pivot, or cut into tiles, rather than scanned whole.
_MAX_SCAN_LENGTH = 8192

# A member's kind in its group is the sum of those of these that hold for it.
_LINKED_TO_PIVOT, _MAY_BE_SMALLER = 1, 2


@dataclass(frozen=True)
class _JaccardThreshold:
    """A least Jaccard similarity of `over` / `under`, applied in whole numbers."""

    over: int
    under: int

    def links(self, overlap: Counts, size: Counts | int, other_size: Counts) -> Counts:
        """Whether two sets are similar enough; for columns and arrays alike."""
        return (self.over + self.under) * overlap >= self.over * (size + other_size)

    def least_overlap(self) -> Column:
        """What a set must share with any that it links to."""
        return expr(f"(size * {self.over} + {self.under - 1}) div {self.under}")

    def prefix(self) -> Column:
        """How many of a set's shared shingles are in its prefix; unique ones fill the rest."""
        return (F.size("shared") - self.least_overlap() + 1).cast("int")


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.75,
    boundary: int | None = None,
    count_links: bool = False,
) -> DataFrame:
    """For each row its `doc_id`, `n_shingles`, `component_id` and whether it is the one `kept`.

    Words are separated by ASCII white space, with A-Z lower-cased. A text's set holds its distinct
    runs of `width` words, or its whole sequence if that is shorter. Texts link if their Jaccard
    similarity is at least `similarity`, and `component_id` is the smallest id reachable by links.
    Sets smaller than `boundary` enumerate subsets; it never changes the result. `count_links` adds
    `n_links`, the other documents linked directly. That takes work quadratic in the number of
    different texts in a group, though still in bounded tiles.

    A text that is null or has no word links with nothing. Texts of any length are compared whole.
    Rows equal in id and text are one document and get one result. Null ids come last, so only a
    group without any id has a null `component_id`; equal ids are ordered by a hash of the text.
    Other columns are ignored, and an empty table gives an empty table.
    """
    return _assign_duplicate_groups(
        docs, width, similarity, boundary, count_links
    ).drop("doc")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.75
) -> DataFrame:
    """One unchanged row of each of the `near_duplicate_groups`: that with the smallest id.

    Of rows equal in id and text one stays as well: the least when its columns are read as text.
    """
    kept = (
        _assign_duplicate_groups(docs, width, similarity)
        .filter("kept")
        .select("doc")
        .distinct()
    )
    repeats = Window.partitionBy("doc").orderBy(
        col("row").dropFields("text").cast("string")
    )
    numbered = join_findings(docs, kept, "left_semi").withColumn(
        "n", row_number().over(repeats)
    )
    return numbered.filter(col("n") == 1).select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame,
    width: int,
    similarity: float,
    boundary: int | None = None,
    count_links: bool = False,
) -> DataFrame:
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            f"need width >= 1 and 0 < similarity <= 1, not {width} and {similarity}"
        )
    threshold = _JaccardThreshold(
        *Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
    )
    length = octet_length("text").alias("bytes")
    rows = measure(docs.select("doc_id", document_key(), text_node_id(), length))
    text_bytes = rows.rows.agg(F.sum("bytes")).first()[0] or 0
    sets = checkpoint(build_shingle_sets(docs, text_bytes, width, similarity))
    groups = find_connected_components(
        _find_similarity_edges(sets.filter(threshold.prefix() > 0), threshold, boundary)
    )

    group = coalesce("group", "node").alias("group")
    texts = sets.join(groups.rows, "node", "left").select("node", "size", group)
    if count_links:
        texts = texts.join(_count_edges(rows, sets, groups, threshold), "node")
    members = measure(lookup(rows, texts, "node").drop("node", "bytes"))
    first = F.min(struct("doc", "doc_id")).alias("first")
    firsts = members.rows.filter(col("group").isNotNull()).groupBy("group").agg(first)
    leader = coalesce("first", struct("doc", "doc_id"))
    return lookup(members, firsts, "group").select(
        *("doc", "doc_id"),
        coalesce("size", lit(0)).alias("n_shingles"),
        leader["doc_id"].alias("component_id"),
        (leader["doc"] == col("doc")).alias("kept"),
        *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
    )


def _find_similarity_edges(
    sets: DataFrame, threshold: _JaccardThreshold, boundary: int | None
) -> DataFrame:
    """Links that connect all that the links between any two of the sets connect."""
    if boundary is None:
        boundary = _choose_size_boundary(sets, threshold)
    contents = sets.select("node", "size", "shared")
    met = measure(
        _assign_pivot_groups(_generate_signatures(sets, threshold, boundary)).join(
            contents, "node"
        )
    )
    size = col("size")
    shared = F.size("shared").cast("long")
    overlap = F.size(array_intersect("shared", "pivot_shared")).cast("long")
    linked = threshold.links(overlap, size, col("pivot_size"))
    # The smaller of two linked sets shares at least what two of its own size would have to.
    may_be_smaller = threshold.links(shared, size, size)
    kind = (
        linked.cast("int") * _LINKED_TO_PIVOT
        + may_be_smaller.cast("int") * _MAY_BE_SMALLER
    )
    pivots = contents.toDF("group", "pivot_size", "pivot_shared")
    pivots = pivots.join(met.rows.select("group").distinct(), "group", "left_semi")
    members = measure(
        lookup(met, pivots, "group", "inner").select(
            "group",
            "node",
            kind.alias("kind"),
            (shared + _SET_OVERHEAD).alias("weight"),
        )
    )

    def must_meet(one: int, other: int) -> bool:
        return (
            bool((one | other) & _MAY_BE_SMALLER) and not one & other & _LINKED_TO_PIVOT
        )

    to_pivots = members.rows.filter(col("kind").bitwiseAND(_LINKED_TO_PIVOT) > 0)
    return (
        assign_tiles(members, 4, must_meet, TILE_SHINGLES)
        .join(contents, "node")
        .groupBy(*TILE_KEY)
        .applyInArrow(lambda tile: _find_edges_in_tile(tile, threshold), EDGE_SCHEMA)
        .union(to_pivots.select("node", "group"))
    )


def _choose_size_boundary(sets: DataFrame, threshold: _JaccardThreshold) -> int:
    """The power of two below which sets enumerate subsets, by the total cost of both ways."""
    prefix = threshold.prefix().cast("double")
    scanned = aggregate(
        F.slice("frequencies", 1, threshold.prefix()),
        lit(0.0),
        lambda total, frequency: total + least(frequency, lit(_MAX_SCAN_LENGTH)),
    )
    saving = scanned + SIGNATURE_COST * (prefix - prefix * (prefix + 1) / 2)
    by_bits = sets.groupBy(F.length(F.bin("size")).alias("bits")).agg(F.sum(saving))
    bits, savings = zip((0, 0.0), *sorted(by_bits.collect()), strict=True)
    return 2 ** bits[np.argmax(list(accumulate(savings)))]


def _generate_signatures(
    sets: DataFrame, threshold: _JaccardThreshold, boundary: int
) -> DataFrame:
    """Each set's signatures, with how central the set is: the share of it that others have too.

    A small set also enters the inverted lists if a large one could link to it, or if it can link
    on a single shingle.
    """
    size = col("size")
    prefix = threshold.prefix()
    extended = col("extended")

    def pairs_from(first: Column, place: Column) -> Column:
        later = F.slice(extended, place + 2, F.size(extended))
        return transform(later, lambda second: xxhash64(first, second))

    meets_large = size * threshold.under >= boundary * threshold.over
    singles = when(
        meets_large | (threshold.least_overlap() == 1), F.slice(extended, 1, prefix)
    )
    pairs = when(size < boundary, flatten(transform(extended, pairs_from)))
    return sets.withColumn("extended", F.slice("shared", 1, prefix + 1)).select(
        "node",
        (F.size("shared") / size).alias("centrality"),
        explode(flatten(array_compact(array(singles, pairs)))).alias("signature"),
    )


def _assign_pivot_groups(signatures: DataFrame) -> DataFrame:
    """Each `node` with the pivots of its signatures, as its `group`s."""
    pivot = F.max(struct("centrality", "node"))["node"].alias("group")
    pivots = signatures.groupBy("signature").agg(pivot, count("*").alias("count"))
    shared = pivots.filter(col("count") > 1).drop("count")
    met = lookup(signatures, shared, "signature", "inner")
    return met.filter(col("node") != col("group")).select("node", "group").distinct()


def _count_edges(
    rows: Measured, sets: DataFrame, groups: Measured, threshold: _JaccardThreshold
) -> DataFrame:
    """For each text, how many documents link to one that has it: its copies and similar texts'."""
    copies = checkpoint(
        rows.rows.groupBy("node").agg(count_distinct("doc").alias("copies"))
    )
    linked = checkpoint(
        with_component_roots(groups.rows).join(sets, "node").join(copies, "node")
    )
    weight = (F.size("shared") + _SET_OVERHEAD).alias("weight")
    members = measure(linked.select("group", "node", lit(0).alias("kind"), weight))
    return (
        assign_tiles(members, 1, lambda *_: True, TILE_SHINGLES)
        .join(linked.select("node", "size", "shared", "copies"), "node")
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: _count_edges_in_tile(tile, threshold),
            "node long, n_links long",
        )
        .union(copies.select("node", col("copies") - 1))
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _scan_inverted_index(
    probing: pa.Table, indexed: pa.Table, threshold: _JaccardThreshold
) -> Iterator[np.ndarray]:
    """For each probing set, its links as pairs of rows, by scanning the others' inverted lists."""
    bounds, shingles = from_list_array(indexed["shared"])
    order = np.argsort(shingles)
    shingles = shingles[order]
    holders = offsets_to_parent_indices(bounds)[order]
    sizes = indexed["size"].to_numpy()

    bounds, sought = from_list_array(probing["shared"])
    starts = np.searchsorted(shingles, sought)
    lengths = np.searchsorted(shingles, sought, "right") - starts
    for row, size in enumerate(probing["size"].to_pylist()):
        own = slice(bounds[row], bounds[row + 1])
        overlaps = np.bincount(
            holders[concat_ranges(starts[own], lengths[own])], minlength=len(sizes)
        )
        partners = np.flatnonzero(threshold.links(overlaps, size, sizes))
        partners = partners[partners > row] if probing is indexed else partners
        yield np.array([np.full(len(partners), row), partners], np.int32)


def _find_edges_in_tile(tile: pa.Table, threshold: _JaccardThreshold) -> pa.Table:
    sides = split_tile(tile)
    pairs = np.hstack(
        [np.empty((2, 0), np.int32), *_scan_inverted_index(*sides, threshold)]
    )
    return find_spanning_edges(
        *(side["node"].to_numpy()[pairs[n]] for n, side in enumerate(sides))
    )


def _count_edges_in_tile(tile: pa.Table, threshold: _JaccardThreshold) -> pa.Table:
    probing, indexed = split_tile(tile)
    both = pa.concat_tables([probing, indexed])
    copies = both["copies"].to_numpy()
    links = np.zeros(len(both), np.int64)
    for row, (_, partners) in enumerate(
        _scan_inverted_index(probing, indexed, threshold)
    ):
        links[row] += copies[len(probing) + partners].sum()
        links[len(probing) + partners] += copies[row]
    return pa.table({"node": both["node"], "n_links": links})
