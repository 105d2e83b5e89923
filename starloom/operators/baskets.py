"""Exact frequent pair and itemset mining for baskets of any size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    array_union,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from starloom.operators.grouping import top_per_key, union_all
from starloom.operators.joins import Measured, lookup, lookup_all, measure
from starloom.operators.lineage import checkpoint
from starloom.session import shuffle_partitions, run_concurrently

# Maximum number of items from one basket that a task combines at a time.
TILE_SIZE = 512


@dataclass(frozen=True)
class Baskets:
    """The distinct (`basket`, `item`) entries, with `baskets` per item and `size` per basket."""

    entries: DataFrame
    items: DataFrame
    sizes: Measured

    @classmethod
    def of(cls, df: DataFrame, basket_col: str, item_col: str) -> "Baskets":
        """Build baskets from two columns of `df`, dropping nulls and duplicates."""
        entries = checkpoint(
            df.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
        )
        item_counts, basket_sizes = run_concurrently(
            df.sparkSession,
            lambda: checkpoint(
                entries.groupBy("item").agg(F.count("*").alias("baskets"))
            ),
            lambda: measure(entries.groupBy("basket").agg(F.count("*").alias("size"))),
        )
        return cls(entries, item_counts, basket_sizes)

    @property
    def count(self) -> int:
        """The number of baskets."""
        return self.sizes.row_count


def find_frequent_pairs(
    baskets: Baskets, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return item pairs `a` < `b` in at least `min_baskets` baskets, with their `baskets` count.

    Infrequent items are pruned first. Pairs are then enumerated directly for baskets of at most
    `tile_size` items. Larger baskets are never collected in a single task and are mostly used to
    verify candidate pairs found elsewhere; see `_add_large_basket_pairs`.
    """
    frequent_items = baskets.items.filter(col("baskets") >= min_baskets).select("item")
    entries = lookup(baskets.entries, frequent_items, "item", "left_semi")
    large_baskets = measure(baskets.sizes.rows.filter(col("size") > tile_size))
    if not large_baskets.row_count:
        return _count_pairs(_generate_basket_pairs(entries)).filter(
            col("baskets") >= min_baskets
        )
    small_basket_pairs = _generate_basket_pairs(
        lookup(entries, large_baskets, "basket", "left_anti")
    )
    large_basket_entries = checkpoint(lookup(entries, large_baskets, "basket", "inner"))
    return _add_large_basket_pairs(
        small_basket_pairs, large_basket_entries, min_baskets, tile_size
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("baskets"))


def _contents(entries: DataFrame) -> DataFrame:
    return entries.groupBy("basket").agg(sort_array(collect_list("item")).alias("rest"))


def _explode_with_suffix(rows: DataFrame) -> DataFrame:
    """Explode the sorted array `rest` into each `item` and its non-empty suffix, the new `rest`."""
    exploded = rows.select("*", posexplode("rest").alias("at", "item"))
    suffix = F.slice("rest", col("at") + 2, size("rest"))
    return (
        exploded.filter(col("at") + 1 < size("rest"))
        .withColumn("rest", suffix)
        .drop("at")
    )


def _generate_basket_pairs(entries: DataFrame) -> DataFrame:
    with_suffix = _explode_with_suffix(_contents(entries))
    return with_suffix.select(col("item").alias("a"), explode("rest").alias("b"))


def _generate_tiled_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    """Generate large-basket pairs, one task per pair of hash buckets of about `tile_size` items."""
    num_buckets = ceil(col("size") / tile_size)
    bucket = pmod(xxhash64("item"), num_buckets)
    upper_buckets = sequence(bucket, num_buckets - 1)
    lower_buckets = sequence(lit(0).cast("long"), bucket)
    left = entries.select("basket", bucket, explode(upper_buckets), "item").toDF(
        "basket", "i", "j", "x"
    )
    right = entries.select("basket", explode(lower_buckets), bucket, "item").toDF(
        "basket", "i", "j", "y"
    )
    return (
        left.hint("merge")
        .join(right, ["basket", "i", "j"])
        .filter((col("i") < col("j")) | (col("x") < col("y")))
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
    )


def _add_large_basket_pairs(
    small_basket_pairs: DataFrame, entries: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    """Add pairs from large baskets using prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

    Candidate generation excludes each item from its `min_baskets - 1` largest baskets. A frequent
    pair still co-occurs in at least one remaining basket, so none is missed. The excluded baskets
    are then checked only for the candidate pairs.
    """
    largest_first = [col("size").desc(), "basket"]
    excluded_entries = measure(
        top_per_key(entries, ["item"], largest_first, min_baskets - 1).select(
            "basket", "item"
        )
    )
    prefix_entries = lookup(entries, excluded_entries, ["basket", "item"], "left_anti")
    partial_counts = checkpoint(
        _count_pairs(
            small_basket_pairs.union(_generate_tiled_pairs(prefix_entries, tile_size))
        )
    )

    excluded_by_item = measure(
        excluded_entries.rows.groupBy("item").agg(
            collect_list("basket").alias("missed")
        )
    )
    with_excluded = lookup_all(
        partial_counts,
        {side: excluded_by_item.renamed(side, f"missed_{side}") for side in "ab"},
    )
    max_support = col("baskets") + least(size("missed_a"), size("missed_b"))
    candidates = with_excluded.filter(max_support >= min_baskets).select(
        "a", "b", explode(array_union("missed_a", "missed_b")).alias("basket")
    )
    basket_items = measure(entries.select("basket", "item"))
    for side in "ab":
        candidates = lookup(
            candidates,
            basket_items.renamed("basket", side),
            ["basket", side],
            "left_semi",
        )
    return (
        partial_counts.union(_count_pairs(candidates))
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return every sorted set of two or more `items` found in at least `min_baskets` baskets.

    Itemsets grow by one item per pass, starting from the frequent pairs. Each is a `prefix` and a
    last `item`, and can be extended only by its `siblings`, the last items of other frequent
    itemsets with that prefix. Extensions are enumerated directly for baskets of at most `tile_size`
    items. Larger baskets are never collected in a single task: candidate extensions are
    semi-joined against their entries.
    """
    pairs = find_frequent_pairs(baskets, min_baskets, tile_size)
    level = checkpoint(
        pairs.select(array("a"), "b", "baskets").toDF("prefix", "item", "baskets")
    )
    levels, extendable = [level], _filter_extendable_itemsets(level)

    paired_items = level.select(explode(_full_itemset()).alias("item")).distinct()
    entries = lookup(baskets.entries, paired_items, "item", "left_semi")
    large_baskets = measure(
        baskets.sizes.rows.filter(col("size") > tile_size).select("basket")
    )
    basket_groups = [
        _ArrayBaskets(lookup(entries, large_baskets, "basket", "left_anti"))
    ]
    if large_baskets.row_count:
        basket_groups.append(
            _ExplodedBaskets(
                lookup(entries, large_baskets, "basket", "left_semi"), extendable
            )
        )
    while extendable.row_count:
        level = checkpoint(
            union_all(group.extend(extendable) for group in basket_groups)
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= min_baskets)
        )
        levels.append(level)
        extendable = _filter_extendable_itemsets(level)
    return union_all(levels).select(_full_itemset().alias("items"), "baskets")


def _full_itemset() -> Column:
    return array_append("prefix", col("item"))


def _filter_extendable_itemsets(level: DataFrame) -> Measured:
    siblings = level.groupBy("prefix").agg(collect_list("item").alias("siblings"))
    return measure(siblings.filter(size("siblings") > 1))


class _ArrayBaskets:
    """Small baskets as distinct arrays with counts; `rest` holds a prefix's possible extensions."""

    def __init__(self, entries: DataFrame):
        item_arrays = _contents(entries).filter(size("rest") > 2)
        basket_counts = item_arrays.groupBy("rest").agg(F.count("*").alias("baskets"))
        self._rows = _explode_with_suffix(basket_counts).select(
            array("item").alias("prefix"), "rest", "baskets"
        )

    def extend(self, extendable: Measured) -> DataFrame:
        """Extend the itemsets by one item and return them with partial `baskets` counts to sum."""
        candidates = lookup(self._rows, extendable, "prefix", "inner").select(
            "prefix", array_intersect("rest", "siblings").alias("rest"), "baskets"
        )
        extended = _explode_with_suffix(candidates).select(
            _full_itemset().alias("prefix"), "rest", "baskets"
        )
        self._rows = checkpoint(extended)
        return self._rows.select("prefix", explode("rest").alias("item"), "baskets")


class _ExplodedBaskets:
    """Large baskets as one row per basket and itemset, partitioned across all tasks."""

    def __init__(self, entries: DataFrame, pairs: Measured):
        self._entries = measure(entries)
        prefixes = self._dealt(
            self._entries.rows.select("basket", array("item").alias("prefix"))
        )
        self._rows = self._held(lookup(prefixes, pairs, "prefix", "inner"))

    @staticmethod
    def _dealt(rows: DataFrame) -> DataFrame:
        """Repartition with an explicit count so Spark does not coalesce before the explode."""
        return rows.repartition(shuffle_partitions(rows.sparkSession), *rows.columns)

    def _held(self, prefixes: DataFrame) -> DataFrame:
        candidates = prefixes.select(
            "basket", "prefix", explode("siblings").alias("item")
        )
        matched = lookup(candidates, self._entries, ["basket", "item"], "left_semi")
        return checkpoint(self._dealt(matched))

    def extend(self, extendable: Measured) -> DataFrame:
        """Extend the itemsets by one item and return them with partial `baskets` counts to sum."""
        item = col("item")
        later_siblings = F.filter("siblings", lambda sibling: sibling > item)
        self._rows = self._held(
            lookup(self._rows, extendable, "prefix", "inner")
            .filter(array_contains("siblings", item))
            .select(
                "basket",
                _full_itemset().alias("prefix"),
                later_siblings.alias("siblings"),
            )
        )
        return self._rows.select("prefix", "item", lit(1).alias("baskets"))
