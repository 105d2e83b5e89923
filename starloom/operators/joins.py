"""Joins from a large table to a dimension whose size and skew are not known in advance.

The dimension is checkpointed and measured in one pass. If it is small it is broadcast, and the
large table is not shuffled at all. Otherwise both sides are shuffled, and each hot key is salted
across as many tasks as it needs.

Duplicate dimension keys can produce far more rows than either input has. These high-fan-out keys
are joined separately, in tiles sized by their output row count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from starloom.functions.text import normalize_join_key
from starloom.operators.lineage import checkpoint, checkpoint_with_metrics
from starloom.operators.skew import HotKeys, find_hot_keys, has_hot_key
from starloom.session import (
    broadcast_bytes,
    map_concurrently,
    rows_per_task,
    shuffle_partitions,
)

# A key with more dimension rows than this is treated as a high-fan-out key.
MAX_FAN_OUT = 100

# Keep tiles small relative to a task's workload so that hash partitioning balances the load.
_TILES_PER_TASK = 16

# Target measured size of the dimension partition that each task holds in a shuffle hash join.
_HASH_JOIN_BYTES = 2**25

_WORD_BYTES = 8
_FILTERING_JOINS = ("left_semi", "left_anti")
_JOIN_TYPES = ("left", "inner", *_FILTERING_JOINS)


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame and its size. Measure a dimension once to join it many times.

    `crowded` holds any high-fan-out keys found by `measure_with_duplicate_keys`, with row counts.
    """

    rows: DataFrame
    row_count: int
    byte_size: int
    crowded: "Measured | None" = None

    @property
    def fits_broadcast(self) -> bool:
        """Whether the size is within the broadcast threshold."""
        return self.byte_size <= broadcast_bytes(self.rows.sparkSession)

    def renamed(self, *columns: str) -> "Measured":
        """Return a copy with the columns renamed by position."""
        return replace(self, rows=self.rows.toDF(*columns))


Dimension = DataFrame | Measured


def _rows(side: Dimension) -> DataFrame:
    return side.rows if isinstance(side, Measured) else side


def _as_key_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _byte_size(value: Column, data_type: DataType) -> Column:
    size = lit(_WORD_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return size + coalesce(octet_length(value) + _WORD_BYTES, lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (_byte_size(value[field.name], field.dataType) for field in data_type), size
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        if isinstance(element_type, NumericType):
            return size + size * coalesce(array_size(value), lit(0))
        total_size = aggregate(
            value, size, lambda acc, x: acc + _byte_size(x, element_type)
        )
        return coalesce(total_size, size)
    return size


def measure(df: Dimension) -> Measured:
    """Checkpoint `df`, computing its row count and uncompressed size in the same pass."""
    if isinstance(df, Measured):
        return df
    row_size = sum(_byte_size(col(field.name), field.dataType) for field in df.schema)
    rows, metrics = checkpoint_with_metrics(
        df, rows=count("*"), bytes=F.sum(row_size + _WORD_BYTES)
    )
    return Measured(rows, metrics["rows"], metrics["bytes"] or 0)


def measure_with_duplicate_keys(
    dimension: Dimension, on: str | Sequence[str]
) -> Measured:
    """Measure a dimension that may have duplicate keys, with exact counts for high-fan-out keys."""
    measured = measure(dimension)
    keys = _as_key_list(on)
    limit = min(MAX_FAN_OUT, rows_per_task(measured.rows.sparkSession))
    if measured.row_count <= limit:
        return measured
    rows = (
        measured.rows if _may_overload_a_task(measured) else measured.rows.coalesce(1)
    )
    fan_out_keys = (
        rows.dropna(subset=keys).groupBy(keys).count().filter(col("count") > limit)
    )
    return (
        measured
        if fan_out_keys.isEmpty()
        else replace(measured, crowded=measure(fan_out_keys))
    )


@dataclass(frozen=True)
class KeyedJoin:
    """An equi-join tuned to its inputs, reusable for inputs of the same shape in a loop."""

    keys: list[str]
    how: str
    broadcast: bool = False
    hot: HotKeys | None = None
    crowded: Measured | None = None
    hash_tasks: int | None = None

    def __call__(self, facts: DataFrame, dimension: DataFrame) -> DataFrame:
        dimension_cols = [name for name in dimension.columns if name not in self.keys]
        output_cols = facts.columns + (
            [] if self.how in _FILTERING_JOINS else dimension_cols
        )
        if self.crowded is None:
            return self._join(facts, dimension).select(output_cols)
        fan_out_keys = self.crowded.renamed(*self.keys, "_matches")
        regular_inputs, fan_out_inputs = (
            [lookup(side, fan_out_keys, self.keys, how) for side in (facts, dimension)]
            for how in ("left_anti", "left_semi")
        )
        tiled = self._tiled_join(*fan_out_inputs, fan_out_keys.rows)
        return (
            self._join(*regular_inputs)
            .select(output_cols)
            .union(tiled.select(output_cols))
        )

    def hashing(self, dimension: Measured) -> "KeyedJoin":
        """Return this join as a shuffle hash join with size-bounded dimension partitions.

        Facts are streamed, not sorted or buffered, so one task can take all of an input
        partition's rows for a hot key.
        """
        min_partitions = ceil(dimension.byte_size / _HASH_JOIN_BYTES)
        num_partitions = max(
            min_partitions, shuffle_partitions(dimension.rows.sparkSession)
        )
        return replace(
            self,
            hash_tasks=num_partitions,
            hot=self.hot and replace(self.hot, bunched=False),
        )

    def _join(self, facts: DataFrame, dimension: DataFrame) -> DataFrame:
        keys = self.keys
        if self.hot is not None:
            facts = self.hot.sliced(facts)
            dimension = self.hot.copied(dimension)
            keys = [*keys, HotKeys.SALT]
        if self.broadcast:
            dimension = F.broadcast(dimension)
        elif self.hash_tasks:
            facts = facts.repartition(self.hash_tasks, *keys)
            dimension = dimension.repartition(self.hash_tasks, *keys).hint(
                "shuffle_hash"
            )
        return facts.join(dimension, keys, self.how)

    def _tiled_join(
        self, facts: DataFrame, dimension: DataFrame, fan_out_keys: DataFrame
    ) -> DataFrame:
        """Hash each key's rows into buckets on both sides, and join each bucket pair as one tile.

        Both sides are checkpointed so that bucketing is deterministic across task retries. The
        partition count is explicit, or Spark would coalesce partitions because the input is small.
        """
        spark, keys = facts.sparkSession, self.keys
        tile_size = max(rows_per_task(spark) / _TILES_PER_TASK, MAX_FAN_OUT)
        row_id = monotonically_increasing_id().alias("_row")
        left, right = (measure(side.select("*", row_id)) for side in (facts, dimension))
        fact_count = col("_facts")
        match_count = col("_matches")
        matches_per_tile = least(
            match_count, greatest(lit(sqrt(tile_size)), tile_size / fact_count)
        )
        bucket_counts = measure(
            left.rows.groupBy(keys)
            .agg(count("*").alias("_facts"))
            .join(fan_out_keys, keys)
            .select(
                *keys,
                F.ceil(fact_count * matches_per_tile / tile_size).alias("_left_slices"),
                F.ceil(match_count / matches_per_tile).alias("_right_slices"),
            )
        )
        tile_keys = [*keys, "_left_slice", "_right_slice"]

        def partition_by_tile(
            side: Measured, bucket_col: str, other_bucket_col: str
        ) -> DataFrame:
            return (
                lookup(side, bucket_counts, keys, "inner")
                .withColumn(bucket_col, pmod(xxhash64("_row"), col(f"{bucket_col}s")))
                .withColumn(
                    other_bucket_col,
                    explode(sequence(lit(0), col(f"{other_bucket_col}s") - 1)),
                )
                .repartition(shuffle_partitions(spark), *tile_keys)
            )

        right_tiles = partition_by_tile(right, "_right_slice", "_left_slice").hint(
            "merge"
        )
        return partition_by_tile(left, "_left_slice", "_right_slice").join(
            right_tiles, tile_keys
        )


def _may_overload_a_task(side: Dimension) -> bool:
    return not isinstance(side, Measured) or side.row_count > rows_per_task(
        side.rows.sparkSession
    )


def _choose_join_strategy(
    dimension: Measured, on: str | Sequence[str], how: str
) -> KeyedJoin:
    """Choose a join strategy from the dimension alone, without inspecting the facts."""
    if how not in _JOIN_TYPES:
        raise ValueError(f"join type must be one of {_JOIN_TYPES}, not {how!r}")
    keys = _as_key_list(on)
    can_fan_out = how not in _FILTERING_JOINS
    fan_out_keys = dimension.crowded if can_fan_out else None
    if dimension.fits_broadcast:
        return KeyedJoin(keys, how, broadcast=True, crowded=fan_out_keys)
    if can_fan_out and fan_out_keys is None and _may_overload_a_task(dimension):
        if has_hot_key(dimension.rows, keys):
            fan_out_keys = measure_with_duplicate_keys(dimension, keys).crowded
    return KeyedJoin(keys, how, crowded=fan_out_keys)


def _salt_skewed_joins(facts: Dimension, joins: list[KeyedJoin]) -> list[KeyedJoin]:
    """Configure salting for all shuffle joins, finding the hot keys of `facts` in a single scan."""
    shuffle_keys = [join.keys for join in joins if not join.broadcast]
    if not shuffle_keys or not _may_overload_a_task(facts):
        return joins
    hot_keys = iter(find_hot_keys(_rows(facts), shuffle_keys))
    return [
        join if join.broadcast else replace(join, hot=next(hot_keys)) for join in joins
    ]


def prepare_join(
    facts: Dimension, dimension: Measured, on: str | Sequence[str], how: str = "left"
) -> KeyedJoin:
    """Choose between a broadcast, a plain shuffle and a salted shuffle for these two sides."""
    return _salt_skewed_joins(facts, [_choose_join_strategy(dimension, on, how)])[0]


def lookup(
    facts: Dimension,
    dimension: Dimension,
    on: str | Sequence[str],
    how: str = "left",
    hashed: bool = False,
) -> DataFrame:
    """Return `facts.join(dimension, on, how)`, using a strategy suited to the sizes and skew.

    The columns of `facts` come first. For semi and anti joins, pass distinct keys; for others,
    call `measure_with_duplicate_keys` first if the dimension's keys may not be unique. If the
    dimension is large, the keys of `facts` are scanned again to find hot keys, so measure facts
    that are expensive to compute. With `hashed`, shuffled facts are hash-joined to avoid a sort.
    """
    measured = measure(dimension)
    join = prepare_join(facts, measured, on, how)
    return (join.hashing(measured) if hashed else join)(_rows(facts), measured.rows)


def lookup_all(
    facts: DataFrame, dimensions: Mapping[str, Dimension], hashed: bool = False
) -> DataFrame:
    """Left-join several dimensions to `facts`, given a mapping from join key to dimension."""
    measured = map_concurrently(facts.sparkSession, measure, dimensions.values())
    unsalted_joins = [
        _choose_join_strategy(side, key, "left")
        for key, side in zip(dimensions, measured, strict=True)
    ]
    joined = facts
    for join, dimension in zip(
        _salt_skewed_joins(facts, unsalted_joins), measured, strict=True
    ):
        joined = (join.hashing(dimension) if hashed else join)(joined, dimension.rows)
    return joined


def prefilter_dimension(dimension: Dimension, batch: DataFrame, key: str) -> Dimension:
    """Filter a large dimension to the keys in a batch of facts, in one scan with no shuffle.

    If the batch has too many keys to broadcast, the dimension is returned unfiltered.
    """
    batch_keys = measure(batch.select(key).distinct())
    if not batch_keys.fits_broadcast:
        return dimension
    return lookup(dimension, batch_keys, key, "left_semi")


def enrich(df: DataFrame, key: str, *sources: tuple[DataFrame, str]) -> DataFrame:
    """Left-join each (table, key column) source, matching its business key to `key`.

    Matching ignores case and trailing spaces. Unmatched rows are kept, and a row with several
    matches is repeated for each combination of them. This is meant for master data: the rows are
    checkpointed before any join that has to scan them twice.
    """

    def add_join_key(table: DataFrame, key_col: str) -> DataFrame:
        return table.withColumn("_match", normalize_join_key(col(key_col)))

    def prepare_source(source: tuple[DataFrame, str]) -> Measured:
        return measure_with_duplicate_keys(
            add_join_key(*source).drop(source[1]), "_match"
        )

    joined = add_join_key(df, key)
    for source in map_concurrently(df.sparkSession, prepare_source, sources):
        is_single_pass = source.fits_broadcast and source.crowded is None
        joined = lookup(
            joined if is_single_pass else checkpoint(joined), source, "_match"
        )
    return joined.drop("_match")


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key and the parent's distinct keys. Only rows matching `suspect` can be orphans."""

    value: Column
    known: Measured
    suspect: Column

    @classmethod
    def to(
        cls,
        foreign_key: Column,
        parent: DataFrame,
        primary_key: Column,
        null_aware: bool = True,
        is_stated: Column | None = None,
    ) -> "ForeignKey":
        """Build a foreign key from the parent's distinct keys; see `orphans` for the arguments."""
        parent_keys = measure(parent.select(primary_key.alias("_key")).distinct())
        can_be_orphan = lit(True)
        if null_aware and parent_keys.row_count:
            has_no_null_keys = parent_keys.rows.filter(col("_key").isNull()).isEmpty()
            can_be_orphan = lit(has_no_null_keys) & (
                foreign_key.isNotNull() if is_stated is None else is_stated
            )
        return cls(foreign_key, parent_keys, can_be_orphan)

    def orphans(self, child: DataFrame) -> DataFrame:
        """Return the orphan rows of `child`."""
        candidates = child.filter(self.suspect).withColumn("_key", self.value)
        return lookup(candidates, self.known, "_key", "left_anti").drop("_key")

    def flagged(self, child: DataFrame, flag_col: str) -> DataFrame:
        """Return all rows of `child`, with a boolean column `flag_col` marking the orphans."""
        parent_keys = replace(
            self.known, rows=self.known.rows.withColumn(flag_col, lit(False))
        )
        joined = lookup(child.withColumn("_key", self.value), parent_keys, "_key").drop(
            "_key"
        )
        return joined.withColumn(flag_col, coalesce(flag_col, self.suspect))


def orphans(
    child: DataFrame,
    foreign_key: Column,
    parent: DataFrame,
    primary_key: Column,
    null_aware: bool = True,
    is_stated: Column | None = None,
) -> DataFrame:
    """Return the child rows whose foreign key has no match in the parent.

    With `null_aware` this follows SQL `NOT IN` semantics, without the forced broadcast: only
    definite orphans are reported. A null parent key could match anything, so no rows are returned;
    a child with a missing key is an orphan only if the parent is empty. `is_stated` marks keys that
    are present, even if unparseable, and defaults to the key not being null. Without `null_aware`
    this is a plain anti join.
    """
    return ForeignKey.to(
        foreign_key, parent, primary_key, null_aware, is_stated
    ).orphans(child)
