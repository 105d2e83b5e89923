"""Row numbers, running totals and lead values over data too large to sort in a single task.

An unpartitioned window, or one over a hot key, sends all its rows to one task. These operators
sort into range partitions ("blocks") instead, compute results within each block, and add a
per-block offset to get the global result.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from starloom.operators.grouping import Ordering
from starloom.operators.lineage import checkpoint
from starloom.operators.skew import has_hot_key

BLOCK = "_block"
POSITION = "_position"


def position_in_partition() -> Column:
    """Return a row's 0-based index in its partition: the low 33 bits of Spark's monotonic id."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def sort_into_blocks(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Range-partition and sort `df`, adding each row's block id and position within the block.

    The source partition id is the last range key, so even identical rows can be spread across
    blocks. The result is checkpointed because block boundaries are sampled and would differ
    between evaluations.
    """
    return checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
        .withColumns({BLOCK: spark_partition_id(), POSITION: position_in_partition()})
    )


def _compute_block_offsets(
    blocks_df: DataFrame, *aggregates: Column
) -> list[list[float]]:
    """Return each additive aggregate's prefix sums: one offset per block, then the grand total."""
    block_totals = blocks_df.groupBy(BLOCK).agg(*aggregates).collect()
    block_count = max((row[BLOCK] for row in block_totals), default=0) + 1
    totals_by_aggregate = [[0] * block_count for _ in aggregates]
    for block_id, *values in block_totals:
        for totals, value in zip(totals_by_aggregate, values, strict=True):
            totals[block_id] = value or 0
    return [list(accumulate(totals, initial=0)) for totals in totals_by_aggregate]


def _lookup_block_value(values: list[float], data_type: str) -> Column:
    literals = ", ".join(f"'{value}'" for value in values)
    return expr(f"array({literals})").cast(f"array<{data_type}>")[col(BLOCK)]


def add_surrogate_key(
    df: DataFrame, key_col: str, order_by: Ordering, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers in the given order, beginning at `start`."""
    blocks_df = sort_into_blocks(df, order_by)
    [row_offsets] = _compute_block_offsets(blocks_df, count("*"))
    row_number = _lookup_block_value(row_offsets, "long") + col(POSITION) + start
    return blocks_df.select(row_number.alias(key_col), *df.columns)


def rank_with_running_total(
    df: DataFrame, order_by: Ordering, amount: Column
) -> DataFrame:
    """Add a 1-based `place`, the `total_before` each row of `amount`, and its `grand_total`."""
    blocks_df = sort_into_blocks(df, order_by)
    row_offsets, amount_offsets = _compute_block_offsets(
        blocks_df, count("*"), F.sum(amount)
    )
    preceding_window = (
        Window.partitionBy(BLOCK)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_running_total = coalesce(F.sum(amount).over(preceding_window), lit(0))
    return blocks_df.select(
        *df.columns,
        (_lookup_block_value(row_offsets, "long") + col(POSITION) + 1).alias("place"),
        (_lookup_block_value(amount_offsets, "double") + block_running_total).alias(
            "total_before"
        ),
        lit(float(amount_offsets[-1])).alias("grand_total"),
    )


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the `value_col` of the next row with the same keys, or null if none.

    Equivalent to SQL's `lead`. If a hot key would overload the window, the rows are numbered
    globally and self-joined on the next row number, which is unaffected by key skew.
    """
    if not has_hot_key(df, keys):
        return df.withColumn(
            output_col,
            lead(value_col).over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    numbered_df = add_surrogate_key(df, "_row", [*keys, *order_by])
    next_df = numbered_df.select(
        (col("_row") - 1).alias("_row"),
        struct(*keys).alias("_next_keys"),
        col(value_col).alias("_next_value"),
    )
    next_value = when(struct(*keys).eqNullSafe(col("_next_keys")), col("_next_value"))
    return numbered_df.join(next_df, "_row", "left").select(
        *df.columns, next_value.alias(output_col)
    )
