"""Exact quantiles per group, computed from value counts instead of collected values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct, when

from starloom.operators.lineage import checkpoint
from starloom.operators.ordering import BLOCK, sort_into_blocks
from starloom.operators.skew import has_hot_key


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, **aggregates: Column
) -> DataFrame:
    """Return the cumulative distribution of `value_col` per group, one row per distinct value.

    `rows` is the value's row count, `rows_through` the group's inclusive cumulative count, and
    `group_rows` the group's total count. Named aggregates are computed per value. A group with
    too many distinct values for one task is accumulated block by block.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    counts_df = checkpoint(
        df.groupBy(*keys, value_col).agg(count("*").alias("rows"), *agg_exprs)
    )
    if has_hot_key(counts_df, keys):
        return _with_blockwise_cumulative_counts(counts_df, keys, value_col)
    return _with_cumulative_counts(counts_df, keys, value_col)


def quantile(value_col: str, percent: int) -> Column:
    """Build an aggregate expression for a quantile of a `cumulative_distribution`.

    The result is the smallest value that at least `percent`% of the rows do not exceed. At 50
    this is the median, taking the lower of the two middle values for an even count.
    """
    meets_threshold = col("rows_through") * 100 >= col("group_rows") * percent
    return F.min(when(meets_threshold, col(value_col)))


def _with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "rows_through": F.sum("rows").over(running_window),
            "group_rows": F.sum("rows").over(full_window),
        }
    )


def _with_blockwise_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    blocks_df = sort_into_blocks(counts_df, [*keys, value_col])
    block_keys = [*keys, BLOCK]
    block_counts_df = _with_cumulative_counts(
        blocks_df.groupBy(*block_keys).agg(F.sum("rows").alias("rows")), keys, BLOCK
    )
    # Only a block's first and last groups can span blocks, so this has at most two rows per block.
    offsets_df = block_counts_df.filter(col("rows") < col("group_rows")).select(
        struct(*block_keys).alias("_piece"),
        (col("rows_through") - col("rows")).alias("_rows_before"),
        col("group_rows").alias("_all_rows"),
    )
    return (
        _with_cumulative_counts(blocks_df, block_keys, value_col)
        .join(broadcast(offsets_df), struct(*block_keys) == col("_piece"), "left")
        .select(
            *counts_df.columns,
            (col("rows_through") + coalesce("_rows_before", lit(0))).alias(
                "rows_through"
            ),
            coalesce("_all_rows", "group_rows").alias("group_rows"),
        )
    )
