"""Deduplicate, rank and repeat rows within groups of any size."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, struct

from starloom.functions.dates import date_desc_sort_key
from starloom.session import rows_per_task

Ordering = Sequence[Column | str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _extreme_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    aggregates: dict[str, Column],
) -> DataFrame:
    sort_names = [sort_key for sort_key in order_by if isinstance(sort_key, str)]
    sort_cols = [
        sort_key if isinstance(sort_key, str) else sort_key.alias(f"_order_{i}")
        for i, sort_key in enumerate(order_by)
    ]
    other_cols = [
        name for name in df.columns if name not in keys and name not in sort_names
    ]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*sort_cols, *other_cols)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_cols = [
        name if name in keys else col("_row")[name].alias(name) for name in df.columns
    ]
    return aggregated.select(*output_cols, *aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, **aggregates: Column
) -> DataFrame:
    """Return the first row per key in ascending order, nulls first, plus any named aggregates.

    The remaining columns break ties, so the result never depends on input order. This uses an
    aggregation instead of a window, so each task shuffles one row per key and it works on streams.
    """
    return _extreme_per_key(F.min, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, **aggregates: Column
) -> DataFrame:
    """Like `first_per_key`, but return the last row, so non-null values are preferred."""
    return _extreme_per_key(F.max, df, keys, order_by, aggregates)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    ties: Ordering = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key. Null dates rank last; ties resolve to the smallest row."""
    return first_per_key(
        df, keys, [date_desc_sort_key(col(date_col)), *ties], **aggregates
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, limit: int
) -> DataFrame:
    """Return the top `limit` rows per key, numbered from 1 in the column `place`.

    Spark applies the limit in every task before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def repeat_rows(df: DataFrame, count_col: str, index_col: str = "copy_no") -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `index_col`.

    Large counts are split into chunks that are repartitioned across tasks before being exploded.
    """
    chunk_size = rows_per_task(df.sparkSession)
    count = col(count_col).cast("long")
    chunk_start = col("_first")
    return (
        df.filter(count > 0)
        .withColumn(
            "_first", explode(sequence(lit(1).cast("long"), count, lit(chunk_size)))
        )
        .repartition(*df.columns, "_first")
        .withColumn(
            index_col,
            explode(sequence(chunk_start, least(count, chunk_start + chunk_size - 1))),
        )
        .drop(count_col, "_first")
    )
