"""High-cardinality aggregations with a bounded task size.

Spark's partial aggregation holds all groups of an input partition in memory and saves little when
the groups are small. This module repartitions first, choosing the task count from the row count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starloom.operators.skew import find_hot_keys
from starloom.session import estimate_task_count


def aggregate_by(
    df: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute `aggregate_fn(df)`, whose grouping columns must include `keys`.

    Hot keys are still partially aggregated before the shuffle. If given, `like` is used for the
    row count and hot key detection; it should have the same keys as `df` and be cheaper to read.
    """
    like = df if like is None else like
    task_count = estimate_task_count(df.sparkSession, like.count())
    if task_count == 1:
        return aggregate_fn(df)
    [hot_keys] = find_hot_keys(like, [keys])
    if hot_keys is None:
        return aggregate_fn(df.repartition(task_count, *keys))
    unskewed_df, skewed_df = hot_keys.split(df)
    return aggregate_fn(unskewed_df.repartition(task_count, *keys)).union(
        aggregate_fn(skewed_df)
    )
