"""As-of join: match each fact to the version of its key that was effective on the fact's date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from starloom.operators.grouping import Ordering, last_per_key
from starloom.operators.joins import lookup, measure


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    on_date: str,
    start: str,
    ties: Ordering = (),
) -> DataFrame:
    """Add the columns of the key's version with the latest `start` on or before `on_date`.

    If several versions share a start date, the last in `ties` order is used. Unmatched facts are
    kept with nulls. Each key's versions are collected into a sorted array with at most one entry
    per calendar day, so the join never fans out, however many versions and facts a key has. Each
    fact's version is then found by binary search.
    """
    version_cols = [name for name in versions.columns if name != key]
    version_struct = struct(start, *(name for name in version_cols if name != start))
    daily_versions = last_per_key(
        versions.dropna(subset=[key, start]), [key, start], ties
    )
    timelines = measure(
        daily_versions.groupBy(key).agg(
            sort_array(collect_list(version_struct)).alias("_timeline")
        )
    )
    max_versions = timelines.rows.agg(F.max(size("_timeline"))).first()[0] or 0

    joined = lookup(facts, timelines, key).withColumn("_found", lit(-1))
    for bit in reversed(range(max_versions.bit_length())):
        probe = col("_found") + 2**bit
        has_started = get("_timeline", probe)[start] <= col(on_date)
        joined = joined.withColumn(
            "_found", when(has_started, probe).otherwise(col("_found"))
        )
    version = get("_timeline", col("_found"))
    return joined.select(
        *facts.columns, *(version[name].alias(name) for name in version_cols)
    )
