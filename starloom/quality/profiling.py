"""Data profiling: column statistics, heavy hitters and samples for manual review."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    shiftrightunsigned,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
)

from starloom.functions.amounts import fill_missing
from starloom.functions.text import is_padded
from starloom.operators.grouping import union_all
from starloom.session import create_literal_df

_COLUMN_KEYS = ("table_name", "column_name")


def _cast_to_common_type(field: StructField) -> tuple[str, Column]:
    """Return a field's common type (long, double or string) and the expression to cast to it.

    Distinct values remain distinct after the cast.
    """
    value = col(field.name)
    if isinstance(field.dataType, DateType):
        return "long", unix_date(value)
    if isinstance(field.dataType, IntegralType):
        return "long", value
    if isinstance(field.dataType, FractionalType):
        return "double", value
    return "string", value


def _unpivot_columns(
    table_name: str, df: DataFrame, common_type: str
) -> DataFrame | None:
    conversions = {field.name: _cast_to_common_type(field) for field in df.schema}
    columns = [
        value.cast(target_type).alias(column)
        for column, (target_type, value) in conversions.items()
        if target_type == common_type
    ]
    if not columns:
        return None
    labelled = df.select(lit(table_name).alias("table_name"), *columns)
    return labelled.unpivot("table_name", None, "column_name", "value")


def _compute_column_stats(unpivoted: DataFrame, is_text: bool) -> DataFrame:
    value, row_count = col("value"), col("count")
    aggregates = [
        F.sum(row_count).alias("table_rows"),
        F.sum(when(value.isNull(), row_count)).alias("null_rows"),
        count(value).alias("distinct_values"),
    ]
    if is_text:
        aggregates.append(F.sum(when(is_padded(value), row_count)).alias("padded_rows"))
        aggregates.append(F.max(length(value)).alias("max_length"))
    return (
        unpivoted.groupBy(*_COLUMN_KEYS, "value")
        .count()
        .groupBy(*_COLUMN_KEYS)
        .agg(*aggregates)
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null and exact distinct counts per column, plus padding and length stats for strings.

    Each column is scanned once, and all statistics are derived from its value counts.
    """
    spark = next(iter(tables.values())).sparkSession
    metadata = [
        (name, field.name, isinstance(field.dataType, StringType), None, None)
        for name, df in tables.items()
        for field in df.schema
    ]
    schema = "table_name string, column_name string, is_text boolean"
    stats = [
        create_literal_df(
            spark, metadata, f"{schema}, padded_rows bigint, max_length int"
        )
    ]
    for common_type in ("string", "long", "double"):
        candidates = (
            _unpivot_columns(name, df, common_type) for name, df in tables.items()
        )
        if dfs := [df for df in candidates if df is not None]:
            stats.append(
                _compute_column_stats(union_all(dfs), is_text=common_type == "string")
            )
    count_cols = ("table_rows", "null_rows", "distinct_values")
    return (
        union_all(stats)
        .groupBy(*_COLUMN_KEYS)
        .agg(
            *(fill_missing(F.max(name)).alias(name) for name in count_cols),
            when(F.max("is_text"), fill_missing(F.max("padded_rows"))).alias(
                "padded_rows"
            ),
            when(F.max("is_text"), F.max("max_length")).alias("max_length"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find and count the values of each string column that occur in at least `min_share` of rows.

    The first pass builds a fixed-size sketch per column (Misra and Gries, 1982) that is guaranteed
    to contain every such value. The second pass counts only those candidates, so the long tail of
    rare keys is never shuffled.
    """
    candidates = df.stat.freqItems(list(columns), support=min_share * 0.8).first()
    candidate_cols = [
        when(col(name).isin([key for key in keys if key is not None]), col(name)).alias(
            name
        )
        for name, keys in zip(columns, candidates, strict=True)
    ]
    total_rows = F.sum("estimated_rows").over(Window.partitionBy("column_name"))
    return (
        df.select(candidate_cols)
        .unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("_share", col("estimated_rows") / total_rows)
        .filter(col("key_value").isNotNull() & (col("_share") >= min_share))
        .drop("_share")
    )


def sample_groups(
    df: DataFrame, key: Column, fraction: float, seed: int = 0
) -> DataFrame:
    """Return all rows for a random `fraction` of the keys, excluding null keys.

    Sampling uses a hash of the key and seed, so it is deterministic and needs no shuffle.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 11)
    return df.filter(key.isNotNull() & (key_hash < int(fraction * 2**53)))
