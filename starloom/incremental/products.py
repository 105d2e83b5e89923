"""Incrementally maintained SCD Type 2 history of product versions."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from starloom.incremental.merge import upsert_by_key
from starloom.layers.silver import VERSION_ORDER, conform_products, with_validity_end
from starloom.operators.joins import lookup, measure
from starloom.session import rows_per_task
from starloom.sources.tables import Table

# Partition column. Each batch writes its own size-bounded partitions (segments), with open and
# closed versions stored separately.
SEGMENT = "segment"

_MAX_SEGMENTS = 1_000_000
_ROW_ID_COLUMNS = ("inserted_in", "row_no")
_METADATA_COLUMNS = ("raw", *_ROW_ID_COLUMNS, "closed_in", SEGMENT)


def merge_versions(table: Table, raw_versions_df: DataFrame, batch: int) -> None:
    """Merge raw versions into a history table partitioned by `SEGMENT`, closing superseded ones.

    End dates are recomputed only for the products in the batch, using both existing and new
    versions so that backdated versions are ordered correctly. The raw sort columns are stored for
    that purpose. A partition is rewritten only if one of its end dates changes: new products cause
    no rewrites, and partitions of closed versions are rewritten only for backdated versions.
    Batches that were already merged are skipped.
    """
    if table.has_taken(batch):
        return
    incoming = measure(
        raw_versions_df.select(
            struct("prd_key", *VERSION_ORDER).alias("raw"),
            lit(batch).alias("inserted_in"),
            monotonically_increasing_id().alias("row_no"),
            lit(None).cast("date").alias("stored_end"),
        )
    )
    versions_df = incoming.rows
    if table.exists():
        # Wrap the join key in a struct for null-safe equality, consistent with a full load.
        join_key = struct(col("raw.prd_key")).alias("product")
        existing_df = (
            table.read()
            .withColumnRenamed("prd_end_dt", "stored_end")
            .select("*", join_key)
        )
        affected_df = lookup(
            existing_df, versions_df.select(join_key).distinct(), "product", "left_semi"
        )
        versions_df = versions_df.unionByName(affected_df.select(versions_df.columns))

    is_new = col("inserted_in") == batch
    end_date = col("prd_end_dt")
    num_segments = min(
        _MAX_SEGMENTS, max(1, ceil(incoming.row_count / rows_per_task(table.spark)))
    )
    segment_offset = (2 * batch + end_date.isNull().cast("long")) * _MAX_SEGMENTS
    changes_df = (
        conform_products(
            with_validity_end(versions_df.select("raw.*", "*"), _ROW_ID_COLUMNS)
        )
        .filter(is_new | ~end_date.eqNullSafe(col("stored_end")))
        .withColumn("closed_in", when(~is_new, batch))
        .withColumn(
            SEGMENT, segment_offset + pmod(xxhash64("raw.prd_key"), lit(num_segments))
        )
        .drop("stored_end")
    )
    upsert_by_key(table, struct(*_ROW_ID_COLUMNS), changes_df, batch)


def read_history_with_actions(table: Table, batch: int) -> DataFrame:
    """Read the cleaned history with each row's merge `action` in `batch`, the latest batch."""
    action = (
        when(col("inserted_in") == batch, "inserted")
        .when(col("closed_in") == batch, "closed")
        .otherwise("unchanged")
    )
    return table.read().withColumn("action", action).drop(*_METADATA_COLUMNS)
