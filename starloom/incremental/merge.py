"""Key-based upsert (delete and insert) for partitioned tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starloom.operators.joins import lookup, measure
from starloom.session import rows_in_memory
from starloom.sources.tables import Table


def upsert_by_key(
    table: Table, key: Column, source_df: DataFrame, batch: int | None = None
) -> None:
    """Upsert `source_df`, replacing all existing rows with a matching key and inserting the rest.

    Only partitions with deletes or inserts are rewritten, so empty input rewrites nothing. They
    are found by scanning only the table's key. Their unchanged rows are copied without a shuffle
    if the incoming keys can be broadcast and all the rows fit in one task's memory.
    """
    if not table.exists():
        table.replace(table.clustered(source_df), batch)
        return
    incoming = measure(source_df)
    if not incoming.row_count:
        return
    partition_col = col(table.partition_by)
    incoming_keys = measure(incoming.rows.select(key.alias("_key")).distinct())
    existing_df = table.read().withColumn("_key", key)
    matched_partitions_df = lookup(
        existing_df, incoming_keys, "_key", "left_semi", hashed=True
    ).select(partition_col)
    affected_partitions = [
        row[0]
        for row in matched_partitions_df.union(incoming.rows.select(partition_col))
        .distinct()
        .collect()
    ]
    is_affected = partition_col.isin(affected_partitions) | (
        partition_col.isNull() & lit(None in affected_partitions)
    )
    affected_df = existing_df.filter(is_affected)
    unchanged_df = lookup(
        affected_df, incoming_keys, "_key", "left_anti", hashed=True
    ).drop("_key")
    max_row_count = affected_df.count() + incoming.row_count
    if incoming_keys.fits_broadcast and max_row_count <= rows_in_memory(table.spark):
        merged_df = unchanged_df.unionByName(table.clustered(incoming.rows))
    else:
        merged_df = table.clustered(
            unchanged_df.unionByName(incoming.rows), max_row_count
        )
    table.replace_partitions(merged_df, affected_partitions, batch)
