"""Sales facts with stable customer surrogate keys and support for late-arriving customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from starloom.layers.gold import customer_join_key
from starloom.layers.silver import clean_sales
from starloom.operators.joins import lookup, measure, prefilter_dimension
from starloom.sources.tables import Table

# The batch that resolved a sales line's customer key, or null while the line is unmatched.
KEYED_IN = "keyed_in"

# Partition column: `KEYED_IN` for resolved lines, or -1 minus the ingest batch for unmatched ones.
SEGMENT = "segment"


def read_unmatched_lines(table: Table) -> DataFrame:
    """Read the sales lines whose customer has not been loaded yet."""
    return table.read().filter(col(SEGMENT) < 0)


def add_keyed_sales(
    table: Table, raw_sales_df: DataFrame, customers_df: DataFrame, batch: int
) -> None:
    """Add cleaned sales lines with their `customer_key` and backfill previously unmatched lines.

    `customers_df` is the table written by `customers.upsert_customers`. Its keys never change, so
    resolved lines are never reread. Lines without a valid customer id resolve to a null key. Each
    batch's unmatched lines are stored in a separate partition. Later batches scan only its ids,
    and rewrite it only when a matching customer has arrived.
    """
    if table.has_taken(batch):
        return
    unmatched_segment = -1 - batch
    sales_df = clean_sales(raw_sales_df).withColumn(SEGMENT, lit(unmatched_segment))
    unmatched_df = (
        read_unmatched_lines(table).select(sales_df.columns)
        if table.exists()
        else sales_df.limit(0)
    )
    sales_df, unmatched_df = (
        df.withColumn("cst_id", customer_join_key()) for df in (sales_df, unmatched_df)
    )
    customer_keys_df = customers_df.select("cst_id", "customer_key")
    key_lookup = measure(
        prefilter_dimension(customer_keys_df, sales_df.union(unmatched_df), "cst_id")
    )
    newly_matched_df = lookup(
        unmatched_df.select(SEGMENT, "cst_id"),
        key_lookup,
        "cst_id",
        "left_semi",
        hashed=True,
    )
    backfill_segments = [
        row[SEGMENT] for row in newly_matched_df.select(SEGMENT).distinct().collect()
    ]

    is_resolved = col("customer_key").isNotNull() | col("cst_id").isNull()
    pending_df = sales_df.union(
        unmatched_df.filter(col(SEGMENT).isin(backfill_segments))
    )
    keyed_df = (
        lookup(pending_df, key_lookup, "cst_id", hashed=True)
        .withColumn(KEYED_IN, when(is_resolved, batch))
        .withColumn(SEGMENT, coalesce(KEYED_IN, SEGMENT))
    )
    output_df = table.clustered(keyed_df.drop("cst_id"), pending_df.count())
    table.replace_partitions(
        output_df, [batch, unmatched_segment, *backfill_segments], batch
    )
