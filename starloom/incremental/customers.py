"""Customer dimension: a current-state table with stable surrogate keys, and SCD Type 2 history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
)

from starloom.functions.dates import date_desc_sort_key
from starloom.incremental.merge import upsert_by_key
from starloom.layers.silver import (
    CUSTOMER_ATTRIBUTES,
    conform_customers,
    drop_null_customer_ids,
)
from starloom.operators.grouping import first_per_key
from starloom.operators.joins import lookup, measure
from starloom.operators.lineage import checkpoint_with_metrics
from starloom.operators.ordering import add_surrogate_key
from starloom.sources.tables import Table

# The table is partitioned by surrogate key range, so inserts only affect the last partitions.
KEY_RANGE = "key_range"
KEYS_PER_RANGE = 10_000_000

_CURRENT_COLUMNS = (
    "customer_key",
    "cst_id",
    *CUSTOMER_ATTRIBUTES,
    "cst_create_date",
    "first_batch",
    "last_batch",
)


def _build_sortable_record() -> Column:
    """Wrap a raw record in a struct that sorts latest first, with attributes as tie-breakers."""
    sort_key = date_desc_sort_key(col("cst_create_date")).alias("age")
    return struct(sort_key, *CUSTOMER_ATTRIBUTES, "cst_create_date")


def _build_inserts(incoming_df: DataFrame, batch: int, first_key: int) -> DataFrame:
    inserts_df = incoming_df.select(
        "cst_id",
        col("offered").alias("record"),
        lit(batch).alias("first_batch"),
        lit(batch).alias("last_batch"),
    )
    return add_surrogate_key(inserts_df, "customer_key", ["cst_id"], start=first_key)


def _to_storage_format(changes_df: DataFrame, keys_per_range: int) -> DataFrame:
    key_range = floor(col("customer_key") / keys_per_range).alias(KEY_RANGE)
    cleaned_df = conform_customers(changes_df.select("*", "record.*"))
    return cleaned_df.select(*_CURRENT_COLUMNS, "record", key_range)


def upsert_customers(
    table: Table,
    records_df: DataFrame,
    batch: int,
    keys_per_range: int = KEYS_PER_RANGE,
) -> int:
    """Upsert raw CRM records into a table partitioned by `KEY_RANGE`; return the changed row count.

    New ids are permanently assigned the next surrogate key. Existing ids keep their latest record.
    The raw record is stored alongside the cleaned one, so ties across batches are broken the same
    way as in a full load, and replaying any batch is idempotent.
    """
    incoming = measure(
        drop_null_customer_ids(records_df)
        .groupBy("cst_id")
        .agg(F.min(_build_sortable_record()).alias("offered"))
    )
    if not table.exists():
        table.replace(
            _to_storage_format(
                _build_inserts(incoming.rows, batch, first_key=1), keys_per_range
            )
        )
        return incoming.row_count

    existing_df = table.read()
    batch_col = lit(batch)
    is_in_batch_range = batch_col.between(col("first_batch"), col("last_batch"))
    is_unchanged = is_in_batch_range & (col("record") <= col("offered"))
    matched_df, metrics = checkpoint_with_metrics(
        lookup(existing_df, incoming, "cst_id", "inner"),
        unchanged=count_if(is_unchanged),
    )
    changed_count = incoming.row_count - metrics["unchanged"]
    if changed_count:
        updates_df = matched_df.filter(~is_unchanged).select(
            "customer_key",
            "cst_id",
            least("record", "offered").alias("record"),
            least("first_batch", batch_col).alias("first_batch"),
            greatest("last_batch", batch_col).alias("last_batch"),
        )
        max_key = existing_df.agg(F.max("customer_key")).first()[0] or 0
        inserts_df = _build_inserts(
            incoming.rows.join(matched_df, "cst_id", "left_anti"), batch, max_key + 1
        )
        changes_df = _to_storage_format(
            updates_df.unionByName(inserts_df), keys_per_range
        )
        upsert_by_key(table, col("cst_id"), changes_df)
    return changed_count


def read_current_customers(table: Table) -> DataFrame:
    """Read the cleaned customer records written by `upsert_customers`."""
    return table.read().select(*_CURRENT_COLUMNS)


def build_customer_versions(records_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions with contiguous validity periods from dated customer records.

    A new version starts only when a cleaned attribute changes. Records are first deduplicated to
    one per customer per day, which bounds each window partition by the number of calendar days.
    """
    dedup_keys = ["cst_id", "cst_create_date"]
    daily_df = conform_customers(
        first_per_key(
            records_df.dropna(subset=dedup_keys), dedup_keys, CUSTOMER_ATTRIBUTES
        )
    )
    customer_window = Window.partitionBy("cst_id").orderBy("cst_create_date")
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    return (
        daily_df.withColumn(
            "unchanged", attributes.eqNullSafe(lag(attributes).over(customer_window))
        )
        .filter(~col("unchanged"))
        .select(
            "cst_id",
            row_number().over(customer_window).alias("version_no"),
            *CUSTOMER_ATTRIBUTES,
            col("cst_create_date").alias("valid_from"),
            date_sub(lead("cst_create_date").over(customer_window), 1).alias(
                "valid_to"
            ),
        )
    )
