"""Cleaned sales partitioned by order month, with monthly backfills and upserts of resent orders."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starloom.functions.amounts import sum_money
from starloom.functions.dates import month_start, to_yyyymmdd
from starloom.functions.text import normalize_order_number
from starloom.incremental.merge import upsert_by_key
from starloom.layers.silver import clean_sales, add_load_time
from starloom.operators.joins import lookup, measure
from starloom.schemas import LOAD_TIMESTAMP_COLUMN
from starloom.sources.tables import Table

# Partition column: the first day of the order month, or null if there is no valid order date.
ORDER_MONTH = "order_month"


def _to_storage_format(raw_lines: DataFrame, load_time: datetime) -> DataFrame:
    if "sent_at" not in raw_lines.columns:
        raw_lines = raw_lines.withColumn("sent_at", lit(None).cast("timestamp"))
    cleaned = add_load_time(clean_sales(raw_lines), load_time)
    return cleaned.withColumn(ORDER_MONTH, month_start(col("sls_order_dt")))


def store_sales(table: Table, raw_sales: DataFrame, load_time: datetime) -> None:
    """Clean all sales lines and overwrite the table, which is partitioned by `ORDER_MONTH`."""
    table.replace(
        table.clustered(_to_storage_format(raw_sales, load_time), raw_sales.count())
    )


def reload_months(
    table: Table,
    raw_sales: DataFrame,
    first_month: date,
    last_month: date,
    load_time: datetime,
) -> None:
    """Overwrite only the partitions from `first_month` through `last_month`, inclusive.

    The filter uses the raw integer dates so that it can be pushed down to the scan. Resent orders
    keep their resent lines, regardless of which months the original and resent lines fall in.
    """
    month_indices = range(
        first_month.year * 12 + first_month.month - 1,
        last_month.year * 12 + last_month.month,
    )
    months = [date(index // 12, index % 12 + 1, 1) for index in month_indices]
    if not months:
        raise ValueError(
            f"the range of months from {first_month} to {last_month} is empty"
        )
    in_range = col("sls_order_dt").between(
        to_yyyymmdd(months[0]), to_yyyymmdd(months[-1]) + 30
    )
    rows = _to_storage_format(raw_sales.filter(in_range), load_time).dropna(
        subset=ORDER_MONTH
    )
    if table.exists():
        resent_lines = table.read().dropna(subset="sent_at")
        order_key = normalize_order_number(col("sls_ord_num"))
        resent_orders = resent_lines.select(order_key.alias("order")).distinct()
        rows = lookup(
            rows.withColumn("order", order_key), resent_orders, "order", "left_anti"
        ).drop("order")
        rows = rows.unionByName(resent_lines.filter(col(ORDER_MONTH).isin(months)))
    table.replace_partitions(table.clustered(rows), months)


def get_monthly_totals(table: Table) -> DataFrame:
    """Return the line count, revenue, and first and last load timestamps for each month."""
    return (
        table.read()
        .groupBy(ORDER_MONTH)
        .agg(
            count("*").alias("lines"),
            sum_money("sls_sales").alias("revenue"),
            F.min(LOAD_TIMESTAMP_COLUMN).alias("first_loaded"),
            F.max(LOAD_TIMESTAMP_COLUMN).alias("last_loaded"),
        )
    )


def has_order_key_and_sent_time() -> Column:
    """Return whether a resent line has both an order key and a `sent_at` timestamp."""
    return (
        normalize_order_number(col("sls_ord_num")).isNotNull()
        & col("sent_at").isNotNull()
    )


def merge_resends(
    table: Table,
    quarantine_table: Table,
    resends: DataFrame,
    batch: int,
    load_time: datetime,
) -> int:
    """Upsert resent orders and return the number of orders changed.

    The latest message for an order replaces all its stored lines, so a message must not span
    batches. It is applied only if it is newer than the stored version, so batches may arrive out
    of order or be replayed. Lines missing an order key or `sent_at` are appended to
    `quarantine_table`, once per `batch` number.
    """
    quarantine_table.append(resends.filter(~has_order_key_and_sent_time()), batch)
    order_key = normalize_order_number(col("sls_ord_num"))
    valid_resends = resends.filter(has_order_key_and_sent_time()).withColumn(
        "order", order_key
    )
    latest_messages = measure(
        valid_resends.groupBy("order").agg(F.max("sent_at").alias("sent_at"))
    )

    stored_resends = table.read().dropna(subset="sent_at")
    applied_messages = stored_resends.select(
        order_key.alias("order"), col("sent_at").alias("applied_at")
    )
    stale_messages = lookup(applied_messages, latest_messages, "order", "inner").filter(
        "applied_at >= sent_at"
    )
    updates = measure(
        latest_messages.rows.join(
            stale_messages.select("order").distinct(), "order", "left_anti"
        )
    )
    if updates.row_count:
        lines = (
            lookup(valid_resends, updates, ["order", "sent_at"], "left_semi")
            .drop("order")
            .distinct()
        )
        upsert_by_key(table, order_key, _to_storage_format(lines, load_time))
    return updates.row_count
