"""Incremental load queries, each run on a directory of extracts against new scratch tables."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.defaults import LOAD_TIME, PREVIOUS_LOAD_TIME
from starloom.functions.dates import parse_yyyymmdd
from starloom.incremental import customers, fact, products, sales
from starloom.schemas import CUSTOMERS, LOAD_TIMESTAMP_COLUMN, PRODUCTS, RESENDS, SALES
from starloom.sources.extracts import Extracts
from starloom.sources.tables import scratch_table

__all__ = [
    "customers_upsert",
    "customer_history",
    "product_versions_merge",
    "sales_resend_merge",
    "sales_month_backfill",
    "sales_late_customer_keys",
]

# Start dates of the second and third batches.
BATCH_STARTS = (date(2025, 1, 1), date(2025, 7, 1))


def _build_period_filters(date_col: Column, boundaries: Sequence[date]) -> list[Column]:
    """Build filters that split rows at each boundary date; null dates go in the first period."""
    between = [
        (date_col >= lit(start)) & (date_col < lit(end))
        for start, end in pairwise(boundaries)
    ]
    return [
        date_col.isNull() | (date_col < lit(boundaries[0])),
        *between,
        date_col >= lit(boundaries[-1]),
    ]


def customers_upsert(
    spark: SparkSession, data_dir: str, batch_starts: Sequence[date] = BATCH_STARTS
) -> DataFrame:
    """Upsert customers in batches with stable surrogate keys, replaying the last batch once."""
    records = Extracts(spark, data_dir)[CUSTOMERS]
    table = scratch_table(spark, "customers", customers.KEY_RANGE)
    batches = list(
        enumerate(_build_period_filters(col("cst_create_date"), batch_starts), start=1)
    )
    for batch_id, batch_filter in (*batches, batches[-1]):
        customers.upsert_customers(table, records.filter(batch_filter), batch_id)
    return customers.read_current_customers(table)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer record with its validity period."""
    return customers.build_customer_versions(Extracts(spark, data_dir)[CUSTOMERS])


def product_versions_merge(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Load product versions before `cutoff`, merge in the rest, and report the changes."""
    versions = Extracts(spark, data_dir)[PRODUCTS]
    table = scratch_table(spark, "product-history", products.SEGMENT)
    is_old, is_new = _build_period_filters(col("prd_start_dt"), [cutoff])
    products.merge_versions(table, versions.filter(is_old), batch=1)
    products.merge_versions(table, versions.filter(is_new), batch=2)
    return products.read_history_with_actions(table, batch=2)


def sales_resend_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored sales after merging a batch of resent orders and replaying it once."""
    extracts = Extracts(spark, data_dir)
    table = scratch_table(spark, "sales", sales.ORDER_MONTH)
    quarantine_table = scratch_table(spark, "resends-set-aside")
    sales.store_sales(table, extracts[SALES], PREVIOUS_LOAD_TIME)
    for _ in range(2):
        sales.merge_resends(
            table, quarantine_table, extracts[RESENDS], batch=1, load_time=LOAD_TIME
        )
    return table.read().drop(LOAD_TIMESTAMP_COLUMN, sales.ORDER_MONTH)


def sales_month_backfill(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 1, 1),
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Load sales, backfill a range of months, and return monthly totals and load timestamps."""
    raw_sales = Extracts(spark, data_dir)[SALES]
    table = scratch_table(spark, "sales", sales.ORDER_MONTH)
    sales.store_sales(table, raw_sales, PREVIOUS_LOAD_TIME)
    sales.reload_months(table, raw_sales, first_month, last_month, LOAD_TIME)
    return sales.get_monthly_totals(table)


def sales_late_customer_keys(
    spark: SparkSession, data_dir: str, batch_starts: Sequence[date] = BATCH_STARTS
) -> DataFrame:
    """Load customers and sales in batches, resolving keys for late-arriving customers."""
    extracts = Extracts(spark, data_dir)
    customer_table = scratch_table(spark, "customers", customers.KEY_RANGE)
    fact_table = scratch_table(spark, "keyed-sales", fact.SEGMENT)
    customer_filters = _build_period_filters(col("cst_create_date"), batch_starts)
    sales_filters = _build_period_filters(
        parse_yyyymmdd(col("sls_order_dt")), batch_starts
    )
    for batch_id, (customer_filter, sales_filter) in enumerate(
        zip(customer_filters, sales_filters, strict=True), start=1
    ):
        customers.upsert_customers(
            customer_table, extracts[CUSTOMERS].filter(customer_filter), batch_id
        )
        fact.add_keyed_sales(
            fact_table,
            extracts[SALES].filter(sales_filter),
            customer_table.read(),
            batch_id,
        )
    return fact_table.read().drop(fact.SEGMENT)
