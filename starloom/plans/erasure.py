"""Erasure of long-inactive customers from all three layers. Their sales are kept but unlinked."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    shiftright,
    when,
)

from starloom.functions.dates import parse_yyyymmdd
from starloom.functions.text import normalize_join_key
from starloom.layers.gold import customer_join_key
from starloom.layers.silver import (
    demographic_customer_number,
    drop_null_customer_ids,
    location_customer_number,
)
from starloom.operators.grouping import union_all
from starloom.operators.joins import Measured, lookup, measure
from starloom.plans.gold_publish import VIEWS, publish_gold
from starloom.plans.silver_load import load_silver, purge_unidentified_customers
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS, FEEDS, LOCATIONS, SALES
from starloom.session import map_concurrently
from starloom.sources.extracts import TableProvider
from starloom.sources.tables import list_tables
from starloom.sources.warehouse import Warehouse

# Each bitmap is a single long covering 64 consecutive ids.
_BITMAP_BITS = 6


def _bitmap_no(customer_id: Column) -> Column:
    return shiftright(customer_id, _BITMAP_BITS)


def _customer_bit_mask(customer_id: Column) -> Column:
    bit_position = customer_id.bitwiseAND(2**_BITMAP_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)


@dataclass(frozen=True)
class ExpiredCustomerKeys:
    """The customer ids and customer numbers to erase, each in a `key` column."""

    ids: Measured
    numbers: Measured

    @cached_property
    def _bitmaps(self) -> Measured:
        key = col("key")
        ids_by_bitmap = self.ids.rows.groupBy(_bitmap_no(key).alias("_bitmap_no"))
        return measure(
            ids_by_bitmap.agg(bit_or(_customer_bit_mask(key)).alias("_bitmap"))
        )

    def flagged(self, df: DataFrame, customer_id: Column) -> DataFrame:
        """Add a boolean `expired` column indicating whether each row's `customer_id` has expired.

        The ids are joined as bitmaps, so far more fit in a broadcast than with one row per id.
        """
        keyed_df = df.withColumn("_bitmap_no", _bitmap_no(customer_id))
        is_expired = coalesce(
            col("_bitmap").bitwiseAND(_customer_bit_mask(customer_id)) != 0, lit(False)
        )
        joined_df = lookup(keyed_df, self._bitmaps, "_bitmap_no", hashed=True)
        return joined_df.select(*df.columns, is_expired.alias("expired"))


def find_expired_customers(
    bronze: TableProvider, cutoff_date: date
) -> ExpiredCustomerKeys:
    """Find the ids and numbers of customers whose latest record and order precede `cutoff_date`.

    Ids with no dates are retained, as are customer numbers shared with a retained id.
    """
    customers_df = drop_null_customer_ids(bronze[CUSTOMERS])
    key = col("key")
    registrations_df = customers_df.select("cst_id", "cst_create_date", lit(True))
    orders_df = bronze[SALES].select(
        customer_join_key(), parse_yyyymmdd(col("sls_order_dt")), lit(False)
    )
    activity_by_id = (
        registrations_df.union(orders_df).toDF("key", "day", "known").groupBy(key)
    )
    is_expired = (bool_or("known") & (F.max("day") < lit(cutoff_date))).alias("expired")
    expired_ids = measure(activity_by_id.agg(is_expired).filter("expired"))

    flagged_df = lookup(
        customers_df.select(col("cst_id").alias("key"), "cst_key"), expired_ids, "key"
    )
    by_number = flagged_df.groupBy(normalize_join_key(col("cst_key")).alias("key"))
    numbers_df = by_number.agg(bool_and(col("expired").isNotNull()).alias("expired"))
    return ExpiredCustomerKeys(
        expired_ids, measure(numbers_df.filter(col("expired") & (key != "")))
    )


def _drop_expired_rows(df: DataFrame, key: Column, expired_keys: Measured) -> DataFrame:
    return lookup(df.withColumn("key", key), expired_keys, "key", "left_anti").drop(
        "key"
    )


def _build_erased_tables(
    bronze: TableProvider, expired_keys: ExpiredCustomerKeys
) -> dict[str, DataFrame]:
    """Build the post-erasure contents of each bronze table that references customers."""
    customers_df = expired_keys.flagged(bronze[CUSTOMERS], col("cst_id")).filter(
        ~col("expired")
    )
    number_sources = {
        DEMOGRAPHICS: (bronze[DEMOGRAPHICS], demographic_customer_number()),
        LOCATIONS: (bronze[LOCATIONS], location_customer_number()),
        CUSTOMERS: (customers_df.drop("expired"), col("cst_key")),
    }
    sales_df = expired_keys.flagged(bronze[SALES], customer_join_key())
    retained_id = when(~col("expired"), col("sls_cust_id"))
    return {SALES: sales_df.withColumn("sls_cust_id", retained_id).drop("expired")} | {
        name: _drop_expired_rows(df, normalize_join_key(number), expired_keys.numbers)
        for name, (df, number) in number_sources.items()
    }


def _find_remaining_expired_keys(
    warehouse: Warehouse, expired_keys: ExpiredCustomerKeys
) -> DataFrame:
    """Return the expired customer ids and numbers still present in any stored table."""
    bronze = warehouse.bronze
    silver = warehouse.silver
    dimension_df = warehouse.gold[VIEWS["dim_customers"]]
    id_sources, number_sources = [(dimension_df, col("customer_id"))], [
        (dimension_df, col("customer_number"))
    ]
    for layer in (bronze, silver):
        id_sources += [
            (layer[CUSTOMERS], col("cst_id")),
            (layer[SALES], customer_join_key()),
        ]
        number_sources.append((layer[CUSTOMERS], col("cst_key")))
    for name, raw_number in (
        (DEMOGRAPHICS, demographic_customer_number()),
        (LOCATIONS, location_customer_number()),
    ):
        number_sources += [(bronze[name], raw_number), (silver[name], col("cid"))]

    def union_keys(sources: list[tuple[DataFrame, Column]]) -> DataFrame:
        return union_all(df.select(column.alias("key")) for df, column in sources)

    normalized_sources = [
        (df, normalize_join_key(number)) for df, number in number_sources
    ]
    remaining_ids_df = expired_keys.flagged(union_keys(id_sources), col("key")).filter(
        "expired"
    )
    remaining_numbers_df = lookup(
        union_keys(normalized_sources), expired_keys.numbers, "key", "left_semi"
    )
    return remaining_ids_df.select(col("key").cast("string")).union(
        remaining_numbers_df
    )


def erase_customers(
    warehouse: Warehouse, cutoff_date: date, load_time: datetime
) -> list[str]:
    """Erase expired customers from bronze, rebuild silver and gold, and verify the result.

    Customers are selected by `find_expired_customers`. All rewritten bronze tables are staged
    before any is committed. Previous versions of each layer's tables are deleted if this
    application wrote them. The folders of any other versions are returned, and the erasure is
    complete only once those are removed. Delivered files, quarantined lines, and incremental and
    streaming tables are not searched.
    """
    spark, bronze = warehouse.spark, warehouse.bronze
    expired_keys = find_expired_customers(bronze, cutoff_date)
    erased_tables = _build_erased_tables(bronze, expired_keys)
    if expired_keys.ids.row_count:
        staged_folders = map_concurrently(
            spark,
            lambda name: bronze.table(name).stage(erased_tables[name]),
            erased_tables,
        )
        for (name, df), folders in zip(
            erased_tables.items(), staged_folders, strict=True
        ):
            bronze.table(name).commit(folders, df.schema)
    load_silver(warehouse, load_time, tables=list(erased_tables)).raise_on_failure()
    purge_unidentified_customers(warehouse)
    publish_gold(warehouse, only_stale=True)
    if not _find_remaining_expired_keys(warehouse, expired_keys).isEmpty():
        raise RuntimeError(
            f"{warehouse.location} still names erased customers; is a load running?"
        )
    layers = warehouse.layers.values()
    tables = (table for layer in layers for table in list_tables(spark, layer.path))
    return [folder for table in tables for folder in table.discard_own_retired()]


def count_stored_rows(
    warehouse: Warehouse,
) -> dict[tuple[str, str], tuple[int, int | None]]:
    """Map each (layer, table) to its row count and, for sales, its count of null customer keys."""
    customer_key_cols = {SALES: "sls_cust_id", "fact_sales": "customer_key"}
    table_refs = [(layer, name) for layer in ("bronze", "silver") for name in FEEDS]

    def count_rows(layer: str, name: str) -> DataFrame:
        null_key_count = (
            count_if(col(customer_key_cols[name]).isNull())
            if name in customer_key_cols
            else lit(None)
        )
        df = warehouse.layers[layer][VIEWS.get(name, name)]
        stats_df = df.agg(
            lit(layer), lit(name), count("*"), null_key_count.cast("long")
        )
        return stats_df.toDF("layer", "name", "rows", "unlinked")

    counts_df = union_all(
        count_rows(*ref) for ref in table_refs + [("gold", view) for view in VIEWS]
    )
    return {row[:2]: row[2:] for row in counts_df.collect()}
