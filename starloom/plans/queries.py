"""Queries that run each load plan on a folder of extracts against a new scratch warehouse."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starloom.defaults import LOAD_TIME
from starloom.functions.dates import parse_yyyymmdd
from starloom.operators.grouping import union_all
from starloom.plans.bronze_load import load_bronze, store_bronze
from starloom.plans.erasure import erase_customers, count_stored_rows
from starloom.plans.quality_run import run_quality
from starloom.plans.refresh import refresh_warehouse, resume_refresh
from starloom.plans.releases import ReleaseStore
from starloom.schemas import (
    BRONZE,
    CATEGORIES,
    CUSTOMERS,
    FEED_LINES,
    FEEDS,
    PRODUCTS,
    SALES,
)
from starloom.session import create_literal_df
from starloom.sources import archive, csv_feeds
from starloom.sources.extracts import Extracts, TableProvider
from starloom.sources.files import scratch_folder
from starloom.sources.tables import scratch_table
from starloom.sources.warehouse import (
    Warehouse,
    scratch_location_and_name,
    scratch_warehouse,
)

__all__ = [
    "warehouse_setup",
    "bronze_rejects",
    "bronze_sales_ingest",
    "bronze_master_ingest",
    "warehouse_refresh_resume",
    "gold_releases",
]


def _restore_delivery_to_scratch(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = FEEDS
) -> str:
    lines_df = Extracts(spark, data_dir)[FEED_LINES]
    return archive.restore_latest_delivery(
        lines_df, scratch_folder(spark, "deliveries"), feeds
    )


def _create_empty_bronze_warehouse(
    spark: SparkSession, feeds: Sequence[str] = FEEDS
) -> Warehouse:
    warehouse = scratch_warehouse(spark)
    for feed in feeds:
        warehouse.bronze.table(feed).create(BRONZE[feed])
    return warehouse


def _load_latest_bronze_warehouse(
    spark: SparkSession, data_dir: str, feeds: Sequence[str]
) -> Warehouse:
    warehouse = _create_empty_bronze_warehouse(spark, feeds)
    load_bronze(
        warehouse,
        _restore_delivery_to_scratch(spark, data_dir, feeds),
        feeds,
        stop_at_failure=False,
    )
    return warehouse


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts, reset the warehouse, and list each table's columns and row count."""
    warehouse = scratch_warehouse(spark)
    store_bronze(warehouse, Extracts(spark, data_dir))
    warehouse.reset()
    columns, labeled_dfs = [], []
    for layer_name, layer in warehouse.layers.items():
        for name in layer.table_names():
            df = layer.by_name(name)
            columns += [
                (layer_name, name, ordinal, *field)
                for ordinal, field in enumerate(df.dtypes, 1)
            ]
            labeled_dfs.append(
                df.select(lit(layer_name).alias("layer"), lit(name).alias("table_name"))
            )
    columns_df = create_literal_df(
        spark,
        columns,
        "layer string, table_name string, column_no int, column_name string, column_type string",
    )
    counts_df = (
        union_all(labeled_dfs)
        .groupBy("layer", "table_name")
        .agg(count("*").alias("table_rows"))
    )
    return columns_df.join(counts_df, ["layer", "table_name"], "left").fillna(
        0, "table_rows"
    )


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archived lines that do not match their feed's schema, with the reason for each."""
    quarantine = scratch_table(spark, "rejected-lines")
    lines_df = archive.get_data_lines(Extracts(spark, data_dir)[FEED_LINES])
    quarantine.replace(csv_feeds.rejected_lines(lines_df))
    return quarantine.read()


def bronze_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the raw sales table from the CSV files of the latest delivery."""
    return _load_latest_bronze_warehouse(spark, data_dir, [SALES]).bronze[SALES]


def bronze_master_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union the five raw master tables from the latest delivery, tagged by table name."""
    feeds = [feed for feed in FEEDS if feed != SALES]
    bronze = _load_latest_bronze_warehouse(spark, data_dir, feeds).bronze
    return union_all(
        bronze[feed].select(lit(feed).alias("table_name"), "*") for feed in feeds
    )


def warehouse_refresh_resume(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime = LOAD_TIME,
    stop_after: str = f"silver.{PRODUCTS}",
) -> DataFrame:
    """Stop and resume a refresh, then report each table's run number and row count."""
    location, name = scratch_location_and_name(spark)
    delivery = _restore_delivery_to_scratch(spark, data_dir)
    refresh_warehouse(spark, delivery, location, load_time, name, stop_after)
    return (
        resume_refresh(spark, location, name)
        .to_frame(spark)
        .filter(col("layer") != "audit")
        .select("layer", "table_name", "run_no", "table_rows")
    )


def gold_releases(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Create a release per complete delivery and report which closed months each one restates."""
    lines_df = Extracts(spark, data_dir)[FEED_LINES]
    deliveries_dir = scratch_folder(spark, "deliveries")
    archive.restore_files(lines_df, deliveries_dir)
    releases = ReleaseStore(spark, scratch_folder(spark, "releases"))
    for delivery_date in archive.list_delivery_dates(lines_df):
        releases.add(
            archive.delivery_folder(deliveries_dir, delivery_date),
            delivery_date,
            load_time,
        )
    return releases.restatements()
