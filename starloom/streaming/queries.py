"""Queries that replay the extracts through each streaming job into new scratch tables."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starloom.layers import gold
from starloom.layers import queries as layers
from starloom.session import run_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.files import scratch_folder
from starloom.sources.tables import scratch_table
from starloom.streaming import jobs
from starloom.streaming.runner import StreamJob

__all__ = [
    "stream_feed_ingest",
    "stream_fact_sales",
    "stream_latest_customers",
    "stream_weekly_revenue",
    "stream_order_state",
    "stream_quality_monitor",
]


def _replay_stream(
    kind: type[StreamJob], spark: SparkSession, data_dir: str, *args: Any
) -> DataFrame:
    job = kind(spark, scratch_folder(spark, "stream"), *args)
    job.replay(Extracts(spark, data_dir)[job.source])
    return job.read()


def _materialize_dimension(dimension_df: DataFrame) -> DataFrame:
    table = scratch_table(dimension_df.sparkSession, "dimension")
    table.replace(dimension_df)
    return table.read()


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of CSV lines and return the cleaned sales lines from all deliveries."""
    return _replay_stream(jobs.FeedIngest, spark, data_dir)


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table from a stream, using keys from the materialized dimensions."""
    key_lookups = run_concurrently(
        spark,
        lambda: gold.build_customer_key_lookup(
            _materialize_dimension(layers.gold_dim_customers(spark, data_dir))
        ),
        lambda: gold.build_product_key_lookup(
            _materialize_dimension(layers.dated_dim_products(spark, data_dir))
        ),
    )
    return _replay_stream(
        jobs.FactFeed, spark, data_dir, gold.SurrogateKeys(*key_lookups)
    )


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each customer from an unordered stream."""
    return _replay_stream(jobs.LatestCustomers, spark, data_dir)


def stream_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly line counts, units and revenue from a stream that may contain duplicates."""
    return _replay_stream(jobs.WeeklyRevenue, spark, data_dir)


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resent order's current state, handling late, split and duplicate messages."""
    return _replay_stream(jobs.OrderState, spark, data_dir)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid line counts and alerts for each seven-day window of the resends stream."""
    return _replay_stream(jobs.QualityMonitor, spark, data_dir)
