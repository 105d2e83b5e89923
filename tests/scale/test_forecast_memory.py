"""Tests that forecast order counts are aggregated in partitions of bounded size."""

from datetime import date

from pyspark.sql.functions import spark_partition_id

from starloom.models.forecast import forecast_demand
from starloom.operators.totals import aggregate_by
from starloom.session import ROWS_IN_MEMORY, ROWS_PER_TASK
from tests.helpers import assert_rows_equal, collect_rows, settings


def test_high_cardinality_aggregation_bounds_partition_size(spark, little_memory):
    totals = aggregate_by(
        spark.range(3000), ["id"], lambda df: df.groupBy("id").count()
    )
    sizes = [
        size for _, size in collect_rows(totals.groupBy(spark_partition_id()).count())
    ]
    assert sum(sizes) == 3000 and max(sizes) <= 200


def test_forecast_is_unchanged_when_hot_keys_are_aggregated_separately(spark):
    sales_df = spark.range(1200).selectExpr(
        "CASE id % 5 WHEN 0 THEN 'HOT' WHEN 1 THEN NULL ELSE string(id % 432) END AS order_number",
        "'C' AS category",
        "string(id % 2) AS subcategory",
        "add_months(DATE'2022-03-01', int(id % 36)) AS order_date",
        "int(id % 7) AS quantity",
    )
    expected = collect_rows(forecast_demand(sales_df, date(2025, 1, 1), 2))
    with settings(spark, {ROWS_IN_MEMORY: "100", ROWS_PER_TASK: "50"}):
        orders_df = sales_df.select("order_number")
        assert_rows_equal(
            forecast_demand(sales_df, date(2025, 1, 1), 2, like=orders_df), expected
        )
    assert len(expected) == 4
