"""Tests that surrogate keys are added to a large sales batch in partitions of bounded size."""

from pyspark.sql.functions import spark_partition_id

from starloom.incremental import fact
from starloom.schemas import SALES
from starloom.sources.tables import scratch_table
from tests.helpers import assert_rows_equal, raw, collect_rows


def test_keyed_sales_split_large_input_partition_before_sorting(
    spark, little_memory, written
):
    table = scratch_table(spark, "keyed-sales", fact.SEGMENT)
    sales_df = raw(spark, SALES, [("A", "P", str(n)) for n in range(1500)]).coalesce(1)
    customers_df = spark.range(1400).selectExpr(
        "id AS cst_id", "id + 1 AS customer_key"
    )
    fact.add_keyed_sales(table, sales_df, customers_df, batch=1)
    expected = [(str(n), n + 1 if n < 1400 else None) for n in range(1500)]
    assert_rows_equal(table.read().select("sls_cust_id", "customer_key"), expected)
    [staged_df] = written
    assert (
        max(
            size
            for _, size in collect_rows(staged_df.groupBy(spark_partition_id()).count())
        )
        <= 200
    )
