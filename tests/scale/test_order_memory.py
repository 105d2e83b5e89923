"""Tests that orders are aggregated in partitions of bounded size."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from starloom.marts.sales import summarize_orders
from tests.helpers import assert_rows_equal, make_df, collect_rows


def test_order_summary_bounds_partition_size(spark, little_memory, any_scale):
    lines = [(f"O{n}", n, None, 1, 2.0) for n in range(1500)]
    lines += [(order, n, None, 2, 0.5) for order in ("HOT", None) for n in range(100)]
    ddl = "order_number string, customer_id int, order_date date, quantity int, sales_amount double"
    orders_df = summarize_orders(make_df(spark, lines, ddl))
    actual = collect_rows(orders_df.withColumn("task", spark_partition_id()))
    expected = [(f"O{n}", n, None, 1, 1, 2.0, False) for n in range(1500)]
    assert_rows_equal(
        [row[:-1] for row in actual],
        [*expected, ("HOT", 0, None, 100, 200, 50.0, True)],
    )
    assert max(Counter(row[-1] for row in actual).values()) <= 150
