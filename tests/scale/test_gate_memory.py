"""Tests that duplicate sales lines are detected in partitions of bounded size."""

from pyspark.sql.functions import spark_partition_id

from starloom.defaults import AS_OF
from starloom.quality.gate import validate_sales
from starloom.schemas import SALES
from tests.helpers import assert_rows_equal, make_df, raw, collect_rows


def test_sales_validation_bounds_partition_size(spark, little_memory, any_scale):
    lines = [(f"O{n}", "P", "1", 20250301, 0, 0, 2.0, 1, 2.0) for n in range(1500)]
    lookup_dfs = make_df(spark, [(1,)], "cst_id long"), make_df(
        spark, [("P",)], "prd_key string"
    )
    sales_df = raw(spark, SALES, [*lines, *[lines[0]] * 50, lines[1]])
    valid_df, rejected_df = validate_sales(sales_df, *lookup_dfs, AS_OF)
    expected = [*[("O0", "repeat")] * 50, ("O1", "repeat")]
    assert_rows_equal(rejected_df.select("sls_ord_num", "reasons"), expected)
    sizes = [
        size for _, size in collect_rows(valid_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(sizes) == 1500 and max(sizes) <= 150
