"""Tests that storing and merging into a large month of sales keep partition sizes bounded."""

from datetime import UTC, datetime

from pyspark.sql.functions import spark_partition_id

from starloom.defaults import LOAD_TIME
from starloom.incremental import sales
from starloom.schemas import RESENDS, SALES
from starloom.sources.tables import scratch_table
from tests.helpers import assert_rows_equal, raw, collect_rows


def test_large_month_is_split_across_tasks(spark, little_memory, written):
    lines = [(f"O{n}", "P", "1", 20250301, 0, 0, None, 1, 2.0) for n in range(1500)]
    resent = (
        "O0",
        "P",
        "1",
        20250302,
        0,
        0,
        None,
        9,
        2.0,
        datetime(2025, 4, 1, tzinfo=UTC),
    )
    table = scratch_table(spark, "sales", sales.ORDER_MONTH)
    quarantine = scratch_table(spark, "x")
    sales.store_sales(table, raw(spark, SALES, lines).coalesce(1), LOAD_TIME)
    sales.merge_resends(table, quarantine, raw(spark, RESENDS, [resent]), 1, LOAD_TIME)
    expected = [(f"O{n}", 1 if n else 9) for n in range(1500)]
    assert_rows_equal(table.read().select("sls_ord_num", "sls_quantity"), expected)
    stored_df, _, merged_df = written
    for df in (stored_df, merged_df):
        assert (
            max(
                size
                for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
            )
            <= 200
        )
