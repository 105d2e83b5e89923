"""Tests that approximate aggregates and samples stay within error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from starloom.functions.text import normalize_order_number
from starloom.marts import queries as marts
from starloom.marts import sketches
from starloom.quality import profiling
from starloom.quality import queries as quality
from starloom.schemas import LOCATIONS, SALES
from starloom.sources.extracts import Extracts
from tests.helpers import (
    assert_rows_equal,
    run_sql_definition,
    make_df,
    raw,
    collect_rows,
)


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def test_approx_distinct_buyers_within_tolerance_for_every_period(spark, sample):
    buyers = defaultdict(list)
    sales = run_sql_definition(
        sample, "sales_mart", "product_line, order_date, customer_id"
    )
    for product_line, day, buyer in sales:
        if day and buyer is not None:
            period_starts = {
                "month": day.replace(day=1),
                "year": date(day.year, 1, 1),
                "all": None,
            }
            for period in period_starts.items():
                buyers[product_line, *period].append(buyer)
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(marts.approx_distinct_buyers(spark, sample))
    }
    assert estimates == {
        period: (len(ids), pytest.approx(len(set(ids)), rel=0.03, abs=1))
        for period, ids in buyers.items()
    }


def test_buyer_is_counted_once_across_duplicates_and_months(spark):
    months = [date(2025, 1, 1), date(2025, 2, 1)]
    lines = [(None, month, 7) for month in months * 2] + [
        (None, None, 8),
        (None, months[0], None),
    ]
    sketches_df = sketches.build_monthly_buyer_sketches(
        make_df(spark, lines, "product_line string, order_date date, customer_id long")
    )
    rollups = [(None, "year", months[0], 4, 1), (None, "all", None, 4, 1)]
    monthly = [(None, "month", month, 2, 1) for month in months]
    assert_rows_equal(
        sketches.estimate_buyers_by_period(sketches_df), monthly + rollups
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    amounts = defaultdict(list)
    orders = run_sql_definition(
        data_dir, "order_summary", "year(order_date), amount", "order_date NOT NULL"
    )
    for year, amount in sorted(orders):
        amounts[year].append(amount)
    estimates = collect_rows(marts.approx_order_value_quantiles(spark, data_dir))
    assert len({row[:2] for row in estimates}) == len(estimates) == 5 * len(amounts)
    for year, percent, order_count, amount in estimates:
        lower = bisect_left(amounts[year], amount)
        upper = bisect_right(amounts[year], amount)
        rank = percent / 100 * order_count
        tolerance = 0.0002 * order_count + 1
        assert order_count == len(amounts[year])
        assert lower < upper and lower <= rank + tolerance and upper >= rank - tolerance


def test_heavy_hitters_are_exactly_the_keys_meeting_threshold(spark, sample):
    sales = Extracts(spark, sample)[SALES].toArrow()
    expected = [
        (column, key, count)
        for column in ("sls_cust_id", "sls_prd_key")
        for key, count in Counter(sales[column].to_pylist()).items()
        if key is not None and count >= 0.005 * sales.num_rows
    ]
    assert_rows_equal(quality.approx_heavy_keys(spark, sample), expected)


def test_heavy_hitter_at_threshold_is_found_in_long_tail(spark):
    row_id = col("id")
    key = (
        when(row_id % 100 == 0, "on the limit")
        .when(row_id.between(1, 99), "")
        .when(row_id < 60_000, row_id.cast("string"))
    )
    df = spark.range(100_000).select(
        key.alias("key"), lit(None).cast("string").alias("void")
    )
    assert_rows_equal(
        profiling.find_heavy_hitters(df, ["key", "void"], 0.01),
        [("key", "on the limit", 1000)],
    )


def test_audit_sample_selects_complete_orders_at_requested_rate(spark, sample):
    def get_order_key(line):
        return (line[0] or "").strip(" ").upper()

    lines = collect_rows(Extracts(spark, sample)[SALES])
    sampled_lines = collect_rows(quality.audit_sample(spark, sample))
    sampled_orders = set(map(get_order_key, sampled_lines))
    expected = 0.02 * len(set(map(get_order_key, lines)))
    assert abs(len(sampled_orders) - expected) <= 4 * math.sqrt(expected)
    assert_rows_equal(
        sampled_lines, [line for line in lines if get_order_key(line) in sampled_orders]
    )
    assert_rows_equal(quality.audit_sample(spark, sample), sampled_lines)
    assert sampled_orders != set(
        map(get_order_key, collect_rows(quality.audit_sample(spark, sample, seed=1)))
    )


@pytest.mark.parametrize(("fraction", "expected"), [(1, [("a",), (" A ",)]), (0, [])])
def test_lines_without_order_number_are_never_sampled(spark, fraction, expected):
    df = raw(spark, SALES, [("a",), (" A ",), ("  ",), (None,)]).select("sls_ord_num")
    assert_rows_equal(
        profiling.sample_groups(
            df, normalize_order_number(col("sls_ord_num")), fraction
        ),
        expected,
    )


def test_preview_returns_five_source_rows(spark, sample):
    preview = Counter(collect_rows(quality.preview_locations(spark, sample)))
    assert preview.total() == 5 and preview <= Counter(
        collect_rows(Extracts(spark, sample)[LOCATIONS])
    )
