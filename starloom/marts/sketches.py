"""Compact, mergeable sketches that approximate metrics that are expensive to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    year,
)

from starloom.functions.dates import month_start

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error below 1%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def build_monthly_buyer_sketches(lines: DataFrame) -> DataFrame:
    """Build an HLL sketch of distinct buyers and a line count per product line and month."""
    return (
        lines.dropna(subset=["customer_id", "order_date"])
        .groupBy("product_line", month_start(col("order_date")).alias("month"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall by merging the monthly sketches."""
    periods = sketches.withColumns(
        {"year": trunc("month", "year"), "all": lit(None).cast("date")}
    ).unpivot(["product_line", "lines", "sketch"], None, "grain", "period_start")
    return periods.groupBy("product_line", "grain", "period_start").agg(
        F.sum("lines").alias("lines"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )


def estimate_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the given percentiles (0-100) of the order amount for each year."""
    fractions = [percentile / 100 for percentile in percentiles]
    amounts = percentile_approx("amount", fractions, _PERCENTILE_ACCURACY)
    return (
        orders.dropna(subset="order_date")
        .groupBy(year("order_date").alias("order_year"))
        .agg(
            count("*").alias("orders"),
            map_from_arrays(lit(list(percentiles)), amounts).alias("amounts"),
        )
        .select("order_year", "orders", explode("amounts").alias("percent", "amount"))
        .select("order_year", "percent", "orders", "amount")
    )
