"""Detect anomalous orders that rule-based checks miss, and rank them for review.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012): a histogram of each
feature is built over all orders, and each order is scored by the rarity of its feature values.
The score is additive, so the top contributing feature can be reported.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    create_map,
    datediff,
    greatest,
    lit,
    ln,
    log1p,
    rint,
    signum,
    try_element_at,
    when,
)

from starloom.functions.amounts import sum_money
from starloom.operators.joins import lookup
from starloom.operators.lineage import checkpoint
from starloom.operators.ordering import add_surrogate_key

# Features are natural logs: a bin spans a factor of about 1.6, and doubles need under 6,000 bins.
BINS_PER_UNIT = 2

_OUTPUT_COLUMNS = ("order_number", "customer_id", "order_date", "lines", "amount")


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value.cast("double")))


def _max_by_magnitude(value: Column) -> Column:
    """Aggregate to the value with the largest magnitude, preserving its sign."""
    return when(F.max(value) >= -F.min(value), F.max(value)).otherwise(F.min(value))


def _build_order_features(lines: DataFrame) -> DataFrame:
    lines = checkpoint(lines.drop("due_date"))
    log_price = ln("price")
    mean_log_prices = lines.groupBy("product_number").agg(
        avg(log_price).alias("usual_price")
    )
    days_to_ship = datediff("shipping_date", "order_date")
    orders = checkpoint(
        lookup(lines.dropna(subset="order_number"), mean_log_prices, "product_number")
        .groupBy("order_number")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_date").alias("order_date"),
            count("*").alias("lines"),
            sum_money("sales_amount").alias("amount"),
            ln(count("*")).alias("line_count"),
            _max_by_magnitude(_signed_log(col("quantity"))).alias("quantity"),
            _max_by_magnitude(log_price - col("usual_price")).alias(
                "price_for_product"
            ),
            F.min(log_price - ln("cost")).alias("markup"),
            _max_by_magnitude(_signed_log(days_to_ship)).alias("shipping_time"),
        )
    )
    log_amount = ln("amount")
    mean_log_amounts = orders.groupBy("customer_id").agg(
        avg(log_amount).alias("usual_amount")
    )
    return (
        lookup(orders, mean_log_amounts, "customer_id")
        .withColumn("amount_for_customer", log_amount - col("usual_amount"))
        .drop("usual_amount")
    )


def _compute_feature_scores(
    binned: DataFrame, feature_names: list[str]
) -> dict[str, Column]:
    """Score each feature as log(largest bin count / count of the order's bin), or 0 if unknown."""
    histograms: dict[str, dict[float, int]] = defaultdict(dict)
    feature_bins = (
        binned.select(feature_names).unpivot([], feature_names, "trait", "bin").dropna()
    )
    for feature, value, order_count in (
        feature_bins.groupBy("trait", "bin").count().collect()
    ):
        histograms[feature][value] = order_count

    def score_feature(feature: str) -> Column:
        counts = histograms[feature]
        bin_scores = {
            value: math.log(max(counts.values()) / n) for value, n in counts.items()
        }
        score_map = create_map(
            *(lit(number) for entry in bin_scores.items() for number in entry)
        )
        return coalesce(
            try_element_at(score_map.cast("map<double,double>"), feature), lit(0.0)
        )

    return {feature: score_feature(feature) for feature in feature_names}


def score_orders(lines: DataFrame) -> DataFrame:
    """Return each order's anomaly `score`, 1-based rank (`place`) and top feature (`main_reason`).

    `lines` are denormalized sales lines with `customer_id`, `product_number` and `cost`.
    """
    features = _build_order_features(lines)
    feature_names = [name for name in features.columns if name not in _OUTPUT_COLUMNS]
    binned = features.withColumns(
        {name: rint(col(name) * BINS_PER_UNIT) for name in feature_names}
    )
    feature_scores = binned.withColumns(_compute_feature_scores(binned, feature_names))
    max_score = greatest(*feature_names)
    reasons = [
        when((col(name) == max_score) & (max_score > 0), name) for name in feature_names
    ]
    scored = feature_scores.select(
        *_OUTPUT_COLUMNS,
        sum(map(col, feature_names)).alias("score"),
        coalesce(*reasons).alias("main_reason")
    )
    return add_surrogate_key(scored, "place", [col("score").desc(), "order_number"])
