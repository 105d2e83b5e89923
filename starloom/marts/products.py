"""Product rankings, market basket analysis and price elasticity."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    ln,
    regr_sxx,
    regr_sxy,
    rint,
    size,
    try_divide,
    when,
    year,
)

from starloom.functions.amounts import sum_money, total
from starloom.functions.dates import month_start
from starloom.operators.baskets import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from starloom.operators.graph import page_rank
from starloom.operators.grouping import top_per_key
from starloom.operators.joins import lookup_all, measure
from starloom.operators.lineage import checkpoint
from starloom.operators.ordering import rank_with_running_total
from starloom.operators.quantiles import cumulative_distribution, quantile
from starloom.session import run_concurrently

# Exclusive upper bound, per class, on the cumulative revenue share of higher-ranked products.
ABC_THRESHOLDS = {"A": 0.8, "B": 0.95}


def _revenue_desc_order() -> list[Column]:
    return [col("revenue").desc(), col("product_number").asc()]


def top_by_country(lines: DataFrame, catalogue: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` catalogue products by revenue for each country and year."""
    yearly_sales = (
        lines.dropna(subset=["product_number", "order_date"])
        .groupBy("country", year("order_date").alias("order_year"), "product_number")
        .agg(
            sum_money("sales_amount").alias("revenue"), total("quantity").alias("units")
        )
        .join(catalogue, "product_number")
    )
    return top_per_key(
        yearly_sales, ["country", "order_year"], _revenue_desc_order(), top_n
    ).select("country", "order_year", "place", "product_number", "revenue", "units")


def abc_classes(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rank all catalogue products by revenue into classes A to C, or D without positive revenue."""
    product_sales = lines.groupBy("product_number").agg(
        count("*").alias("lines"), sum_money("sales_amount").alias("revenue")
    )
    products = catalogue.join(product_sales, "product_number", "left").fillna(0)
    has_revenue = col("revenue") > 0
    # Whole cents sum exactly, so rounding error cannot misclassify a product at a threshold.
    cents = when(has_revenue, rint(col("revenue") * 100))
    share = col("share_before")
    class_cases = [
        when(share < threshold, name) for name, threshold in ABC_THRESHOLDS.items()
    ]
    return (
        rank_with_running_total(products, _revenue_desc_order(), cents)
        .withColumn(
            "share_before", when(has_revenue, col("total_before") / col("grand_total"))
        )
        .withColumn(
            "abc_class", coalesce(*class_cases, when(has_revenue, "C").otherwise("D"))
        )
        .drop("total_before", "grand_total")
    )


def order_baskets(lines: DataFrame) -> Baskets:
    """Build a basket of known products for each non-null order number."""
    return Baskets.of(lines, "order_number", "product_number")


def pair_association_rules(baskets: Baskets, min_orders: int) -> DataFrame:
    """Compute lift and both confidences for product pairs in at least `min_orders` orders."""
    pairs, item_counts = run_concurrently(
        baskets.entries.sparkSession,
        lambda: checkpoint(find_frequent_pairs(baskets, min_orders)),
        lambda: measure(baskets.items.filter(col("baskets") >= min_orders)),
    )
    lookups = {
        f"product_{side}": item_counts.renamed(f"product_{side}", f"orders_{side}")
        for side in "ab"
    }
    pair_orders = col("orders")
    return lookup_all(
        pairs.toDF("product_a", "product_b", "orders"), lookups
    ).withColumns(
        {
            "confidence_ab": pair_orders / col("orders_a"),
            "confidence_ba": pair_orders / col("orders_b"),
            "lift": pair_orders / col("orders_a") * baskets.count / col("orders_b"),
        }
    )


def frequent_itemsets(
    baskets: Baskets, min_orders: int, min_support: float
) -> DataFrame:
    """Find the product sets that meet both the `min_orders` and `min_support` thresholds."""
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * baskets.count))
    return find_frequent_itemsets(baskets, min_count).select(
        col("items").alias("products"),
        size("items").alias("set_size"),
        col("baskets").alias("orders"),
        try_divide("baskets", lit(baskets.count)).alias("support"),
    )


def copurchase_rank(baskets: Baskets, min_orders: int) -> DataFrame:
    """Compute PageRank on the graph of product pairs that share at least `min_orders` orders."""
    ranks = page_rank(find_frequent_pairs(baskets, min_orders))
    return ranks.withColumnRenamed("node", "product_number")


def price_elasticity(
    lines: DataFrame, products: DataFrame, min_lines: int = 3
) -> DataFrame:
    """Estimate price elasticity per category by regressing log units on log price.

    Each observation is a product-month with at least `min_lines` sales lines, at their median
    price. Both logs are centred per product, so differences between products don't bias the slope.
    """
    valid_lines = lines.dropna(subset=["product_number", "order_date"]).filter(
        (col("quantity") > 0) & (col("price") > 0)
    )
    lines_with_month = valid_lines.withColumn("month", month_start(col("order_date")))
    group_keys = ["product_number", "month"]
    observations = (
        cumulative_distribution(
            lines_with_month, group_keys, "price", units=F.sum("quantity")
        )
        .filter(col("group_rows") >= min_lines)
        .groupBy(group_keys)
        .agg(ln(quantile("price", 50)).alias("x"), ln(F.sum("units")).alias("y"))
    )
    moments = observations.groupBy("product_number").agg(
        count("*").alias("months"),
        regr_sxy("y", "x").alias("xy"),
        regr_sxx("y", "x").alias("xx"),
    )
    categorised = moments.join(products.dropna(subset="category"), "product_number")
    return categorised.groupBy("category").agg(
        count("*").alias("products"),
        F.sum("months").alias("observations"),
        when(F.sum("xx") >= 1e-9, F.sum("xy") / F.sum("xx")).alias("elasticity"),
    )
