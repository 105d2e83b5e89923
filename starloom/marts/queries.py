"""Report entry points. Each takes a directory of extracts and reads only the tables it needs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.defaults import AS_OF
from starloom.incremental.queries import customer_history
from starloom.layers import queries as layers
from starloom.marts import (
    customers,
    products,
    returns,
    revenue,
    sales,
    shipping,
    sketches,
)
from starloom.operators.baskets import Baskets
from starloom.operators.skew import has_hot_key
from starloom.schemas import CUSTOMERS, SALES
from starloom.session import run_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.tables import scratch_table

__all__ = [
    "sales_mart",
    "order_summary",
    "sales_at_historic_cost",
    "sales_at_historic_customer",
    "revenue_rollup",
    "demographic_cube",
    "monthly_revenue_trend",
    "revenue_bridge",
    "top_products_by_country",
    "product_abc_classes",
    "basket_pairs",
    "frequent_product_sets",
    "product_copurchase_rank",
    "price_elasticity",
    "customer_rfm",
    "cohort_retention",
    "rolling_active_customers",
    "shipping_performance",
    "order_backlog",
    "sales_return_matching",
    "approx_distinct_buyers",
    "approx_order_value_quantiles",
]

_CUSTOMER_COLUMNS = ("customer_id", "country", "gender", "marital_status", "birthdate")


def _load_customers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    attributes = [name for name in columns if name != "customer_id"]
    if not attributes:
        return sales.get_distinct_customer_ids(Extracts(spark, data_dir)[CUSTOMERS])
    silver_customers = layers.silver_customers(spark, data_dir)
    locations = layers.silver_locations(spark, data_dir)
    if attributes == ["country"]:
        return sales.get_customer_countries(silver_customers, locations)
    demographics = layers.silver_demographics(spark, data_dir)
    return sales.build_customer_profiles(
        silver_customers, demographics, locations
    ).select("customer_id", *attributes)


def _load_products(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    attributes = [name for name in columns if name != "product_number"]
    versions = layers.product_versions(spark, data_dir)
    if not attributes:
        return sales.get_distinct_product_numbers(versions)
    skip_categories = {"category", "subcategory", "maintenance"}.isdisjoint(attributes)
    categories = None if skip_categories else layers.product_categories(spark, data_dir)
    return sales.build_product_profiles(versions, categories).select(
        "product_number", *attributes
    )


def _load_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.select_sales_lines(layers.silver_sales(spark, data_dir))


def load_enriched_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load denormalized sales lines, joining only the requested customer and product columns.

    Source tables that supply none of the requested columns are not read.
    """
    customer_columns = [name for name in columns if name in _CUSTOMER_COLUMNS]
    product_columns = [name for name in columns if name not in _CUSTOMER_COLUMNS]
    profiles = run_concurrently(
        spark,
        lambda: (
            _load_customers(spark, data_dir, *customer_columns)
            if customer_columns
            else None
        ),
        lambda: (
            _load_products(spark, data_dir, *product_columns)
            if product_columns
            else None
        ),
    )
    return sales.denormalize_sales(layers.silver_sales(spark, data_dir), *profiles)


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return products.order_baskets(
        load_enriched_lines(spark, data_dir, "product_number")
    )


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the denormalized sales table with all its dimension attributes."""
    table = scratch_table(spark, "sales-mart")
    columns = (*_CUSTOMER_COLUMNS, "category", "subcategory", "product_line")
    table.replace(load_enriched_lines(spark, data_dir, *columns))
    return table.read()


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its customer, date and totals."""
    lines = load_enriched_lines(spark, data_dir, "customer_id")
    return sales.summarize_orders(lines, like=_load_sales_lines(spark, data_dir))


def sales_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sales line's margin using the product cost as of its order date."""
    return sales.join_product_cost_as_of(
        layers.silver_sales(spark, data_dir), layers.product_versions(spark, data_dir)
    )


def sales_at_historic_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sales line to the CRM customer record as of its order date."""
    return sales.join_customer_as_of(
        layers.silver_sales(spark, data_dir), customer_history(spark, data_dir)
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue per product, with subtotals and a grand total."""
    lines_with_order_number = _load_sales_lines(spark, data_dir).dropna(
        subset="order_number"
    )
    lines, has_hot_order = run_concurrently(
        spark,
        lambda: load_enriched_lines(spark, data_dir, "category", "subcategory"),
        lambda: has_hot_key(lines_with_order_number, ["order_number"]),
    )
    return revenue.build_hierarchy_rollup(lines, has_hot_order)


def demographic_cube(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a cube of buyers and revenue by country, gender, marital status and age."""
    profiles = _load_customers(spark, data_dir, *_CUSTOMER_COLUMNS)
    return revenue.demographic_cube(_load_sales_lines(spark, data_dir), profiles, as_of)


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue per product line with prior periods."""
    return revenue.compute_monthly_trend(
        load_enriched_lines(spark, data_dir, "product_line")
    )


def revenue_bridge(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Split each category's yearly revenue change into volume, price and assortment effects."""
    profiles = _load_products(spark, data_dir, "category")
    return revenue.build_yearly_revenue_bridge(
        _load_sales_lines(spark, data_dir), profiles, as_of
    )


def top_products_by_country(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue for each country and year."""
    lines = load_enriched_lines(spark, data_dir, "country")
    return products.top_by_country(lines, _load_products(spark, data_dir), top_n)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every product and assign its ABC class by cumulative revenue share."""
    return products.abc_classes(
        _load_sales_lines(spark, data_dir), _load_products(spark, data_dir)
    )


def basket_pairs(spark: SparkSession, data_dir: str, min_orders: int = 5) -> DataFrame:
    """Find product pairs that are frequently bought together, with confidence and lift."""
    return products.pair_association_rules(_load_baskets(spark, data_dir), min_orders)


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 10, min_support: float = 0.001
) -> DataFrame:
    """Find frequent itemsets of any size as candidates for product bundles."""
    return products.frequent_itemsets(
        _load_baskets(spark, data_dir), min_orders, min_support
    )


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return products.copurchase_rank(_load_baskets(spark, data_dir), min_orders)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of monthly unit sales per category."""
    profiles = _load_products(spark, data_dir, "category")
    return products.price_elasticity(_load_sales_lines(spark, data_dir), profiles)


def customer_rfm(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute every buyer's recency, frequency and spend, and score each from 1 to 5."""
    return customers.rfm_scores(
        customers.rfm_metrics(order_summary(spark, data_dir), as_of)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the share of each monthly cohort of new customers that buys in later months."""
    return customers.cohort_retention(
        _load_sales_lines(spark, data_dir), _load_customers(spark, data_dir), as_of
    )


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers over the trailing 7, 30 and 90 days for every calendar day."""
    return customers.rolling_active(
        _load_sales_lines(spark, data_dir), _load_customers(spark, data_dir)
    )


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days to ship and the late shipment rate per country and order month."""
    return shipping.shipping_performance(
        load_enriched_lines(spark, data_dir, "country")
    )


def order_backlog(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Report open and overdue sales lines and amounts at each month end."""
    profiles = _load_products(spark, data_dir, "product_line")
    return shipping.compute_month_end_backlog(
        Extracts(spark, data_dir)[SALES], profiles, as_of
    )


def sales_return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returns to purchases, store the matches, and report return rates and net revenue."""
    lines = load_enriched_lines(spark, data_dir, "customer_id", "product_number")
    match_result = returns.match_returns_to_purchases(lines)
    matches_table = scratch_table(spark, "return-matches")
    matches_table.replace(match_result.matches)
    scratch_table(spark, "unmatched-returns").replace(match_result.unmatched)
    return returns.compute_return_rates(lines, matches_table.read())


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product line and period from stored monthly sketches."""
    sketch_table = scratch_table(spark, "buyer-sketches")
    lines = load_enriched_lines(spark, data_dir, "customer_id", "product_line")
    sketch_table.replace(sketches.build_monthly_buyer_sketches(lines))
    return sketches.estimate_buyers_by_period(sketch_table.read())


def approx_order_value_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate order value percentiles for each year."""
    orders = sales.summarize_orders(_load_sales_lines(spark, data_dir))
    return sketches.estimate_order_value_quantiles(orders, percentiles)
