"""Revenue reports by product hierarchy, customer demographics and time period."""

from datetime import date
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    explode,
    floor,
    grouping_id,
    lag,
    lit,
    spark_partition_id,
    try_divide,
    when,
)

from starloom.defaults import EARLIEST_ORDER_DATE
from starloom.functions.amounts import sum_money, to_cents, total
from starloom.functions.dates import age_in_years, month_number, month_start


def build_hierarchy_rollup(lines: DataFrame, has_hot_order: bool = True) -> DataFrame:
    """Roll up lines, orders, units and revenue by product (depth 3), subcategory, category and overall.

    Each order has one row flagged per group it appears in, which makes distinct order counts
    additive like the other metrics. This costs one shuffle of the lines. If an order may be too
    large for a task (`has_hot_order`), an extra shuffle pre-aggregates it to one row per product.
    """
    hierarchy = ("category", "subcategory", "product_number")
    order_number = col("order_number")
    # Null order numbers are not counted as orders, so any salt that spreads them out is safe.
    null_salt = when(order_number.isNull(), spark_partition_id())
    lines = lines.withColumns({"stray": null_salt, "lines": lit(1)})
    sums = [F.sum(name).alias(name) for name in ("lines", "quantity", "sales_amount")]
    if has_hot_order:
        lines = lines.groupBy(order_number, "stray", *hierarchy).agg(*sums)
    order_window = Window.partitionBy(order_number, "stray").orderBy(*hierarchy)
    levels = (order_number, *map(col, hierarchy))
    changes = (~level.eqNullSafe(lag(level).over(order_window)) for level in levels)
    first_row_flags = {
        f"orders_{depth}": order_number.isNotNull() & changed
        for depth, changed in enumerate(accumulate(changes, or_))
    }
    per_product = (
        lines.withColumns(first_row_flags)
        .groupBy(*hierarchy)
        .agg(*sums, *(count_if(name).alias(name) for name in first_row_flags))
    )
    depth = len(hierarchy) - bit_count(grouping_id())
    metrics = {
        "lines": F.sum("lines"),
        "orders": array(*map(F.sum, first_row_flags))[depth],
        "units": total("quantity"),
        "revenue": sum_money("sales_amount"),
    }
    return (
        per_product.rollup(*hierarchy)
        .agg(
            depth.alias("depth"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("depth", *hierarchy, *metrics)
    )


def demographic_cube(lines: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Build a cube of lines, buyers and revenue by country, gender, marital status and age band.

    Each customer belongs to exactly one cell at the finest grain, so distinct customer counts are
    additive and the sixteen grouping sets are computed from those cells instead of the lines.
    """
    dimensions = ("country", "gender", "marital_status")
    age_band = (floor(age_in_years(col("birthdate"), as_of) / 10) * 10).cast("int")
    base_cells = (
        lines.groupBy("customer_id")
        .agg(count("*").alias("lines"), F.sum("sales_amount").alias("revenue"))
        .join(customers.withColumn("is_known", lit(True)), "customer_id", "left")
        .groupBy(*dimensions, age_band.alias("age_band"))
        .agg(
            F.sum("lines").alias("lines"),
            count("is_known").alias("customers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return (
        base_cells.cube(*dimensions, "age_band")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("lines").alias("lines"),
            F.sum("customers").alias("customers"),
            sum_money("revenue").alias("revenue"),
        )
        .select("rolled_up", *base_cells.columns)
    )


def compute_monthly_trend(lines: DataFrame) -> DataFrame:
    """Compute monthly revenue per product line, with prior-month, prior-year and YTD values."""
    month = col("order_month")
    month_window = Window.partitionBy("product_line").orderBy(month_number(month))
    ytd_window = Window.partitionBy("product_line", F.year(month)).orderBy(month)

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(month_window.rangeBetween(-months, -months))

    return (
        lines.dropna(subset="order_date")
        .groupBy("product_line", month_start(col("order_date")).alias("order_month"))
        .agg(sum_money("sales_amount").alias("revenue"))
        .withColumns(
            {
                "previous_month": lag_revenue(1),
                "previous_year": lag_revenue(12),
                "year_to_date": to_cents(F.sum("revenue").over(ytd_window)),
            }
        )
    )


def _compare_with_previous_year(
    lines: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Return units and revenue in cents per product and completed year, with prior-year values."""
    year = col("order_year")
    is_previous = col("years_back") == 1
    is_sale = (col("quantity") > 0) & (col("sales_amount") > 0)
    metrics = ("units", "cents")
    return (
        lines.filter(is_sale & (col("order_date") >= lit(EARLIEST_ORDER_DATE)))
        .groupBy("product_number", F.year("order_date").alias("order_year"))
        .agg(
            F.sum("quantity").alias("units"),
            F.round(F.sum("sales_amount") * 100).alias("cents"),
        )
        .join(products, "product_number")
        .withColumn("years_back", explode(lit([0, 1])))
        .groupBy(
            "category", "product_number", (year + col("years_back")).alias("order_year")
        )
        .agg(
            *(total(when(~is_previous, col(name))).alias(name) for name in metrics),
            *(
                total(when(is_previous, col(name))).alias(f"{name}_before")
                for name in metrics
            ),
        )
        .filter(year < as_of.year)
    )


def build_yearly_revenue_bridge(
    lines: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Build a year-over-year revenue bridge per category that reconciles to the cent.

    For a product sold in both years, `volume_effect` is the change in units at the prior year's
    average price, and `price_effect` is the residual. Other products are classified as new or lost.
    Returns and lines with unknown products are excluded.
    """
    units = col("units")
    prior_units = col("units_before")
    cents = col("cents")
    prior_cents = col("cents_before")
    sold_both_years = (units > 0) & (prior_units > 0)
    cents_at_prior_price = when(
        sold_both_years, F.round(try_divide(prior_cents * units, prior_units))
    )
    components = {
        "previous_revenue": prior_cents,
        "lost_products": when(units == 0, -prior_cents),
        "volume_effect": cents_at_prior_price - prior_cents,
        "price_effect": cents - cents_at_prior_price,
        "new_products": when(prior_units == 0, cents),
        "revenue": cents,
    }
    return (
        _compare_with_previous_year(lines, products, as_of)
        .groupBy("category", "order_year")
        .agg(
            *(
                (total(component) / 100).alias(name)
                for name, component in components.items()
            )
        )
    )
