"""Shipping lead time and order backlog reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    last_day,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from starloom.defaults import PLACEHOLDER_DATES
from starloom.functions.amounts import sum_money, total
from starloom.functions.dates import month_number, month_start
from starloom.layers.gold import product_join_key
from starloom.layers.silver import SALES_DATES, clean_sales
from starloom.operators.joins import lookup
from starloom.operators.quantiles import cumulative_distribution, quantile


def shipping_performance(lines: DataFrame) -> DataFrame:
    """Compute mean, median and p90 days to ship and the late shipment rate by country and month.

    Lines with a shipping date before the order date are excluded as invalid.
    """
    shipped = lines.filter(col("shipping_date") >= col("order_date")).select(
        "country",
        month_start(col("order_date")).alias("order_month"),
        datediff("shipping_date", "order_date").alias("wait"),
        (col("shipping_date") > col("due_date")).alias("is_late"),
    )
    group_keys = ["country", "order_month"]
    return (
        cumulative_distribution(
            shipped, group_keys, "wait", due=count("is_late"), late=count_if("is_late")
        )
        .groupBy(group_keys)
        .agg(
            F.sum("rows").alias("lines"),
            (F.sum(col("wait") * col("rows")) / F.sum("rows")).alias("mean_days"),
            quantile("wait", 50).alias("median_days"),
            quantile("wait", 90).alias("p90_days"),
            try_divide(F.sum("late"), F.sum("due")).alias("late_share"),
        )
    )


def _valid_date_or_null(date_col: Column) -> Column:
    earliest, latest = map(lit, PLACEHOLDER_DATES)
    return when((date_col > earliest) & (date_col < latest), date_col)


def compute_month_end_backlog(
    raw_sales: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Compute the unshipped order backlog per product line at each month end before `as_of`.

    Only a raw shipping date of 0 marks a line as still unshipped. An open line is overdue from its
    due date on. Lines with unusable dates are excluded from the backlog and counted separately:

    * `untraceable_lines`, in the order month: the shipping date is missing, unparseable, a
      placeholder or before the order date.
    * `undated_lines`, with a null `month_end`: the order date is missing, unparseable or a
      placeholder.

    `products` maps `product_number` to `product_line`. Lines are pre-aggregated by the months in
    which they are open, and only those aggregates are exploded into monthly rows.
    """
    lines = clean_sales(raw_sales.withColumn("unshipped", col("sls_ship_dt") == 0))
    order_date, ship_date, due_date = (
        _valid_date_or_null(col(name)) for name in SALES_DATES
    )
    is_traceable = col("unshipped") | (ship_date >= order_date)
    months_open = month_number(least(ship_date, lit(as_of))) - month_number(order_date)
    backlog_totals = (
        lookup(
            lines.withColumn("product_number", product_join_key()),
            products,
            "product_number",
        )
        .filter(order_date.isNull() | (order_date < lit(as_of.replace(day=1))))
        .groupBy(
            "product_line",
            month_start(order_date).alias("order_month"),
            when(is_traceable, months_open).alias("months_open"),
            (month_number(due_date) - month_number(order_date)).alias("months_to_due"),
        )
        .agg(count("*").alias("lines"), F.sum("sls_sales").alias("amount"))
    )

    num_months = coalesce("months_open", lit(1))
    month_offset = col("months_waited")
    is_open = col("months_open").isNotNull()
    has_order_date = col("order_month").isNotNull()
    is_overdue = is_open & (month_offset >= col("months_to_due"))
    line_count = col("lines")
    amount = col("amount")
    return (
        backlog_totals.filter(num_months > 0)
        .withColumn("months_waited", explode(sequence(lit(0), num_months - 1)))
        .groupBy(
            "product_line",
            last_day(add_months("order_month", month_offset)).alias("month_end"),
        )
        .agg(
            total(when(is_open, line_count)).alias("open_lines"),
            sum_money(when(is_open, amount)).alias("open_amount"),
            total(when(is_overdue, line_count)).alias("overdue_lines"),
            sum_money(when(is_overdue, amount)).alias("overdue_amount"),
            total(when(has_order_date & ~is_open, line_count)).alias(
                "untraceable_lines"
            ),
            total(when(~has_order_date, line_count)).alias("undated_lines"),
        )
    )
