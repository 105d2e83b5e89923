"""Customer RFM, cohort retention and rolling activity metrics.

Sales lines are aggregated to distinct days or months per customer before any join or window, so
even a hot key such as the walk-in account contributes at most one row per day or month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from starloom.defaults import EARLIEST_ORDER_DATE
from starloom.functions.amounts import sum_money, total
from starloom.functions.dates import month_number, month_start
from starloom.operators.lineage import checkpoint
from starloom.operators.quantiles import cumulative_distribution, quantile

_QUINTILES = (20, 40, 60, 80)


def _filter_valid_customer_and_date(df: DataFrame, as_of: date) -> DataFrame:
    is_valid_date = col("order_date").between(lit(EARLIEST_ORDER_DATE), lit(as_of))
    return df.filter(col("customer_id").isNotNull() & is_valid_date)


def rfm_metrics(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's days since last order, order count and total spend as of a date."""
    return (
        _filter_valid_customer_and_date(orders, as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count("*").alias("orders"),
            sum_money("amount").alias("spend"),
        )
    )


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5 by quintile.

    A score is 1, plus 1 for each 20% of customers who rank strictly lower. That equals counting the
    quintile thresholds a value exceeds, so twelve exact thresholds replace three global rankings.
    """
    metrics = checkpoint(metrics)
    score_inputs = {
        "r_score": -col("recency_days"),
        "f_score": col("orders"),
        "m_score": col("spend"),
    }
    unpivoted = metrics.select(
        *(metric.cast("double").alias(score) for score, metric in score_inputs.items())
    ).unpivot([], list(score_inputs), "score", "merit")
    thresholds = dict(
        cumulative_distribution(unpivoted, ["score"], "merit")
        .groupBy("score")
        .agg(array(*(quantile("merit", percent) for percent in _QUINTILES)))
        .collect()
    )
    return metrics.withColumns(
        {
            score: sum(
                (
                    (metric > threshold).cast("int")
                    for threshold in thresholds.get(score, [])
                ),
                lit(1),
            )
            for score, metric in score_inputs.items()
        }
    )


def cohort_retention(lines: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly retention and revenue for `customers`, grouped by first purchase month."""
    month = col("month")
    cohort = col("cohort_month")
    months_since = month_number(month) - month_number(cohort)
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy(cohort))
    return (
        _filter_valid_customer_and_date(lines, as_of)
        .groupBy("customer_id", month_start(col("order_date")).alias("month"))
        .agg(F.sum("sales_amount").alias("amount"))
        .join(customers, "customer_id")
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
        .groupBy(cohort, months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), sum_money("amount").alias("revenue"))
        .select(
            cohort,
            "months_since",
            "active_customers",
            cohort_size.alias("cohort_size"),
            (col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def rolling_active(
    lines: DataFrame, customers: DataFrame, window_days: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Compute exact daily counts of distinct `customers` who ordered in each trailing window.

    On any day, a customer is represented by their latest order to date. Orders are aggregated by
    date and by the number of days they remain the latest, so only those aggregates are exploded
    over the following days, never the customer rows.
    """
    max_days = max(window_days)
    order_date = col("order_date")
    age = col("age")
    next_order_date = lead(order_date).over(
        Window.partitionBy("customer_id").orderBy(order_date)
    )
    last_age = least(datediff(next_order_date, order_date), lit(max_days)) - 1
    expiry_counts = (
        lines.select("customer_id", order_date)
        .dropna()
        .distinct()
        .join(customers, "customer_id")
        .select(order_date, last_age.alias("last_age"))
        .groupBy(order_date, "last_age")
        .count()
        .groupBy(order_date)
        .agg(
            map_from_entries(collect_list(struct("last_age", "count"))).alias("ending")
        )
    )
    age_desc_window = Window.partitionBy(order_date).orderBy(age.desc())
    return (
        expiry_counts.withColumn("age", explode(sequence(lit(0), lit(max_days - 1))))
        .select(order_date, age, try_element_at("ending", age).alias("ending"))
        .withColumn("still_latest", F.sum("ending").over(age_desc_window))
        .dropna(subset="still_latest")
        .groupBy(date_add(order_date, age).alias("calendar_date"))
        .agg(
            *(
                total(when(age < n, col("still_latest"))).alias(f"active_{n}")
                for n in window_days
            )
        )
    )
