"""Forecast monthly demand per subcategory as prior-year level * damped trend * seasonal index.

Seasonality and trend come from a classical decomposition of order counts, which, unlike units,
are robust to a single bulk order. Subcategory ratios are noisy, so each is shrunk towards its
category's ratio, which is in turn shrunk towards the overall ratio.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from starloom.functions.amounts import fill_missing, total
from starloom.functions.dates import month_number
from starloom.operators.joins import lookup
from starloom.operators.lineage import checkpoint
from starloom.operators.totals import aggregate_by

# Decay factor for seasonality: the weight of each year relative to the following year.
YEARLY_WEIGHT = 0.9

# Prior strength: the parent group's ratio is weighted as this many of the child group's orders.
PRIOR_ORDERS = 1000

# Fraction of last year's growth that is expected to continue.
TREND_DAMPING = 0.5


def forecast_demand(
    lines: DataFrame, cutoff: date, months: int, like: DataFrame | None = None
) -> DataFrame:
    """Return forecast, actual and baseline units for `months` months, starting at the cutoff month.

    The baseline is the mean of the preceding 12 months. Only the actuals use later lines.
    `like` is an optional, cheaper source of the same order numbers; see `aggregate_by`.
    """
    if not 1 <= months <= 12:
        raise ValueError(f"can forecast 1 to 12 months ahead, not {months}")
    series = _build_monthly_series(_aggregate_order_units(lines, cutoff, like), months)
    step = col("step")
    stats = checkpoint(
        series.withColumn("step", explode(sequence(lit(0), lit(months - 1)))).select(
            "category",
            "subcategory",
            step,
            _units_in(step).alias("actual_units"),
            (_sum_over_year(lit(-12), _units_in) / 12).alias("baseline_units"),
            *_seasonality_stats(step),
            *_growth_stats(),
        )
    )
    smoothed = _with_smoothed_ratios(stats, ["season", "growth"])
    growth = least(greatest("growth", lit(0.5)), lit(2.0))
    years_past_baseline = (step + 6.5) / 12
    trend = F.pow(growth, TREND_DAMPING * years_past_baseline)
    return smoothed.select(
        "subcategory",
        add_months(lit(cutoff.replace(day=1)), step).alias("forecast_month"),
        "actual_units",
        "baseline_units",
        (col("baseline_units") * trend * col("season")).alias("forecast_units"),
    )


def _aggregate_order_units(
    lines: DataFrame, cutoff: date, like: DataFrame | None
) -> DataFrame:
    """Sum `units` sold per order, subcategory and month, including lines with no order number."""
    month_offset = month_number(col("order_date")) - month_number(lit(cutoff))
    group_keys = ["order_number", "category", "subcategory", "month"]
    sales = (
        lines.dropna(subset=["subcategory", "order_date"])
        .filter(col("quantity") > 0)
        .withColumn("month", month_offset)
    )

    def sum_units(df: DataFrame) -> DataFrame:
        return df.groupBy(group_keys).agg(F.sum("quantity").alias("units"))

    return aggregate_by(sales, ["order_number"], sum_units, like)


def _build_monthly_series(order_totals: DataFrame, months: int) -> DataFrame:
    """Build a `sales` map, keyed by month offset from the cutoff, per subcategory with history."""
    month = col("month")
    is_past = month < 0
    entry = struct(month, struct("units", "orders"))
    return (
        order_totals.groupBy("category", "subcategory", month)
        .agg(F.sum("units").alias("units"), count("order_number").alias("orders"))
        .groupBy("subcategory", month)
        .agg(
            F.min("category").alias("category"),
            *(F.sum(name).alias(name) for name in ("units", "orders")),
        )
        .groupBy("subcategory")
        .agg(
            coalesce(F.min(when(is_past, col("category"))), lit("")).alias("category"),
            map_from_entries(collect_list(when(month < months, entry))).alias("sales"),
            F.min(when(is_past, month)).alias("first_month"),
        )
        .dropna(subset="first_month")
    )


def _units_in(month: Column) -> Column:
    return fill_missing(try_element_at("sales", month)["units"])


def _orders_in(month: Column) -> Column:
    return fill_missing(try_element_at("sales", month)["orders"])


def _sum_over_months(months: Column, value_fn: Callable[[Column], Column]) -> Column:
    return aggregate(months, lit(0.0), lambda acc, month: acc + value_fn(month))


def _sum_over_year(
    start_month: Column, value_fn: Callable[[Column], Column] = _orders_in
) -> Column:
    return _sum_over_months(sequence(start_month, start_month + 11), value_fn)


def _has_trailing_year_orders(month: Column) -> Column:
    """Check for orders in the year ending at `month`, so an early outlier cannot start a series."""
    return _sum_over_year(month - 11) > 0


def _seasonality_stats(step: Column) -> list[Column]:
    """Return weighted sums of orders and centred moving averages for this month in past years."""

    def has_full_window(month: Column) -> Column:
        return (month + 6 < 0) & _has_trailing_year_orders(month - 6)

    def centred_moving_average(month: Column) -> Column:
        return (_sum_over_year(month - 6) + _sum_over_year(month - 5)) / 24

    def weighted_sum(value_fn: Callable[[Column], Column]) -> Column:
        return _sum_over_months(
            valid_months,
            lambda month: value_fn(month) * F.pow(YEARLY_WEIGHT, -month / 12 - 1),
        )

    valid_months = F.filter(sequence(step, "first_month", lit(-12)), has_full_window)
    return [
        weighted_sum(_orders_in).alias("season_seen"),
        weighted_sum(centred_moving_average).alias("season_base"),
    ]


def _growth_stats() -> list[Column]:
    """Return order counts for each of the last two years, or 0 unless on sale throughout both."""
    has_full_history = _has_trailing_year_orders(lit(-24))
    return [
        when(has_full_history, _sum_over_year(lit(start_month)))
        .otherwise(0.0)
        .alias(name)
        for name, start_month in (("growth_seen", -12), ("growth_base", -24))
    ]


def _with_smoothed_ratios(stats: DataFrame, ratios: Sequence[str]) -> DataFrame:
    """Add each `<name>_seen` / `<name>_base` ratio, shrunk towards its parent groups' ratios."""
    stat_columns = [
        f"{ratio}_{suffix}" for ratio in ratios for suffix in ("seen", "base")
    ]

    def sum_by(*keys: str) -> DataFrame:
        return stats.groupBy(*keys).agg(
            *(total(name).alias(name) for name in stat_columns)
        )

    def shrink_to_prior(with_prior: DataFrame) -> DataFrame:
        smoothed = {
            ratio: (col(f"{ratio}_seen") + PRIOR_ORDERS * col(ratio))
            / (col(f"{ratio}_base") + PRIOR_ORDERS)
            for ratio in ratios
        }
        return with_prior.withColumns(smoothed).drop(*stat_columns)

    overall_ratios = shrink_to_prior(
        sum_by("step").withColumns(dict.fromkeys(ratios, lit(1.0)))
    )
    category_ratios = shrink_to_prior(
        lookup(sum_by("category", "step"), overall_ratios, "step")
    )
    return shrink_to_prior(lookup(stats, category_ratios, ["category", "step"]))
