"""Match returns to purchases in last-in, first-out (LIFO) order.

A single global sort assigns a sequence number to every unit purchased or returned. Matching only
needs daily totals per customer and product, so group size is bounded by the number of days, even
for the walk-in account. It pairs ranges of unit numbers, which interval joins map back to lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    avg,
    col,
    collect_list,
    concat,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from starloom.functions.amounts import fill_missing, sum_money, total
from starloom.operators.grouping import union_all
from starloom.operators.joins import lookup
from starloom.operators.lineage import checkpoint
from starloom.operators.ordering import rank_with_running_total

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_number"]
_DAILY_KEY = [*_CUSTOMER_PRODUCT_KEY, "order_date"]

# Minimum bucket width, in consecutive units, for the interval joins.
_BUCKET_UNITS = 64

_INITIAL_HOLDINGS_STATE = """named_struct(
    'held', cast(array() as array<struct<first:long,low:long,high:long>>),
    'taken', cast(array() as array<struct<return_unit:long,purchase_unit:long,units:long>>))"""


@dataclass(frozen=True)
class MatchedReturns:
    """The matched `units` per return-purchase pair, and the returns with unmatched units.

    Lines have no primary key, so `return_no` and `purchase_no` distinguish identical lines.
    """

    matches: DataFrame
    unmatched: DataFrame


def match_returns_to_purchases(lines: DataFrame) -> MatchedReturns:
    """Match each line with a negative quantity to units purchased on or before its date.

    Returns are processed chronologically, each starting from the customer's latest purchase of the
    product. No unit is matched twice. Lines with a null customer, product or date never match.
    """
    quantity = col("quantity").cast("long")
    is_return = col("is_return")
    transactions = lines.filter(quantity != 0).select(
        (quantity < 0).alias("is_return"),
        *_DAILY_KEY,
        "order_number",
        F.abs(quantity).alias("size"),
    )
    returns = checkpoint(transactions.filter(is_return))
    return_keys = returns.select(_CUSTOMER_PRODUCT_KEY).distinct()
    purchases = lookup(
        transactions.filter(~is_return).dropna(subset=_DAILY_KEY),
        return_keys,
        _CUSTOMER_PRODUCT_KEY,
        "left_semi",
    )
    candidates = returns.union(checkpoint(purchases))
    ranked = rank_with_running_total(candidates, transactions.columns, col("size"))
    ranked = ranked.withColumn("first", col("total_before").cast("long"))

    bucket_width = max(_BUCKET_UNITS, int(ranked.agg(avg("size")).first()[0] or 0))
    ranges = _split_ranges_by_line(
        _match_unit_ranges(ranked), ranked.filter(is_return), "return", bucket_width
    )
    ranges = _split_ranges_by_line(
        ranges, ranked.filter(~is_return), "purchase", bucket_width
    )
    matches = checkpoint(ranges.drop("return_unit", "purchase_unit"))

    matched_units = matches.groupBy("return_no").agg(F.sum("units").alias("units"))
    unmatched = (
        ranked.filter(is_return)
        .select(*_CUSTOMER_PRODUCT_KEY, *_prefixed_columns("return"), "size")
        .join(matched_units, "return_no", "left")
        .withColumn("unmatched_units", col("size") - fill_missing(col("units")))
        .filter(col("unmatched_units") > 0)
    )
    return MatchedReturns(matches, unmatched.drop("size", "units"))


def _prefixed_columns(side: str) -> list[Column]:
    suffixes = {"place": "no", "order_number": "order", "order_date": "date"}
    return [
        col(column).alias(f"{side}_{suffix}") for column, suffix in suffixes.items()
    ]


def _match_unit_ranges(ranked: DataFrame) -> DataFrame:
    """Return matched ranges of length `units`, starting at `return_unit` and `purchase_unit`."""

    def daily_aggs(side: str, is_side: Column) -> list[Column]:
        first, size = (when(is_side, col(name)) for name in ("first", "size"))
        return [F.min(first).alias(f"first_{side}"), total(size).alias(side)]

    aggs = [
        *daily_aggs("bought", ~col("is_return")),
        *daily_aggs("returned", col("is_return")),
    ]
    daily_totals = ranked.dropna(subset=_DAILY_KEY).groupBy(_DAILY_KEY).agg(*aggs)
    sorted_days = sort_array(
        collect_list(struct(*daily_totals.columns[len(_CUSTOMER_PRODUCT_KEY) :]))
    )
    matches = aggregate(
        sorted_days, expr(_INITIAL_HOLDINGS_STATE), _update_purchase_stack
    )["taken"]
    return (
        daily_totals.groupBy(_CUSTOMER_PRODUCT_KEY)
        .agg(matches.alias("taken"))
        .select(*_CUSTOMER_PRODUCT_KEY, inline("taken"))
    )


def _update_purchase_stack(state: Column, day: Column) -> Column:
    """Push a day's purchased units onto the `held` stack, then pop its returned units.

    Each stack entry is a lot that spans positions `low` to `high` and starts at unit `first`.
    """
    height = fill_missing(try_element_at(state["held"], lit(-1))["high"])
    peak_height = height + day["bought"]
    final_height = greatest(peak_height - day["returned"], lit(0))
    new_lot = struct(
        day["first_bought"].alias("first"),
        height.alias("low"),
        peak_height.alias("high"),
    )
    stack = when(day["bought"] > 0, array_append(state["held"], new_lot)).otherwise(
        state["held"]
    )

    def match_lot(lot: Column) -> Column:
        lower_bound = greatest(lot["low"], final_height)
        return struct(
            (day["first_returned"] + peak_height - lot["high"]).alias("return_unit"),
            (lot["first"] + lower_bound - lot["low"]).alias("purchase_unit"),
            (lot["high"] - lower_bound).alias("units"),
        )

    def truncate_lot(lot: Column) -> Column:
        return lot.withField("high", least(lot["high"], final_height))

    matches = transform(
        F.filter(stack, lambda lot: lot["high"] > final_height), match_lot
    )
    remaining_lots = transform(
        F.filter(stack, lambda lot: lot["low"] < final_height), truncate_lot
    )
    return struct(
        remaining_lots.alias("held"), concat(state["taken"], matches).alias("taken")
    )


def _split_ranges_by_line(
    ranges: DataFrame, lines: DataFrame, side: str, bucket_width: int
) -> DataFrame:
    """Split ranges at one side's line boundaries and add the matching line to each subrange."""

    def explode_buckets(first: Column, size: Column) -> Column:
        return explode(
            sequence(
                floor(first / bucket_width), floor((first + size - 1) / bucket_width)
            )
        )

    range_start, units, first, size = map(
        col, (f"{side}_unit", "units", "first", "size")
    )
    start = greatest(range_start, first)
    end = least(range_start + units, first + size)
    shifted_starts = {
        name: col(name) + start - range_start
        for name in ("return_unit", "purchase_unit")
    }
    bucketed = lines.select(
        *_prefixed_columns(side),
        first,
        size,
        explode_buckets(first, size).alias("bucket"),
    )
    return (
        ranges.withColumn("bucket", explode_buckets(range_start, units))
        .join(bucketed, "bucket")
        .filter((start < end) & (floor(start / bucket_width) == col("bucket")))
        .withColumns(shifted_starts | {"units": end - start})
        .drop("bucket", "first", "size")
    )


def compute_return_rates(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute unit totals, return rate, mean days to return and net revenue per product."""
    quantity = fill_missing(col("quantity")).cast("long")
    amount = col("sales_amount")
    transactions = lines.select(
        "product_number",
        greatest(quantity, lit(0)).alias("sold"),
        greatest(-quantity, lit(0)).alias("returned"),
        when(quantity < 0, -F.abs(amount)).otherwise(amount).alias("net"),
    )
    days_to_return = datediff("return_date", "purchase_date").cast("double")
    matched = matches.select(
        "product_number", "units", (days_to_return * col("units")).alias("unit_days")
    )
    return (
        union_all([transactions, matched])
        .groupBy("product_number")
        .agg(
            total("sold").alias("sold_units"),
            total("returned").alias("returned_units"),
            total("units").alias("matched_units"),
            try_divide(total("units"), total("sold")).alias("return_rate"),
            try_divide(F.sum("unit_days"), F.sum("units")).alias("mean_days"),
            sum_money("net").alias("net_revenue"),
        )
    )
