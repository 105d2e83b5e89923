"""Repair, validation and aggregation of monetary amounts and quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

HALF_CENT = 0.005


def fill_missing(value: Column, default: float = 0) -> Column:
    """Replace nulls with `default`, leaving all other values, including negatives, unchanged."""
    return coalesce(value, lit(default))


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return `quantity * abs(price)`; if that is null, use the source amount when positive."""
    return coalesce(quantity * F.abs(price), when(amount > 0, amount))


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the source price if positive, otherwise the unrepaired amount divided by quantity."""
    return when(price > 0, price).otherwise(try_divide(amount, quantity))


def is_inconsistent(
    amount: Column, quantity: Column, price: Column, tolerance: float = 0.0
) -> Column:
    """Return true unless all three are positive and `amount` matches `quantity * price`.

    A difference of up to `tolerance` counts as a match. The result is never null.
    """
    all_positive = (amount > 0) & (quantity > 0) & (price > 0)
    expected = quantity * price
    amount_matches = (
        F.abs(amount - expected) <= tolerance if tolerance else amount == expected
    )
    return ~coalesce(all_positive & amount_matches, lit(False))


def to_cents(amount: Column) -> Column:
    """Round the amount to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2)


def total(value: Column | str) -> Column:
    """Sum a column, treating nulls as 0."""
    return fill_missing(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary column, treating nulls as 0, and round to two decimal places."""
    return to_cents(total(amount))
