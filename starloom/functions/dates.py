"""Date conversion and calendar arithmetic, independent of the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    floor,
    lit,
    make_date,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
    when,
)
from pyspark.sql.types import DataType, DateType

_NULL_DATE_SORT_KEY = 2**31 - 1
_SECONDS_PER_DAY = 24 * 60 * 60


def parse_yyyymmdd(date_int: Column) -> Column:
    """Parse an eight-digit yyyymmdd integer as a date, returning null for invalid values.

    Uses arithmetic instead of a date format to avoid per-row string allocation and exceptions.
    """
    year = (date_int / 10000).cast("int")
    month = (date_int / 100).cast("int") % 100
    day = date_int % 100
    is_valid_year_month = date_int.between(10000101, 99991231) & month.between(1, 12)
    # An out-of-range day rolls over into another month, so its day of month no longer matches.
    candidate_date = date_add(make_date(year, month, lit(1)), day - 1)
    return when(
        is_valid_year_month, when(dayofmonth(candidate_date) == day, candidate_date)
    )


def to_yyyymmdd(value: date) -> int:
    """Convert a date to the yyyymmdd integer format used by the raw sales feed."""
    return value.year * 10000 + value.month * 100 + value.day


def coerce_date(value: Column, data_type: DataType) -> Column:
    """Return a date column unchanged, and parse any other type as yyyymmdd."""
    return (
        value
        if isinstance(data_type, DateType)
        else parse_yyyymmdd(value.try_cast("int"))
    )


def null_if_future(date_col: Column, as_of: date) -> Column:
    """Replace dates after `as_of` with null."""
    return when(date_col <= lit(as_of), date_col)


def date_desc_sort_key(date_col: Column) -> Column:
    """Return an ascending sort key that orders dates from newest to oldest, with nulls last."""
    return coalesce(-unix_date(date_col), lit(_NULL_DATE_SORT_KEY))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def week_start(date_col: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(date_col, weekday(date_col))


def month_number(date_col: Column) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def age_in_years(birthdate: Column, as_of: date) -> Column:
    """Return the age in completed years on `as_of`."""
    birthday_mmdd = F.month(birthdate) * 100 + dayofmonth(birthdate)
    is_before_birthday = birthday_mmdd > as_of.month * 100 + as_of.day
    return as_of.year - F.year(birthdate) - is_before_birthday.cast("int")
