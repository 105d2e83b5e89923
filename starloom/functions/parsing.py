"""Strict parsing of strings into numbers and dates.

Spark's casts are lenient: they accept tabs, `NaN`, `1d` or `2024-1`. Each parser here first
validates its input against the format the feeds allow, with optional surrounding spaces, and
returns null for anything else.
"""

import sys
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Fast-path patterns for common values of each type. A match is known to be valid without parsing.
COMMON_PATTERNS = {
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,18}+(?:\.[0-9]++)?+",
    "date": r"[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
}


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A *+{pattern} *+\z"), text)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign as an integer within the range of `data_type`."""
    return _null_unless_matches(text, _INTEGER).try_cast(data_type)


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    number = _null_unless_matches(text, _DECIMAL).try_cast("double")
    return when(F.abs(number) <= sys.float_info.max, number)


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _null_unless_matches(text, _ISO_DATE).try_cast("date")


# Parser for each non-string data type supported in the feeds.
PARSERS = {
    "int": partial(parse_integer, data_type="int"),
    "bigint": parse_integer,
    "double": parse_double,
    "date": parse_iso_date,
}
