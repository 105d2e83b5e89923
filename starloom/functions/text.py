"""String cleansing and key normalization. "Space" means U+0020; other whitespace is preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    replace,
    rtrim,
    substr,
    substring,
    trim,
    upper,
    when,
)


def trim_text(text: Column) -> Column:
    """Remove leading and trailing spaces."""
    return trim(text)


def is_padded(text: Column) -> Column:
    """Return whether the text starts or ends with a space."""
    return text.startswith(" ") | text.endswith(" ")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def normalize_join_key(key: Column) -> Column:
    """Normalize a business key so that comparisons ignore case and trailing spaces."""
    return upper(rtrim(key))


def normalize_order_number(order_number: Column) -> Column:
    """Trim and uppercase an order number for use as the order key, returning null if blank."""
    return upper(empty_to_null(trim(order_number)))


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading `prefix`, ignoring case."""
    has_prefix = upper(substring(text, 1, len(prefix))) == prefix.upper()
    return when(has_prefix, substr(text, lit(len(prefix) + 1))).otherwise(text)


def remove_chars(text: Column, chars: str) -> Column:
    """Remove all occurrences of each character in `chars`."""
    for char in chars:
        text = replace(text, lit(char))
    return text


def split_product_key(key: Column) -> tuple[Column, Column]:
    """Split a key like `DR-CB-QX-163` into category code `DR_CB` and product number `QX-163`."""
    category = replace(substring(key, 1, 5), lit("-"), lit("_"))
    return category, substr(key, lit(7))
