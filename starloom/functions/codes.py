"""Mapping of source system codes to reporting labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    trim,
    try_element_at,
    upper,
    when,
)

UNKNOWN = "N/A"

# Source codes and their published labels. Existing reports filter on these exact spellings.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Montain", "R": "Road", "T": "Touring", "S": "Others Sales"}
COUNTRIES = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "": UNKNOWN,
}


def _lookup_label(code: Column, labels: Mapping[str, str]) -> Column:
    label_map = create_map(*(lit(text) for entry in labels.items() for text in entry))
    return try_element_at(label_map, upper(trim(code)))


def decode_codes(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces, or to `N/A` if unmapped."""
    return coalesce(_lookup_label(code, labels), lit(UNKNOWN))


def normalize_country(country: Column) -> Column:
    """Map known country codes to names, trim other values, and fill missing ones with `N/A`."""
    return coalesce(_lookup_label(country, COUNTRIES), trim(country), lit(UNKNOWN))


def coalesce_known(primary: Column, fallback: Column) -> Column:
    """Return `primary` unless it is `N/A` or null, otherwise `fallback`, defaulting to `N/A`."""
    return coalesce(when(primary != UNKNOWN, primary), fallback, lit(UNKNOWN))
