"""Cleaning rules: each silver table is derived from the bronze table of the same name."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, lit

from starloom import schemas
from starloom.functions import codes
from starloom.functions.amounts import fill_missing, repair_amount, repair_price
from starloom.functions.dates import coerce_date, null_if_future, parse_yyyymmdd
from starloom.functions.text import (
    remove_chars,
    split_product_key,
    strip_prefix,
    trim_text,
)
from starloom.operators.grouping import Ordering, latest_per_key
from starloom.operators.ordering import with_next_value

# Prefix on customer numbers in the ERP demographics extract.
ERP_ID_PREFIX = "NAS"

# Customer string columns. Their raw values, in this order, break ties between same-day records.
CUSTOMER_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_material_status",
    "cst_gndr",
)

# Raw columns used to sort the versions of a product.
VERSION_ORDER = ("prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line")

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def get_latest_customer_records(records: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest raw record per customer id, plus any named aggregates over its records."""
    return latest_per_key(
        records, ["cst_id"], "cst_create_date", CUSTOMER_ATTRIBUTES, **aggregates
    )


def conform_customers(records: DataFrame) -> DataFrame:
    """Trim names and decode marital status and gender, row by row."""
    marital_status = col("cst_material_status")
    return records.withColumns(
        {
            "cst_firstname": trim_text(col("cst_firstname")),
            "cst_lastname": trim_text(col("cst_lastname")),
            "cst_material_status": codes.decode_codes(
                marital_status, codes.MARITAL_STATUSES
            ),
            "cst_gndr": codes.decode_codes(col("cst_gndr"), codes.CRM_GENDERS),
        }
    )


def clean_customers(records: DataFrame) -> DataFrame:
    """Deduplicate customers by id, keeping and conforming the latest record.

    Records with a null id count as one customer here, so that the quality checks can report them
    before they are deleted.
    """
    return conform_customers(get_latest_customer_records(records))


def drop_null_customer_ids(customers: DataFrame) -> DataFrame:
    """Drop customers with a null id."""
    return customers.filter(col("cst_id").isNotNull())


def with_validity_end(versions: DataFrame, tiebreakers: Ordering = ()) -> DataFrame:
    """Replace the unreliable raw end dates: a version ends the day before the next one starts.

    Versions are grouped by the full raw product key, including the category. `tiebreakers` orders
    versions whose raw values are all equal.
    """
    start_date = coerce_date(
        col("prd_start_dt"), versions.schema["prd_start_dt"].dataType
    )
    with_start = versions.drop("prd_end_dt").withColumn("prd_start_dt", start_date)
    order_by = [*VERSION_ORDER, *tiebreakers]
    with_next_start = with_next_value(
        with_start, ["prd_key"], order_by, "prd_start_dt", "prd_end_dt"
    )
    return with_next_start.withColumn("prd_end_dt", date_sub("prd_end_dt", 1))


def conform_products(versions: DataFrame) -> DataFrame:
    """Split the product key, fill missing costs and decode the product line, row by row."""
    category_key, product_number = split_product_key(col("prd_key"))
    conformed = {
        "prd_id": col("prd_id"),
        "cat_key": category_key,
        "prd_key": product_number,
        "prd_nm": col("prd_nm"),
        "prd_cost": fill_missing(col("prd_cost")),
        "prd_line": codes.decode_codes(col("prd_line"), codes.PRODUCT_LINES),
    }
    other_columns = [name for name in versions.columns if name not in conformed]
    return versions.withColumns(conformed).select(*conformed, *other_columns)


def clean_products(versions: DataFrame) -> DataFrame:
    """Conform every product version and derive its validity period."""
    return conform_products(with_validity_end(versions))


def sales_measure_columns() -> tuple[Column, Column, Column]:
    """Return the amount, quantity and price columns of a sales line."""
    return col("sls_sales"), col("sls_quantity"), col("sls_price")


def sales_cleaning_expressions() -> dict[str, Column]:
    """Map each sales column that needs cleaning to an expression over the raw columns."""
    return {name: parse_yyyymmdd(col(name)) for name in SALES_DATES} | {
        "sls_sales": repair_amount(*sales_measure_columns()),
        "sls_price": repair_price(*sales_measure_columns()),
    }


def clean_sales(lines: DataFrame) -> DataFrame:
    """Parse the dates and repair the amount and price of every sales line.

    Uses a single projection, so both repairs read raw values, no shuffle is needed, and streaming
    DataFrames are supported.
    """
    return lines.withColumns(sales_cleaning_expressions())


def demographic_customer_number() -> Column:
    """Extract the CRM customer number from a raw demographics row."""
    return strip_prefix(col("cid"), ERP_ID_PREFIX)


def location_customer_number() -> Column:
    """Extract the CRM customer number from a raw location row."""
    return remove_chars(col("cid"), "-")


def conform_demographic_ids(demographics: DataFrame) -> DataFrame:
    """Strip the ERP prefix so that ids match CRM customer numbers."""
    return demographics.withColumn("cid", demographic_customer_number())


def clean_demographics(demographics: DataFrame, as_of: date) -> DataFrame:
    """Conform the id, set birth dates after `as_of` to null and decode the gender."""
    return conform_demographic_ids(demographics).withColumns(
        {
            "bdate": null_if_future(col("bdate"), as_of),
            "gen": codes.decode_codes(col("gen"), codes.ERP_GENDERS),
        }
    )


def clean_locations(locations: DataFrame) -> DataFrame:
    """Conform the id to the CRM customer number and normalize the country."""
    return locations.withColumns(
        {
            "cid": location_customer_number(),
            "cntry": codes.normalize_country(col("cntry")),
        }
    )


def clean_categories(categories: DataFrame) -> DataFrame:
    """Select the category columns unchanged, as this table is maintained manually."""
    return categories.select(schemas.BRONZE[schemas.CATEGORIES].names)


def add_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add the load time as a `timestamp_ntz` column, so it is unaffected by time zones."""
    load_timestamp = lit(load_time.replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
    return df.withColumn(schemas.LOAD_TIMESTAMP_COLUMN, load_timestamp)


def build_silver_table(
    table_name: str, bronze: DataFrame, load_time: datetime
) -> DataFrame:
    """Build a silver table by cleaning its bronze rows and adding the load timestamp."""
    cleaners = {
        schemas.CUSTOMERS: clean_customers,
        schemas.PRODUCTS: clean_products,
        schemas.SALES: clean_sales,
        schemas.DEMOGRAPHICS: partial(clean_demographics, as_of=load_time.date()),
        schemas.LOCATIONS: clean_locations,
        schemas.CATEGORIES: clean_categories,
    }
    return add_load_time(cleaners[table_name](bronze), load_time)
