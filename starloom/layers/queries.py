"""Queries that compute the silver and gold tables directly from a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.defaults import AS_OF
from starloom.layers import gold, silver
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starloom.session import run_concurrently
from starloom.sources.extracts import Extracts

__all__ = [
    "silver_customers",
    "silver_products",
    "silver_sales",
    "silver_demographics",
    "silver_locations",
    "gold_dim_customers",
    "gold_dim_products",
    "gold_fact_sales",
]


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest CRM record for each customer, with trimmed names and decoded labels."""
    return silver.clean_customers(Extracts(spark, data_dir)[CUSTOMERS])


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product version with its category code, product line and validity period."""
    return silver.clean_products(Extracts(spark, data_dir)[PRODUCTS])


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sales line with parsed dates and a repaired amount and price."""
    return silver.clean_sales(Extracts(spark, data_dir)[SALES])


def silver_demographics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return ERP birth dates and genders, keyed by CRM customer number."""
    return silver.clean_demographics(Extracts(spark, data_dir)[DEMOGRAPHICS], as_of)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized ERP countries, keyed by CRM customer number."""
    return silver.clean_locations(Extracts(spark, data_dir)[LOCATIONS])


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned product versions, omitting end dates to avoid a shuffle."""
    return silver.conform_products(
        Extracts(spark, data_dir)[PRODUCTS].drop("prd_end_dt")
    )


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned product categories."""
    return silver.clean_categories(Extracts(spark, data_dir)[CATEGORIES])


def gold_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from CRM and ERP data, with gapless surrogate keys."""
    return gold.dim_customers(
        silver_customers(spark, data_dir),
        silver_demographics(spark, data_dir),
        silver_locations(spark, data_dir),
    )


def dated_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension in its stored form, including each version's start date."""
    return gold.dim_products(
        product_versions(spark, data_dir), product_categories(spark, data_dir)
    )


def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: every version with its category and a gapless surrogate key."""
    return dated_dim_products(spark, data_dir).drop(gold.VERSION_START)


def surrogate_keys(spark: SparkSession, data_dir: str) -> gold.SurrogateKeys:
    """Build the surrogate key lookups for both dimensions concurrently."""
    return gold.SurrogateKeys(
        *run_concurrently(
            spark,
            lambda: gold.build_customer_key_lookup(gold_dim_customers(spark, data_dir)),
            lambda: gold.build_product_key_lookup(dated_dim_products(spark, data_dir)),
        )
    )


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: every cleaned line with its customer and product keys."""
    return gold.fact_sales(
        silver_sales(spark, data_dir), surrogate_keys(spark, data_dir)
    )
