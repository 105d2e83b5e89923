"""Denormalize the star schema for analysis, counting each sales line exactly once.

The published fact table repeats a line for each of its customer's dimension rows, which would
inflate sums. Here customers and products are first deduplicated to one profile each. This needs no
surrogate keys, and a report joins only the profiles it uses. Reports that already aggregate by
customer or product start from `select_sales_lines` instead and join the profiles after aggregating.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when

from starloom.functions.amounts import sum_money, to_cents, total
from starloom.functions.codes import UNKNOWN, coalesce_known
from starloom.functions.text import normalize_join_key, normalize_order_number
from starloom.layers import gold
from starloom.layers.silver import drop_null_customer_ids
from starloom.operators.asof import as_of_join
from starloom.operators.coding import CodedDimension
from starloom.operators.joins import enrich, lookup_all
from starloom.operators.totals import aggregate_by
from starloom.session import map_concurrently

_LINE_COLUMNS = (
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
)


def get_distinct_customer_ids(customers: DataFrame) -> DataFrame:
    """Return the distinct ids of raw or cleaned customers, as minimal customer profiles."""
    return (
        drop_null_customer_ids(customers)
        .select(col("cst_id").alias("customer_id"))
        .distinct()
    )


def get_distinct_product_numbers(products: DataFrame) -> DataFrame:
    """Return the distinct product numbers, as minimal product profiles."""
    product_numbers = products.select(
        normalize_join_key(col("prd_key")).alias("product_number")
    )
    return product_numbers.dropna().distinct()


def _aggregate_by_customer_number(
    erp_table: DataFrame, *aggregates: Column
) -> tuple[DataFrame, str]:
    return (
        erp_table.groupBy(normalize_join_key(col("cid")).alias("cid")).agg(*aggregates),
        "cid",
    )


def _min_country_per_customer(locations: DataFrame) -> tuple[DataFrame, str]:
    return _aggregate_by_customer_number(locations, F.min("cntry").alias("country"))


def get_customer_countries(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Return customer profiles with country as the only attribute."""
    customer_keys = drop_null_customer_ids(customers).select(
        col("cst_id").alias("customer_id"), "cst_key"
    )
    return enrich(customer_keys, "cst_key", _min_country_per_customer(locations)).drop(
        "cst_key"
    )


def build_customer_profiles(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return each customer's first dimension row, ordered by country, gender and birth date.

    Each ERP table is aggregated separately to avoid join fan-out. When the CRM provides the
    gender, a customer's ERP demographic rows are ranked by birth date alone.
    """
    first_demographics = _aggregate_by_customer_number(
        demographics,
        F.min(struct("gen", "bdate")).alias("by_gender"),
        F.min(struct("bdate")).alias("by_birth"),
    )
    enriched = enrich(
        drop_null_customer_ids(customers),
        "cst_key",
        first_demographics,
        _min_country_per_customer(locations),
    )
    birthdate = when(col("cst_gndr") != UNKNOWN, col("by_birth.bdate"))
    return enriched.select(
        col("cst_id").alias("customer_id"),
        "country",
        coalesce_known(col("cst_gndr"), col("by_gender.gen")).alias("gender"),
        col("cst_material_status").alias("marital_status"),
        birthdate.otherwise(col("by_gender.bdate")).alias("birthdate"),
    )


def build_product_profiles(
    products: DataFrame, categories: DataFrame | None = None
) -> DataFrame:
    """Return current product versions, with category and subcategory if `categories` is given."""
    return gold.get_current_versions(gold.enrich_product_versions(products, categories))


def select_sales_lines(sales: DataFrame) -> DataFrame:
    """Select cleaned lines with business column names, keeping ids that match no dimension row."""
    return sales.withColumnsRenamed(gold.SALES_COLUMN_MAPPING).select(
        normalize_order_number(col("order_number")).alias("order_number"),
        *gold.sales_join_keys(),
        *_LINE_COLUMNS,
    )


def denormalize_sales(
    sales: DataFrame,
    customers: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Join the given customer and product profiles to the output of `select_sales_lines`.

    For an unmatched line, all of that profile's columns are null, including its join key.
    """
    profiles, profile_columns = [], []
    for key, profile in (("customer_id", customers), ("product_number", products)):
        profile_columns += [key] if profile is None else profile.columns
        if profile is not None:
            profiles.append((profile, key))
    encoded_dims = map_concurrently(
        sales.sparkSession, lambda args: CodedDimension.of(*args), profiles
    )
    lines = lookup_all(
        select_sales_lines(sales),
        {dim.key: dim.slim for dim in encoded_dims},
        hashed=True,
    )
    for dim in encoded_dims:
        lines = dim.decoded(lines)
    return lines.select("order_number", *profile_columns, *_LINE_COLUMNS)


def summarize_orders(lines: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Aggregate lines by non-null order number, flagging conflicting customers or dates.

    `like` is an optional, cheaper source of the same order numbers; see `aggregate_by`.
    """
    like = (lines if like is None else like).dropna(subset="order_number")
    return aggregate_by(
        lines.dropna(subset="order_number"), ["order_number"], _aggregate_orders, like
    )


def _aggregate_orders(lines: DataFrame) -> DataFrame:
    header_columns = ("customer_id", "order_date")
    conflicts = [F.min(name) != F.max(name) for name in header_columns]
    return lines.groupBy("order_number").agg(
        *(F.min(name).alias(name) for name in header_columns),
        count("*").alias("lines"),
        total("quantity").alias("units"),
        sum_money("sales_amount").alias("amount"),
        greatest(*conflicts, lit(False)).alias("conflicting"),
    )


def join_product_cost_as_of(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join each cleaned line to the product version valid on its order date and add the margin."""
    lines = sales.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales"
    )
    versions = products.select(
        normalize_join_key(col("prd_key")).alias("_product"),
        "prd_id",
        "prd_start_dt",
        "prd_cost",
    )
    joined = as_of_join(
        lines.withColumn("_product", gold.product_join_key()),
        versions,
        key="_product",
        on_date="sls_order_dt",
        start="prd_start_dt",
        ties=["prd_id", "prd_cost"],
    )
    margin = col("sls_sales") - col("sls_quantity") * col("prd_cost")
    return joined.drop("_product").withColumn("margin", to_cents(margin))


def join_customer_as_of(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Join each cleaned line to the customer version valid on its order date.

    The dimension holds only current attributes, so a change in marital status would reattribute
    all of a customer's past revenue. `history` has the format returned by
    `incremental.customers.build_customer_versions`.
    """
    lines = sales.select("sls_ord_num", "sls_cust_id", "sls_order_dt", "sls_sales")
    joined = as_of_join(
        lines.withColumn("cst_id", gold.customer_join_key()),
        history.select(
            "cst_id", "version_no", "valid_from", "cst_material_status", "cst_gndr"
        ),
        key="cst_id",
        on_date="sls_order_dt",
        start="valid_from",
    )
    return joined.drop("cst_id")
