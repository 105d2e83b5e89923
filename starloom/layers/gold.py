"""The star schema: a customer dimension, a product dimension and the sales fact table."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starloom.functions.codes import coalesce_known
from starloom.functions.parsing import parse_integer
from starloom.functions.text import normalize_join_key
from starloom.layers.silver import drop_null_customer_ids
from starloom.operators.grouping import last_per_key
from starloom.operators.joins import (
    Measured,
    enrich,
    lookup_all,
    measure,
    measure_with_duplicate_keys,
    prefilter_dimension,
)
from starloom.operators.numbering import PackedNumbering
from starloom.operators.ordering import add_surrogate_key
from starloom.session import run_concurrently

# Stored in the product dimension to identify a product's current version, but not published.
VERSION_START = "start_date"

FACT_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
)

# Business names of the sales columns whose values are published unchanged.
SALES_COLUMN_MAPPING = {
    "sls_ord_num": "order_number",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

_PRODUCT_COLUMN_MAPPING = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_key": "category_key",
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "prd_start_dt": VERSION_START,
}

# Tiebreakers for versions with the same product number, start date and id.
_PRODUCT_ATTRIBUTES = (
    "product_name",
    "category_key",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
)


def customer_join_key() -> Column:
    """Parse a sales line's customer id, returning null if it is not an integer."""
    return parse_integer(col("sls_cust_id"))


def product_join_key() -> Column:
    """Return a sales line's product number, normalized for use as a join key."""
    return normalize_join_key(col("sls_prd_key"))


def sales_join_keys() -> list[Column]:
    """Return both business keys of a sales line, aliased to match the dimension columns."""
    return [
        customer_join_key().alias("customer_id"),
        product_join_key().alias("product_number"),
    ]


def dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich CRM customers with ERP data and assign surrogate keys 1 to N in id order.

    The CRM gender takes precedence when known. ERP rows are not deduplicated: a customer that the
    ERP lists twice gets two rows, which `quality.audits.audit_source_coverage` reports.
    """
    enriched = enrich(
        drop_null_customer_ids(customers),
        "cst_key",
        (demographics.select("cid", "bdate", "gen"), "cid"),
        (locations.select("cid", "cntry"), "cid"),
    ).select(
        col("cst_id").alias("customer_id"),
        col("cst_key").alias("customer_number"),
        col("cst_firstname").alias("first_name"),
        col("cntry").alias("country"),
        col("cst_material_status").alias("marital_status"),
        coalesce_known(col("cst_gndr"), col("gen")).alias("gender"),
        col("bdate").alias("birthdate"),
        col("cst_create_date").alias("create_date"),
    )
    order_by = ["customer_id", "country", "gender", "birthdate"]
    return add_surrogate_key(enriched, "customer_key", order_by)


def enrich_product_versions(
    products: DataFrame, categories: DataFrame | None = None
) -> DataFrame:
    """Apply business column names after joining `categories`, if given (one row per match)."""
    if categories is not None:
        category_details = categories.select("id", "cat", "subcat", "maintenance")
        products = enrich(products, "cat_key", (category_details, "id"))
    available_columns = set(products.columns)
    return products.select(
        *(
            col(source).alias(target)
            for source, target in _PRODUCT_COLUMN_MAPPING.items()
            if source in available_columns
        )
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return all versions with category, start date and surrogate keys 1 to N in product order."""
    order_by = ["product_number", VERSION_START, "product_id", *_PRODUCT_ATTRIBUTES]
    return add_surrogate_key(
        enrich_product_versions(products, categories), "product_key", order_by
    )


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the current version, which sales are joined to, for each normalized product number.

    The latest start date is selected, with ties broken by highest id, then highest surrogate key.
    Versions without surrogate keys are compared in the order used to assign those keys.
    """
    if "product_key" in versions.columns:
        tiebreakers = ["product_key"]
    else:
        tiebreakers = [
            "_spelling",
            *(name for name in _PRODUCT_ATTRIBUTES if name in versions.columns),
        ]
        versions = versions.withColumn("_spelling", col("product_number"))
    normalized = versions.dropna(subset="product_number").withColumn(
        "product_number", normalize_join_key(col("product_number"))
    )
    order_by = [VERSION_START, "product_id", *tiebreakers]
    return last_per_key(normalized, ["product_number"], order_by).drop("_spelling")


def build_customer_key_lookup(customer_dimension: DataFrame) -> Measured:
    """Build a lookup from each customer id to its surrogate keys."""
    keys = customer_dimension.select("customer_id", "customer_key")
    return measure_with_duplicate_keys(keys, "customer_id")


def build_product_key_lookup(product_dimension: DataFrame) -> Measured:
    """Build a lookup from each product number to the surrogate key of its current version."""
    versions = product_dimension.select(
        "product_number", VERSION_START, "product_id", "product_key"
    )
    return measure(
        get_current_versions(versions).select("product_number", "product_key")
    )


@dataclass(frozen=True)
class SurrogateKeys:
    """Dimension key lookups for the fact table, built once and reused across batches."""

    customers: Measured
    products: Measured

    @classmethod
    def of(
        cls, customer_dimension: DataFrame, product_dimension: DataFrame
    ) -> "SurrogateKeys":
        """Build the key lookups from the results of `dim_customers` and `dim_products`."""
        customers, products = run_concurrently(
            customer_dimension.sparkSession,
            lambda: build_customer_key_lookup(customer_dimension),
            lambda: build_product_key_lookup(product_dimension),
        )
        return cls(customers, products)

    def for_batch(self, sales: DataFrame) -> "SurrogateKeys":
        """Prefilter lookups that are too large to broadcast for a comparatively small batch."""
        batch_keys = sales.select(sales_join_keys())

        def prefilter_lookup(keys: Measured, join_key: str) -> Measured:
            if keys.fits_broadcast:
                return keys
            return replace(
                measure(prefilter_dimension(keys, batch_keys, join_key)),
                crowded=keys.crowded,
            )

        return SurrogateKeys(
            prefilter_lookup(self.customers, "customer_id"),
            prefilter_lookup(self.products, "product_number"),
        )


def fact_sales(sales: DataFrame, keys: SurrogateKeys) -> DataFrame:
    """Build the sales fact table by adding customer and product surrogate keys to cleaned sales.

    No line is dropped: an unmatched customer or product gives a null key.
    """
    lines = sales.select(*sales_join_keys(), *SALES_COLUMN_MAPPING).withColumnsRenamed(
        SALES_COLUMN_MAPPING
    )
    dimensions = {"customer_id": keys.customers, "product_number": keys.products}
    packed_keys = PackedNumbering.of(keys.customers, "customer_id", "customer_key")
    if packed_keys:
        del dimensions["customer_id"]
    joined = lookup_all(lines, dimensions, hashed=True)
    return (packed_keys.joined_to(joined) if packed_keys else joined).select(
        *FACT_COLUMNS
    )
