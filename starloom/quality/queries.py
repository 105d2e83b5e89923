"""Entry points that run the checks, profiles and audits on a directory of extracts."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from starloom.defaults import AS_OF
from starloom.functions.text import normalize_order_number
from starloom.layers import queries as layers
from starloom.layers.silver import conform_demographic_ids, drop_null_customer_ids
from starloom.operators.grouping import union_all
from starloom.plans.quality_run import check_star
from starloom.quality import audits, checks, deliveries, identity, profiling, rules
from starloom.quality.gate import validate_sales
from starloom.quality.rules import Findings
from starloom.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    FEED_LINES,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starloom.session import run_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.tables import scratch_table

__all__ = [
    "check_key_violations",
    "check_padded_names",
    "check_product_costs",
    "check_product_date_order",
    "check_birth_dates",
    "check_padded_order_numbers",
    "check_orphan_products",
    "check_orphan_customers",
    "check_order_dates",
    "check_sales_date_order",
    "check_sales_amounts",
    "profile_code_values",
    "profile_conformed_ids",
    "preview_locations",
    "sales_quarantine",
    "sales_repair_audit",
    "sales_price_outliers",
    "layer_reconciliation",
    "customer_source_coverage",
    "product_version_overlaps",
    "delivery_diff",
    "delivery_changes_by_key",
    "delivery_drift",
    "column_profile",
    "approx_heavy_keys",
    "audit_sample",
    "customer_duplicate_candidates",
    "customer_identity_clusters",
    "customer_golden_records",
]


def _union_findings_by_source(
    findings: Mapping[str, Findings], *columns: str
) -> DataFrame:
    return union_all(
        result.rows.toDF(*columns).select(lit(source).alias("source"), "*")
        for source, result in findings.items()
    )


def check_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate ids in raw customers, cleaned customers and raw products."""
    raw = Extracts(spark, data_dir)
    cleaned = layers.silver_customers(spark, data_dir)
    findings = {
        f"bronze.{CUSTOMERS}": rules.find_key_violations(raw[CUSTOMERS], "cst_id"),
        f"silver.{CUSTOMERS}": rules.find_key_violations(cleaned, "cst_id"),
        f"bronze.{PRODUCTS}": rules.find_key_violations(raw[PRODUCTS], "prd_id"),
    }
    return _union_findings_by_source(findings, "id", "occurences")


def check_padded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find last names and product names with leading or trailing spaces."""
    raw = Extracts(spark, data_dir)
    cleaned = layers.silver_customers(spark, data_dir)
    findings = {
        "bronze.cst_lastname": rules.find_untrimmed_values(
            raw[CUSTOMERS], "cst_lastname"
        ),
        "silver.cst_lastname": rules.find_untrimmed_values(cleaned, "cst_lastname"),
        "bronze.prd_nm": rules.find_untrimmed_values(raw[PRODUCTS], "prd_nm"),
    }
    return _union_findings_by_source(findings, "padded_value")


def check_product_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw product costs that are null or negative."""
    return checks.find_invalid_product_costs(Extracts(spark, data_dir)[PRODUCTS]).rows


def check_product_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw product versions whose end date precedes their start date."""
    return checks.find_inverted_product_dates(Extracts(spark, data_dir)[PRODUCTS]).rows


def check_birth_dates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find raw birth dates that are implausibly early or after `as_of`."""
    return checks.find_implausible_birth_dates(
        Extracts(spark, data_dir)[DEMOGRAPHICS], as_of
    ).rows


def check_padded_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw sales lines whose order number has leading or trailing spaces."""
    return checks.find_untrimmed_order_numbers(Extracts(spark, data_dir)[SALES]).rows


def check_orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw sales lines whose product is definitely missing from the product catalogue."""
    products = layers.product_versions(spark, data_dir)
    return checks.find_sales_with_unknown_products(
        Extracts(spark, data_dir)[SALES], products
    ).rows


def check_orphan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw sales lines whose customer id has no match in the CRM."""
    raw = Extracts(spark, data_dir)
    return checks.find_sales_with_unknown_customers(raw[SALES], raw[CUSTOMERS]).rows


def check_order_dates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return one row for each rule that a raw order date violates, using a single scan."""
    raw_sales = Extracts(spark, data_dir)[SALES]
    findings = checks.find_invalid_order_dates(raw_sales, as_of)
    violations = array(
        *(when(result.flagged, rule) for rule, result in findings.items())
    )
    return (
        raw_sales.filter(reduce(or_, (result.flagged for result in findings.values())))
        .select(explode(violations).alias("rule"), *findings["malformed"].shown)
        .dropna(subset="rule")
    )


def check_sales_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw sales lines whose order date is after their ship date or due date."""
    return checks.find_out_of_order_sales_dates(Extracts(spark, data_dir)[SALES]).rows


def check_sales_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sorted, distinct (amount, quantity, price) rows still inconsistent after cleaning."""
    return checks.find_inconsistent_amounts(layers.silver_sales(spark, data_dir)).rows


def profile_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of gender, product line and country."""
    raw = Extracts(spark, data_dir)
    sources = {
        "silver.cst_gndr": drop_null_customer_ids(
            layers.silver_customers(spark, data_dir)
        ),
        "bronze.prd_line": raw[PRODUCTS],
        "bronze.gen": raw[DEMOGRAPHICS],
        "silver.gen": layers.silver_demographics(spark, data_dir),
        "bronze.cntry": raw[LOCATIONS],
    }
    findings = {
        source: rules.distinct_values(df, source.partition(".")[2])
        for source, df in sources.items()
    }
    return _union_findings_by_source(findings, "code_value")


def profile_conformed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the id prefix rule to the raw demographics, to inspect it in isolation."""
    return conform_demographic_ids(Extracts(spark, data_dir)[DEMOGRAPHICS])


def preview_locations(
    spark: SparkSession, data_dir: str, num_rows: int = 5
) -> DataFrame:
    """Return up to `num_rows` raw locations as a preview."""
    return rules.preview(Extracts(spark, data_dir)[LOCATIONS], num_rows).rows


def sales_quarantine(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write valid and rejected sales to separate tables, and return the rejects with reasons."""
    raw = Extracts(spark, data_dir)
    products = layers.product_versions(spark, data_dir)
    valid, rejected = validate_sales(raw[SALES], raw[CUSTOMERS], products, as_of)
    accepted = scratch_table(spark, "sound-sales")
    quarantine = scratch_table(spark, "quarantine")
    run_concurrently(
        spark, lambda: accepted.replace(valid), lambda: quarantine.replace(rejected)
    )
    return quarantine.read()


def sales_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the amounts, prices and dates changed by cleaning, with revenue before and after."""
    return audits.summarize_repairs(Extracts(spark, data_dir)[SALES])


def sales_price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 5
) -> DataFrame:
    """Find sales lines priced more than `factor` times above or below their product's median."""
    return audits.find_price_outliers(layers.silver_sales(spark, data_dir), factor)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales row counts and amounts across layers to locate discrepancies."""
    fact = layers.gold_fact_sales(spark, data_dir)
    return audits.reconcile_layers(Extracts(spark, data_dir)[SALES], fact)


def customer_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer numbers with missing, duplicate or conflicting rows across CRM and ERP."""
    return audits.audit_source_coverage(
        layers.silver_customers(spark, data_dir),
        layers.silver_demographics(spark, data_dir),
        layers.silver_locations(spark, data_dir),
    )


def product_version_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products for which a point-in-time lookup would match more than one version."""
    return audits.find_version_overlaps(layers.silver_products(spark, data_dir))


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lines added or removed between consecutive deliveries."""
    return deliveries.find_changed_lines(Extracts(spark, data_dir)[FEED_LINES])


def delivery_changes_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and orders that each delivery inserts, updates or deletes."""
    return deliveries.find_changed_keys(Extracts(spark, data_dir)[FEED_LINES])


def delivery_drift(
    spark: SparkSession, data_dir: str, threshold: float = 4
) -> DataFrame:
    """Compute each column's blank rate per delivery and flag significant changes."""
    return deliveries.detect_blank_field_drift(
        Extracts(spark, data_dir)[FEED_LINES], threshold
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, padding and length for each column of the six raw tables."""
    raw = Extracts(spark, data_dir)
    return profiling.profile_columns({name: raw[name] for name in FEEDS})


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find raw customer ids and product numbers that occur in at least `min_share` of sales."""
    columns = ["sls_cust_id", "sls_prd_key"]
    return profiling.find_heavy_hitters(
        Extracts(spark, data_dir)[SALES], columns, min_share
    )


def audit_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.02, seed: int = 0
) -> DataFrame:
    """Return all raw lines for a reproducible random sample of orders, for manual review."""
    order_key = normalize_order_number(col("sls_ord_num"))
    return profiling.sample_groups(
        Extracts(spark, data_dir)[SALES], order_key, fraction, seed
    )


def _load_identity_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.get_identity_attributes(
        layers.silver_customers(spark, data_dir),
        layers.silver_demographics(spark, data_dir),
    )


def customer_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer ids with the same birth date and similar names."""
    return identity.find_duplicate_candidates(
        _load_identity_attributes(spark, data_dir)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer id to the master id of its identity cluster."""
    return identity.cluster_identities(_load_identity_attributes(spark, data_dir))


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per identity cluster from the latest known value of each attribute."""
    clusters = customer_identity_clusters(spark, data_dir)
    return identity.build_golden_records(Extracts(spark, data_dir)[CUSTOMERS], clusters)
