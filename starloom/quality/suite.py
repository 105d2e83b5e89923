"""Data quality suites: 23 bronze and silver checks and profiles, and 9 star schema checks."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from starloom.layers.silver import conform_demographic_ids
from starloom.operators.grouping import union_all
from starloom.operators.lineage import checkpoint
from starloom.quality import checks, rules
from starloom.quality.rules import Findings
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from starloom.session import run_concurrently
from starloom.sources.extracts import TableProvider


@dataclass(frozen=True)
class Check:
    """A numbered data quality check that passes if it has no findings."""

    number: int
    title: str
    findings: Findings

    @property
    def name(self) -> str:
        """The name of the view or folder that holds the check's result rows."""
        return f"check_{self.number:02d}"

    def status(self) -> Column:
        """Return the check's status as an aggregate expression over the checked table."""
        return when(self.findings.row_count == 0, "pass").otherwise("fail")


class Profile(Check):
    """A data profile for manual review, which neither passes nor fails."""

    def status(self) -> Column:
        return lit("profile")


def build_standard_checks(
    bronze: TableProvider,
    silver: TableProvider,
    as_of: date,
    loaded_customers: DataFrame | None = None,
) -> list[Check]:
    """Build the standard suite in check number order. The checks are read-only.

    If silver customers were deleted after the load, pass the original rows as `loaded_customers`.
    """
    customers_df = silver[CUSTOMERS]
    loaded_df = customers_df if loaded_customers is None else loaded_customers
    return [
        *_build_customer_checks(loaded_df, customers_df),
        *_build_product_checks(bronze[PRODUCTS]),
        *_build_sales_checks(bronze[SALES], silver, as_of),
        *_build_erp_checks(
            bronze[DEMOGRAPHICS], silver[DEMOGRAPHICS], bronze[LOCATIONS], as_of
        ),
    ]


def _build_customer_checks(
    loaded_df: DataFrame, customers_df: DataFrame
) -> list[Check]:
    return [
        Check(
            1,
            "customer ids null or repeated",
            rules.find_key_violations(loaded_df, "cst_id"),
        ),
        Check(
            2,
            "customers left without an id",
            rules.find_null_values(customers_df, "cst_id"),
        ),
        Check(
            3,
            "padded last names",
            rules.find_untrimmed_values(customers_df, "cst_lastname"),
        ),
        Profile(
            4, "cleaned CRM genders", rules.distinct_values(customers_df, "cst_gndr")
        ),
    ]


def _build_product_checks(raw_df: DataFrame) -> list[Check]:
    return [
        Check(
            5,
            "product ids null or repeated",
            rules.find_key_violations(raw_df, "prd_id"),
        ),
        Check(6, "padded product names", rules.find_untrimmed_values(raw_df, "prd_nm")),
        Check(
            7, "costs missing or negative", checks.find_invalid_product_costs(raw_df)
        ),
        Profile(8, "raw product lines", rules.distinct_values(raw_df, "prd_line")),
        Check(
            9,
            "versions ending before they start",
            checks.find_inverted_product_dates(raw_df),
        ),
    ]


def _build_sales_checks(
    raw_df: DataFrame, silver: TableProvider, as_of: date
) -> list[Check]:
    foreign_keys = run_concurrently(
        raw_df.sparkSession,
        lambda: checks.product_foreign_key(silver[PRODUCTS]),
        lambda: checks.customer_foreign_key(silver[CUSTOMERS]),
    )
    sales_df, (unknown_products, unknown_customers) = rules.find_foreign_key_violations(
        raw_df, foreign_keys
    )
    date_findings = checks.find_invalid_order_dates(sales_df, as_of)
    out_of_order_dates = checks.find_out_of_order_sales_dates(sales_df).showing(
        *raw_df.columns
    )
    return [
        Check(
            10,
            "padded order numbers",
            checks.find_untrimmed_order_numbers(sales_df).showing(*raw_df.columns),
        ),
        Check(11, "sales of unknown products", unknown_products),
        Check(12, "sales to unknown customers", unknown_customers),
        Check(13, "malformed order dates", date_findings["malformed"]),
        Check(14, "order dates in the future", date_findings["future"]),
        Check(15, "order dates out of range", date_findings["out_of_range"]),
        Check(16, "ordered after shipped or due", out_of_order_dates),
        Check(
            17,
            "amounts still inconsistent",
            checks.find_inconsistent_amounts(silver[SALES]),
        ),
    ]


def _build_erp_checks(
    raw_df: DataFrame, cleaned_df: DataFrame, raw_locations_df: DataFrame, as_of: date
) -> list[Check]:
    return [
        Profile(
            18,
            "ERP ids without their prefix",
            Findings(conform_demographic_ids(raw_df)),
        ),
        Check(
            19,
            "implausible birth dates",
            checks.find_implausible_birth_dates(raw_df, as_of),
        ),
        Profile(20, "raw ERP genders", rules.distinct_values(raw_df, "gen")),
        Profile(21, "cleaned ERP genders", rules.distinct_values(cleaned_df, "gen")),
        Profile(22, "a few raw locations", rules.preview(raw_locations_df)),
        Profile(23, "raw countries", rules.distinct_values(raw_locations_df, "cntry")),
    ]


def build_star_schema_checks(
    customers_df: DataFrame, products_df: DataFrame, fact_df: DataFrame
) -> list[Check]:
    """Build checks for both dimensions and the fact table, numbered after the standard suite.

    The first four fail only if the star schema was built incorrectly or its tables are out of
    sync. The rest show the effects of missing and duplicate source data. The fact table is
    scanned once, and its checks list the violating keys with their row counts in `lines`.
    """
    keys = ("customer_key", "product_key")
    key_counts_df = checkpoint(
        fact_df.select(posexplode(array(*keys))).groupBy("pos", "col").agg(count("*"))
    )
    customer_counts_df, product_counts_df = (
        key_counts_df.filter(col("pos") == i).drop("pos").toDF(key, "lines")
        for i, key in enumerate(keys)
    )

    def weight_by_lines(findings: Findings) -> Findings:
        return replace(findings, weight="lines")

    unknown_customers, unknown_products = run_concurrently(
        fact_df.sparkSession,
        lambda: weight_by_lines(
            rules.find_orphan_rows(customer_counts_df, customers_df, "customer_key")
        ),
        lambda: weight_by_lines(
            rules.find_orphan_rows(product_counts_df, products_df, "product_key")
        ),
    )
    return [
        Check(
            24,
            "customer keys not unique",
            rules.find_key_violations(customers_df, "customer_key"),
        ),
        Check(
            25,
            "product keys not unique",
            rules.find_key_violations(products_df, "product_key"),
        ),
        Check(26, "facts with an unknown customer key", unknown_customers),
        Check(27, "facts with an unknown product key", unknown_products),
        Check(
            28,
            "customers with several rows",
            rules.find_key_violations(customers_df, "customer_id"),
        ),
        Check(
            29,
            "customers without a country",
            rules.find_null_values(customers_df, "country"),
        ),
        Check(
            30,
            "products without a category",
            rules.find_null_values(products_df, "category"),
        ),
        Check(
            31,
            "facts without a customer",
            weight_by_lines(rules.find_null_values(customer_counts_df, keys[0])),
        ),
        Check(
            32,
            "facts without a product",
            weight_by_lines(rules.find_null_values(product_counts_df, keys[1])),
        ),
    ]


def summarize(suite: Iterable[Check]) -> DataFrame:
    """Return one row per check with its status and row count. Checks on a table share one scan."""
    results_by_table = defaultdict(list)
    for check in suite:
        results_by_table[check.findings.table].append(
            struct(
                lit(check.number).alias("check_no"),
                lit(check.title).alias("title"),
                check.status().alias("status"),
                check.findings.row_count.alias("result_rows"),
            )
        )
    return union_all(
        df.agg(array(*results).alias("verdicts")).select(inline("verdicts"))
        for df, results in results_by_table.items()
    )
