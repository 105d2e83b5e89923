"""Data quality checks that apply the generic rules to the warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from starloom.defaults import EARLIEST_BIRTH_DATE, EARLIEST_ORDER_DATE
from starloom.functions.amounts import is_inconsistent
from starloom.functions.dates import to_yyyymmdd
from starloom.functions.text import normalize_join_key
from starloom.layers.gold import customer_join_key, product_join_key
from starloom.layers.silver import drop_null_customer_ids, sales_measure_columns
from starloom.operators.joins import ForeignKey
from starloom.quality import rules
from starloom.quality.rules import Findings


def find_invalid_product_costs(raw_products: DataFrame) -> Findings:
    """Find null or negative product costs."""
    return rules.out_of_range(raw_products, "prd_cost", low=0, flag_null=True)


def find_inverted_product_dates(raw_products: DataFrame) -> Findings:
    """Find product versions whose end date precedes their start date."""
    return rules.find_out_of_order_rows(raw_products, "prd_start_dt", ["prd_end_dt"])


def find_untrimmed_order_numbers(raw_sales: DataFrame) -> Findings:
    """Find sales lines whose order number has leading or trailing spaces."""
    return rules.find_untrimmed_values(raw_sales, "sls_ord_num").showing("*")


def product_foreign_key(products: DataFrame) -> ForeignKey:
    """Build the foreign key from raw sales lines to the cleaned products."""
    return ForeignKey.to(
        product_join_key(), products, normalize_join_key(col("prd_key"))
    )


def customer_foreign_key(customers: DataFrame) -> ForeignKey:
    """Build the foreign key from raw sales lines to customers. Malformed ids never match."""
    has_id = col("sls_cust_id").isNotNull()
    return ForeignKey.to(
        customer_join_key(),
        drop_null_customer_ids(customers),
        col("cst_id"),
        is_stated=has_id,
    )


def find_sales_with_unknown_products(
    raw_sales: DataFrame, products: DataFrame
) -> Findings:
    """Find sales lines whose product is definitely missing from the cleaned products."""
    return Findings(product_foreign_key(products).orphans(raw_sales))


def find_sales_with_unknown_customers(
    raw_sales: DataFrame, customers: DataFrame
) -> Findings:
    """Find sales lines whose non-null customer id is unmatched or malformed."""
    return Findings(customer_foreign_key(customers).orphans(raw_sales))


def find_invalid_order_dates(raw_sales: DataFrame, as_of: date) -> dict[str, Findings]:
    """Find malformed, future and out-of-range raw order dates, keyed by rule.

    Dates are checked as integers. A value of 0 means missing and is reported as null.
    """
    column = "sls_order_dt"
    earliest = to_yyyymmdd(EARLIEST_ORDER_DATE)
    latest = to_yyyymmdd(as_of)
    findings = {
        "malformed": rules.find_malformed_int_dates(raw_sales, column),
        "future": rules.out_of_range(raw_sales, column, high=latest),
        "out_of_range": rules.out_of_range(
            raw_sales, column, low=earliest, high=latest
        ),
    }
    output_col = nullif(column, lit(0)).alias(column)
    return {rule: result.showing(output_col) for rule, result in findings.items()}


def find_out_of_order_sales_dates(raw_sales: DataFrame) -> Findings:
    """Find sales lines ordered after their ship date or due date, comparing the raw integers."""
    return rules.find_out_of_order_rows(
        raw_sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"]
    ).showing("*")


def find_inconsistent_amounts(sales: DataFrame) -> Findings:
    """Return sorted, distinct (amount, quantity, price) rows still inconsistent after cleaning."""
    flagged = sales.filter(is_inconsistent(*sales_measure_columns()))
    measures = flagged.select(
        "sls_sales", "sls_quantity", col("sls_price").alias("old_price")
    )
    return Findings(measures.distinct().orderBy(measures.columns))


def find_implausible_birth_dates(raw_demographics: DataFrame, as_of: date) -> Findings:
    """Find distinct birth dates before `EARLIEST_BIRTH_DATE` or after `as_of`."""
    flagged = rules.out_of_range(raw_demographics, "bdate", EARLIEST_BIRTH_DATE, as_of)
    return rules.distinct_values(flagged.rows, "bdate")
