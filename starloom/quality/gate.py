"""Validation that separates valid sales lines from those to quarantine, with failure reasons."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count, least, lit, when

from starloom.defaults import EARLIEST_ORDER_DATE
from starloom.functions.amounts import is_inconsistent
from starloom.functions.text import normalize_join_key, normalize_order_number
from starloom.layers.gold import customer_join_key, product_join_key
from starloom.layers.silver import clean_sales, sales_cleaning_expressions
from starloom.operators.grouping import repeat_rows
from starloom.operators.joins import lookup_all
from starloom.operators.lineage import checkpoint
from starloom.operators.totals import aggregate_by


def _defects(cleaned: Mapping[str, Column], as_of: date) -> Column:
    """Return the comma-separated names of the rules that a line's `cleaned` values violate."""
    order_date = cleaned["sls_order_dt"]
    is_date_in_range = order_date.between(lit(EARLIEST_ORDER_DATE), lit(as_of))
    amount = cleaned["sls_sales"]
    price = cleaned["sls_price"]
    rules = {
        "order_number": normalize_order_number(col("sls_ord_num")).isNull(),
        "customer": col("_customer_known").isNull(),
        "product": col("_product_known").isNull(),
        "order_date": ~coalesce(is_date_in_range, lit(False)),
        "date_order": order_date > least(cleaned["sls_ship_dt"], cleaned["sls_due_dt"]),
        "amount": is_inconsistent(amount, col("sls_quantity"), price),
    }
    return concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )


def _known(df: DataFrame, key: Column, name: str) -> DataFrame:
    return df.select(key.alias(name)).distinct().withColumn(f"{name}_known", lit(True))


def _count_duplicates(lines: DataFrame) -> DataFrame:
    return lines.groupBy(lines.columns).agg(count("*").alias("_copies"))


def validate_sales(
    raw_sales: DataFrame, customers: DataFrame, products: DataFrame, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Split raw sales into cleaned valid lines and rejected lines with their `reasons`.

    At most one of a set of exact duplicates can pass; the rest are rejected as `repeat`.
    Duplicates are therefore counted first, so each distinct line is validated only once.
    """
    columns = raw_sales.columns
    keyed = raw_sales.withColumns(
        {"_customer": customer_join_key(), "_product": product_join_key()}
    )
    lookup_tables = {
        "_customer": _known(customers, col("cst_id"), "_customer"),
        "_product": _known(products, normalize_join_key(col("prd_key")), "_product"),
    }
    cleaning_exprs = sales_cleaning_expressions()
    violations = _defects(
        {name: col(f"_cleaned_{name}") for name in cleaning_exprs}, as_of
    )
    joined = lookup_all(keyed, lookup_tables, hashed=True).drop(*lookup_tables)
    validated = checkpoint(
        aggregate_by(
            joined, ["sls_ord_num", "sls_cust_id"], _count_duplicates, like=raw_sales
        )
        .withColumns(
            {f"_cleaned_{name}": expr for name, expr in cleaning_exprs.items()}
        )
        .select(*columns, "_copies", violations.alias("_defects"))
    )

    is_valid = col("_defects") == ""
    reject_counts = validated.withColumn(
        "_copies", col("_copies") - is_valid.cast("int")
    )
    is_duplicate = is_valid | (col("copy_no") > 1)
    reasons = concat_ws(
        ",", when(~is_valid, col("_defects")), when(is_duplicate, "repeat")
    )
    return (
        clean_sales(validated.filter(is_valid).select(columns)),
        repeat_rows(reject_counts, "_copies").select(
            *columns, reasons.alias("reasons")
        ),
    )
