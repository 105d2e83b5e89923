"""Audits that compare layers and sources to catch issues that row-level checks miss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    greatest,
    inline,
    least,
    lit,
    nullif,
    shiftright,
    struct,
    when,
)

from starloom.functions.amounts import HALF_CENT, sum_money
from starloom.functions.codes import UNKNOWN
from starloom.functions.dates import month_start
from starloom.functions.text import normalize_join_key
from starloom.layers.gold import product_join_key
from starloom.layers.silver import (
    SALES_DATES,
    drop_null_customer_ids,
    sales_cleaning_expressions,
)
from starloom.operators.grouping import union_all
from starloom.operators.joins import lookup
from starloom.operators.quantiles import cumulative_distribution, quantile


def _classify_repair(raw: Column, cleaned: Column) -> Column:
    return (
        when(raw.isNull() & cleaned.isNotNull(), "filled")
        .when(raw.isNotNull() & cleaned.isNull(), "nulled")
        .when(F.abs(raw - cleaned) > HALF_CENT, "changed")
        .otherwise("kept")
    )


def summarize_repairs(raw_sales: DataFrame) -> DataFrame:
    """Summarize how cleaning changes amounts, prices and dates, and the impact on revenue."""
    cleaned = sales_cleaning_expressions()
    nulled_date_count = sum(
        (col(name).isNotNull() & cleaned[name].isNull()).cast("int")
        for name in SALES_DATES
    )
    return raw_sales.groupBy(
        _classify_repair(col("sls_sales"), cleaned["sls_sales"]).alias("amount_action"),
        _classify_repair(col("sls_price"), cleaned["sls_price"]).alias("price_action"),
    ).agg(
        count("*").alias("lines"),
        F.sum(nulled_date_count).alias("dates_lost"),
        sum_money("sls_sales").alias("amount_before"),
        sum_money(cleaned["sls_sales"]).alias("amount_after"),
    )


def find_price_outliers(sales: DataFrame, factor: float) -> DataFrame:
    """Find cleaned lines priced more than `factor` times above or below their product's median.

    A price with a misplaced decimal point passes the amount check, because the amount is derived
    from the price.
    """
    priced = sales.filter(
        col("sls_prd_key").isNotNull() & (col("sls_price") > 0)
    ).select(
        "sls_ord_num",
        product_join_key().alias("product_number"),
        "sls_order_dt",
        "sls_price",
    )
    medians = (
        cumulative_distribution(priced, ["product_number"], "sls_price")
        .groupBy("product_number")
        .agg(quantile("sls_price", 50).alias("median_price"))
    )
    price = col("sls_price")
    median = col("median_price")
    is_outlier = (price > median * factor) | (price * factor < median)
    return lookup(priced, medians, "product_number", "inner").filter(is_outlier)


def reconcile_layers(raw_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile row counts and amounts across layers by order month, and count null fact keys."""

    def aggregate_by_month(
        df: DataFrame, order_date: Column, *aggregates: Column
    ) -> DataFrame:
        return df.groupBy(month_start(order_date).alias("order_month")).agg(*aggregates)

    layer_totals = [
        aggregate_by_month(
            raw_sales,
            sales_cleaning_expressions()["sls_order_dt"],
            count("*").alias("bronze_rows"),
            sum_money("sls_sales").alias("bronze_amount"),
            sum_money(sales_cleaning_expressions()["sls_sales"]).alias("silver_amount"),
        ),
        aggregate_by_month(
            fact,
            col("order_date"),
            count("*").alias("gold_rows"),
            sum_money("sales_amount").alias("gold_amount"),
            count_if(col("customer_key").isNull()).alias("no_customer"),
            count_if(col("product_key").isNull()).alias("no_product"),
        ),
    ]
    metrics = [
        "bronze_rows",
        "gold_rows",
        "bronze_amount",
        "silver_amount",
        "gold_amount",
    ]
    return (
        union_all(layer_totals)
        .groupBy("order_month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*metrics, "no_customer", "no_product")
            )
        )
        .fillna(0)
    )


def audit_source_coverage(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find customer numbers with missing, duplicate or conflicting rows in the cleaned sources."""
    counts = ("crm_rows", "demographic_rows", "location_rows")

    def tag_source(
        df: DataFrame, source: str, key: str, attribute: str, alias: str
    ) -> DataFrame:
        return df.select(
            normalize_join_key(col(key)).alias("customer_number"),
            lit(True).alias(source),
            nullif(attribute, lit(UNKNOWN)).alias(alias),
        )

    def has_conflict(name: str) -> Column:
        return coalesce(F.min(name) != F.max(name), lit(False)).alias(
            f"{name}_conflict"
        )

    sources = [
        tag_source(
            drop_null_customer_ids(customers),
            "crm_rows",
            "cst_key",
            "cst_gndr",
            "gender",
        ),
        tag_source(demographics, "demographic_rows", "cid", "gen", "gender"),
        tag_source(locations, "location_rows", "cid", "cntry", "country"),
    ]
    is_missing_or_duplicated = (least(*counts) != 1) | (greatest(*counts) != 1)
    return (
        union_all(sources)
        .filter(col("customer_number") != "")
        .groupBy("customer_number")
        .agg(
            *(count(c).alias(c) for c in counts),
            *map(has_conflict, ("gender", "country")),
        )
        .filter(
            is_missing_or_duplicated | col("gender_conflict") | col("country_conflict")
        )
    )


def find_version_overlaps(products: DataFrame) -> DataFrame:
    """Find products whose cleaned versions have overlapping validity periods.

    A sweep line counts overlapping pairs without a self-join. It keeps a running count of each
    product's active versions, and every version overlaps those active on its start date.
    """
    start = col("prd_start_dt")
    end = col("prd_end_dt")

    def build_event(day: Column, **counts: Column) -> Column:
        names = ("versions", "open_versions", "starting", "expired")
        values = (counts.get(name, lit(0)).cast("int").alias(name) for name in names)
        return struct(day.alias("day"), *values)

    is_valid_period = end.isNull() | (end >= start)
    events = array(
        build_event(
            start, versions=lit(1), open_versions=end.isNull(), starting=is_valid_period
        ),
        build_event(date_add(end, 1), expired=is_valid_period),
    )
    daily_counts = (
        products.dropna(subset=["prd_key", "prd_start_dt"])
        .select(
            normalize_join_key(col("prd_key")).alias("product_number"), inline(events)
        )
        .dropna(subset="day")
        .groupBy("product_number", "day")
        .agg(
            *(
                F.sum(n).alias(n)
                for n in ("versions", "open_versions", "starting", "expired")
            )
        )
    )
    starting = col("starting")
    active = col("in_force")
    window = Window.partitionBy("product_number").orderBy("day")
    new_pairs = starting * (active - starting) + shiftright(
        starting * (starting - 1), 1
    )
    return (
        daily_counts.withColumn(
            "in_force", F.sum(starting - col("expired")).over(window)
        )
        .groupBy("product_number")
        .agg(
            F.sum("versions").alias("versions"),
            F.sum("open_versions").alias("open_versions"),
            F.sum(new_pairs).alias("overlapping_pairs"),
            F.min(when(active > 1, col("day"))).alias("first_overlap"),
        )
        .filter(col("overlapping_pairs") > 0)
    )
