"""Entry points that train and apply each model on a directory of source extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.defaults import AS_OF, TRAINING_CUTOFF
from starloom.layers.queries import product_versions, silver_sales
from starloom.marts.customers import rfm_metrics
from starloom.marts.queries import load_enriched_lines, order_summary
from starloom.marts.sales import select_sales_lines
from starloom.models.anomalies import score_orders
from starloom.models.forecast import forecast_demand
from starloom.models.imputation import predict_product_lines
from starloom.models.recommendations import recommend
from starloom.models.repeat_purchase import predict_repeat_purchases
from starloom.models.segments import segment_customers

__all__ = [
    "customer_segments",
    "repeat_purchase_model",
    "product_recommendations",
    "demand_forecast",
    "product_line_imputation",
    "sales_anomaly_scores",
]


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, as_of: date = AS_OF
) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM)."""
    return segment_customers(
        rfm_metrics(order_summary(spark, data_dir), as_of), segments
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Return each customer's predicted repeat purchase probability and the actual outcome."""
    return predict_repeat_purchases(order_summary(spark, data_dir), cutoff, last_day)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF, top_n: int = 10
) -> DataFrame:
    """Recommend the `top_n` products that each customer has not yet purchased."""
    return recommend(
        load_enriched_lines(spark, data_dir, "customer_id", "category_key"),
        cutoff,
        top_n,
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF, months: int = 6
) -> DataFrame:
    """Forecast monthly units per subcategory, with a flat baseline and actuals for comparison."""
    lines = load_enriched_lines(spark, data_dir, "category", "subcategory")
    return forecast_demand(
        lines, cutoff, months, like=select_sales_lines(silver_sales(spark, data_dir))
    )


def product_line_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's recorded line and the line predicted from its name and category."""
    return predict_product_lines(product_versions(spark, data_dir))


def sales_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by anomaly score and report the top contributing feature for each."""
    return score_orders(load_enriched_lines(spark, data_dir, "customer_id", "cost"))
