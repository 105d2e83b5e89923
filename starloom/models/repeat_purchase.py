"""Repeat purchase prediction using logistic regression on each customer's order history."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    least,
    lit,
    ln,
    log1p,
    struct,
    when,
)

from starloom.operators.lineage import checkpoint_with_metrics


def _customer_snapshot_as_of(as_of_date: date, horizon: timedelta) -> Column:
    """Aggregate a customer's orders before `as_of_date` and flag any order within the horizon."""
    age_days = datediff(lit(as_of_date), "order_date")
    past_age_days = when(age_days > 0, age_days)
    return struct(
        count(past_age_days).alias("past_orders"),
        F.min(past_age_days).alias("recency_days"),
        F.max(past_age_days).alias("tenure_days"),
        count_if(past_age_days <= 365).alias("recent_orders"),
        bool_or(age_days.between(1 - horizon.days, 0)).alias("bought_again"),
    )


def _features() -> list[Column]:
    orders = col("past_orders")
    recency = col("recency_days")
    tenure = col("tenure_days")
    # Recency divided by the customer's average order interval, smoothed with a 180-day prior.
    recency_ratio = recency * orders / (tenure - recency + 180)
    raw_features = (recency, orders, tenure, col("recent_orders"), recency_ratio)
    return [*map(log1p, raw_features), least(recency / 365, lit(3.0))]


def _log_odds(examples: DataFrame, positives: int, negatives: int) -> Column:
    if not positives or not negatives:
        return ln(lit((positives + 1) / (negatives + 1)))
    training_df = examples.select(
        array_to_vector(array(*_features())).alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-7).fit(training_df)
    # Round for reproducibility: later digits depend on the order in which partial sums are merged.
    intercept, *weights = (
        round(float(w), 3) for w in (model.intercept, *model.coefficients)
    )
    return intercept + sum(
        w * feature for w, feature in zip(weights, _features(), strict=True)
    )


def predict_repeat_purchases(
    orders: DataFrame, cutoff: date, end_date: date
) -> DataFrame:
    """Predict the probability that each customer seen before `cutoff` orders again by `end_date`.

    The model is trained on a snapshot from one horizon earlier, whose labels are already known at
    the cutoff. Data on or after the cutoff is used only to report `bought_again`.
    """
    horizon = end_date - cutoff + timedelta(days=1)
    is_training_row = col("earlier.past_orders") > 0
    label = col("earlier.bought_again")
    customers, class_counts = checkpoint_with_metrics(
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            _customer_snapshot_as_of(cutoff - horizon, horizon).alias("earlier"),
            _customer_snapshot_as_of(cutoff, horizon).alias("now"),
        )
        .filter(col("now.past_orders") > 0),
        positives=count_if(is_training_row & label),
        negatives=count_if(is_training_row & ~label),
    )
    log_odds = _log_odds(
        customers.filter(is_training_row).select("earlier.*"), **class_counts
    )
    return customers.select("customer_id", "now.*").select(
        "customer_id",
        "past_orders",
        "recency_days",
        "bought_again",
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )
