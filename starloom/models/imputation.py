"""Impute product lines using naive Bayes on product name tokens and the category code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    lit,
    ln,
    lower,
    regexp_extract_all,
    struct,
    try_divide,
    when,
)

from starloom.functions.codes import PRODUCT_LINES
from starloom.functions.dates import date_desc_sort_key
from starloom.functions.text import normalize_join_key
from starloom.operators.grouping import first_per_key
from starloom.operators.joins import lookup
from starloom.operators.lineage import checkpoint_with_metrics

# Smoothing pseudocount per token, split across product lines in proportion to the class priors.
PRIOR_TOKEN_COUNT = 1

# Log-likelihoods are summed as integer millionths so that summation order cannot affect ties.
_PRECISION = 1_000_000


def _get_latest_versions(products: DataFrame) -> DataFrame:
    """Return each product's latest name, category and `product_line`.

    The product line is never used as a tie-breaker when selecting the name.
    """
    versions = products.dropna(subset="prd_key").withColumn(
        "product_number", normalize_join_key(col("prd_key"))
    )
    highest_id_first = [col("prd_id").isNull(), bitwise_not("prd_id")]
    recency_keys = [date_desc_sort_key(col("prd_start_dt")), *highest_id_first]
    latest_line = F.min(struct(*recency_keys, "prd_line"))["prd_line"]
    sort_keys = [*recency_keys, "prd_nm", "cat_key"]
    return first_per_key(
        versions, ["product_number"], sort_keys, product_line=latest_line
    )


def _feature_tokens() -> Column:
    words = regexp_extract_all(
        lower(coalesce("prd_nm", lit(""))), lit(r"[\p{L}\d]+"), 0
    )
    category = concat_ws(" ", lit("in category"), normalize_join_key(col("cat_key")))
    return array_union(words, array(category))


def predict_product_lines(products: DataFrame) -> DataFrame:
    """Return each product's recorded line and a `predicted_line` from all other labelled products.

    A product's own label is subtracted from every count before scoring, so predictions for labelled
    products are an exact leave-one-out validation of the model used for unlabelled products.
    """
    classes = {
        f"line_{i}": line for i, line in enumerate(sorted(PRODUCT_LINES.values()))
    }
    label = col("product_line")
    count_exprs = {name: count_if(label == line) for name, line in classes.items()}
    tokenized, class_counts = checkpoint_with_metrics(
        _get_latest_versions(products).select(
            "product_number", label, _feature_tokens().alias("clues")
        ),
        **count_exprs,
    )
    product_tokens = tokenized.select(
        "product_number", label, explode("clues").alias("clue")
    )
    token_counts = product_tokens.groupBy("clue").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    other_labelled_count = sum(class_counts.values()) - label.isin(
        *classes.values()
    ).cast("int")

    def score_class(name: str, line: str) -> Column:
        self_count = (label == line).cast("int")
        prior = try_divide(class_counts[name] - self_count, other_labelled_count)
        log_likelihood = ln(
            try_divide(col(name) - self_count, prior) + PRIOR_TOKEN_COUNT
        )
        score = (
            ln(prior) + F.sum((log_likelihood * _PRECISION).cast("long")) / _PRECISION
        )
        return when(prior > 0, struct(score.alias("score"), lit(line).alias("line")))

    best_class = greatest(*(score_class(name, line) for name, line in classes.items()))
    return (
        lookup(product_tokens, token_counts, "clue", "inner")
        .groupBy("product_number", label)
        .agg(best_class["line"].alias("predicted_line"))
    )
