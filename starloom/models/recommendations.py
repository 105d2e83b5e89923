"""Product recommendations based on each customer's category affinity and recent popularity.

A product's base score is its share of recent buyers. In every category the customer has bought
from, the score is boosted by how much they buy there relative to the overall population. The order
within a category is therefore the same for everyone, so products are ranked once per group (the
`shelf` column): one group per category and one for all products. Each customer gets just enough
top-ranked candidates from their groups to guarantee the best scores. The result is the same as
scoring every product, but the cost grows only with the number of purchases.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    explode,
    least,
    lit,
    try_divide,
    upper,
    when,
)

from starloom.operators.grouping import repeat_rows, top_per_key
from starloom.operators.joins import lookup
from starloom.operators.lineage import checkpoint, checkpoint_with_metrics
from starloom.operators.ordering import add_surrogate_key

# A purchase counts half as much towards a product's popularity after this many days.
HALF_LIFE_DAYS = 365

# Weight of the global popularity prior, expressed as a number of the customer's own purchases.
PRIOR_PURCHASES = 5

_ALL_PRODUCTS_GROUP = "all"


def recommend(sales_lines: DataFrame, cutoff: date, places: int) -> DataFrame:
    """Return each customer's top `places` unpurchased products, using sales before `cutoff`.

    `sales_lines` are flattened sales lines with `customer_id`, `product_number` and `category_key`.
    """
    age_days = datediff(lit(cutoff), F.max("order_date"))
    category_group = concat_ws(" ", lit("category"), upper("category_key"))
    purchases, metrics = checkpoint_with_metrics(
        sales_lines.dropna(subset=["customer_id", "product_number"])
        .filter(col("order_date") < lit(cutoff))
        .groupBy("customer_id", "product_number", category_group.alias("shelf"))
        .agg(ceil(1000 * F.pow(0.5, age_days / HALF_LIFE_DAYS)).alias("weight")),
        weight=F.sum("weight"),
    )
    rankings = _rank_products_by_popularity(purchases, metrics["weight"] or 1)
    candidates = lookup(
        _select_candidate_slots(purchases, rankings, places),
        rankings.drop("shelf"),
        "slot",
        "inner",
    )
    keys = ["customer_id", "product_number"]
    scored = (
        candidates.join(purchases, keys, "left_anti")
        .groupBy(keys)
        .agg(F.max(col("popularity") * col("affinity")).alias("score"))
    )
    top_products = top_per_key(
        scored, ["customer_id"], [col("score").desc(), "product_number"], places
    )
    return top_products.select("customer_id", "place", "product_number", "score")


def _rank_products_by_popularity(purchases: DataFrame, total_weight: int) -> DataFrame:
    """Assign consecutive `slot`s by descending popularity, both per category and overall."""
    popularity = (
        purchases.groupBy("product_number", "shelf")
        .agg((F.sum("weight") / total_weight).alias("popularity"))
        .withColumn("shelf", explode(array("shelf", lit(_ALL_PRODUCTS_GROUP))))
    )
    order_by = ["shelf", col("popularity").desc(), "product_number"]
    return add_surrogate_key(popularity, "slot", order_by)


def _select_candidate_slots(
    purchases: DataFrame, rankings: DataFrame, places: int
) -> DataFrame:
    """Return the top slots in each of a customer's groups, with their `affinity` for the group."""
    category_counts = purchases.groupBy("customer_id", "shelf").agg(
        count("*").alias("bought")
    )
    total_counts = category_counts.groupBy(
        "customer_id", lit(_ALL_PRODUCTS_GROUP).alias("shelf")
    ).agg(F.sum("bought").alias("bought"))
    group_stats = rankings.groupBy("shelf").agg(
        F.min("slot").alias("first_slot"),
        count("*").alias("products"),
        F.sum("popularity").alias("share"),
    )
    category_preference = when(
        col("shelf") != _ALL_PRODUCTS_GROUP, try_divide("bought", "share")
    )
    slot_ranges = lookup(
        checkpoint(category_counts.union(total_counts)), group_stats, "shelf", "inner"
    ).select(
        "customer_id",
        "first_slot",
        (1 + coalesce(category_preference, lit(0)) / PRIOR_PURCHASES).alias("affinity"),
        least("products", col("bought") + places).alias("depth"),
    )
    slot = col("first_slot") + col("copy_no") - 1
    return repeat_rows(slot_ranges, "depth").select(
        "customer_id", "affinity", slot.alias("slot")
    )
