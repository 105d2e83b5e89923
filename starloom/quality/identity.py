"""Identity resolution for people registered under more than one customer id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    struct,
    trim,
    when,
)

from starloom.defaults import EARLIEST_BIRTH_DATE
from starloom.functions.codes import UNKNOWN
from starloom.functions.text import empty_to_null, normalize_join_key
from starloom.layers.silver import (
    CUSTOMER_ATTRIBUTES,
    conform_customers,
    drop_null_customer_ids,
)
from starloom.operators.graph import connected_components, build_star_edges
from starloom.operators.joins import enrich, lookup
from starloom.operators.lineage import checkpoint
from starloom.operators.similarity import find_similar_pairs
from starloom.session import map_concurrently


def get_identity_attributes(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return each customer's number, lowercase names and earliest plausible birth date.

    Missing attributes are null.
    """
    birthdates = (
        demographics.filter(col("bdate") >= lit(EARLIEST_BIRTH_DATE))
        .groupBy(normalize_join_key(col("cid")).alias("cid"))
        .agg(F.min("bdate").alias("birthdate"))
    )
    identities = drop_null_customer_ids(customers).select(
        col("cst_id").alias("customer_id"),
        col("cst_key").alias("number"),
        lower(empty_to_null(col("cst_firstname"))).alias("first_name"),
        lower(empty_to_null(col("cst_lastname"))).alias("last_name"),
    )
    enriched = enrich(identities, "number", (birthdates, "cid"))
    return enriched.withColumn(
        "number", empty_to_null(normalize_join_key(col("number")))
    )


def find_duplicate_candidates(identities: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find customer pairs with the same birth date and full names within `max_edits` edits."""
    full_name = concat("first_name", lit(" "), "last_name")
    match_inputs = identities.select(
        "customer_id", "birthdate", full_name.alias("name")
    )
    return find_similar_pairs(
        match_inputs, "customer_id", "birthdate", "name", max_edits
    )


def cluster_identities(identities: DataFrame) -> DataFrame:
    """Assign each customer a `master_id` (the smallest id in its cluster) and a `cluster_size`.

    A cluster represents one person: all ids linked, directly or transitively, by the same
    customer number or the same name and birth date.
    """
    identities = checkpoint(identities)
    number_edges, name_edges = map_concurrently(
        identities.sparkSession,
        lambda match_keys: build_star_edges(identities, "customer_id", match_keys),
        [["number"], ["first_name", "last_name", "birthdate"]],
    )
    components = checkpoint(
        connected_components(number_edges.union(name_edges)).toDF(
            "customer_id", "master_id"
        )
    )
    sizes = components.groupBy("master_id").agg(count("*").alias("cluster_size"))
    clusters = lookup(components, sizes, "master_id", "inner")
    return lookup(identities.select("customer_id"), clusters, "customer_id").select(
        "customer_id",
        coalesce("master_id", "customer_id").alias("master_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _latest_non_null(attribute: str) -> Column:
    """Build an aggregate that selects the latest value that is not null, blank or `UNKNOWN`.

    Ties are broken by the highest customer id, then the highest value.
    """
    is_known = ~trim(attribute).isin("", UNKNOWN)
    candidate = when(is_known, struct("cst_create_date", "cst_id", attribute))
    return F.max(candidate)[attribute].alias(attribute)


def build_golden_records(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """Merge the raw records of each identity cluster into one golden record.

    The silver layer keeps one whole record, so an update with an empty field erases the old value.
    Here each attribute takes its latest known value, or null if no record has one.
    """
    master_ids = clusters.withColumnRenamed("customer_id", "cst_id")
    return (
        lookup(
            conform_customers(drop_null_customer_ids(records)),
            master_ids,
            "cst_id",
            "inner",
        )
        .groupBy("master_id", "cluster_size")
        .agg(
            count("*").alias("records"),
            *map(_latest_non_null, CUSTOMER_ATTRIBUTES),
            F.min("cst_create_date").alias("first_seen"),
            F.max("cst_create_date").alias("last_seen"),
        )
    )
