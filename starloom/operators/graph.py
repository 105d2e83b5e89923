"""Connected components and PageRank on edge tables, robust to high-degree nodes and long chains."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from starloom.operators.joins import Measured, lookup, lookup_all, measure, prepare_join
from starloom.operators.lineage import checkpoint

_ITERATIONS_PER_CHECKPOINT = 5


def build_star_edges(
    df: DataFrame, node_col: str, match_cols: Sequence[str]
) -> DataFrame:
    """Build edges that connect all nodes with equal, non-null values in `match_cols`.

    Each node is linked to the smallest node in its group, so a group needs one edge per member
    instead of one per pair.
    """
    members = df.select(node_col, *match_cols).dropna()
    centres = (
        members.groupBy(*match_cols)
        .agg(F.min(node_col).alias("_centre"), F.max(node_col).alias("_other"))
        .filter(col("_centre") != col("_other"))
        .drop("_other")
    )
    joined = lookup(members, centres, match_cols, "inner")
    return (
        joined.filter(col(node_col) != col("_centre"))
        .select("_centre", node_col)
        .toDF("a", "b")
    )


def _deduplicate_edges(edges: DataFrame) -> Measured:
    """Drop self-loops and duplicate undirected edges."""
    without_loops = edges.filter(col("a") != col("b"))
    canonical_edges = without_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return measure(canonical_edges.distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a", *edges.columns[2:]))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with the smallest node in its `component`.

    `edges` has two columns. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each
    node's representative is the lowest-hashing of itself and its neighbours, and nodes with the
    same representative are merged. Each pass removes a constant fraction of the nodes, so the
    number of passes is logarithmic even for a chain, and finished components drop out early.
    """
    graph = _deduplicate_edges(edges.toDF("a", "b"))
    contractions: list[Measured] = []
    while graph.row_count or not contractions:
        node, neighbour = (
            struct(
                xxhash64(endpoint, lit(len(contractions))).alias("rank"),
                col(endpoint).alias("name"),
            )
            for endpoint in ("a", "b")
        )
        min_hash_node = least(node, neighbour)
        representatives = measure(
            _symmetrize_edges(graph.rows)
            .groupBy(col("a").alias("node"))
            .agg(min_by(min_hash_node["name"], min_hash_node["rank"]).alias("name"))
        )
        contractions.append(representatives)
        endpoint_lookups = {
            endpoint: representatives.renamed(endpoint, f"new_{endpoint}")
            for endpoint in ("a", "b")
        }
        graph = _deduplicate_edges(
            lookup_all(graph.rows, endpoint_lookups)
            .select("new_a", "new_b")
            .toDF("a", "b")
        )

    labels = contractions.pop()
    for representatives in reversed(contractions):
        resolved = lookup(
            representatives.rows, labels.renamed("name", "final_name"), "name"
        )
        labels = measure(
            resolved.select("node", coalesce("final_name", "name").alias("name"))
        )
    component_ids = labels.rows.groupBy("name").agg(F.min("node").alias("component"))
    return lookup(labels.rows, component_ids, "name", "inner").select(
        "node", "component"
    )


def page_rank(
    weighted_edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over undirected edges, given as the columns (node, node, weight).

    Returns each `node` with its degree (`neighbours`), total edge weight (`strength`) and `score`.
    The edges and join strategy are prepared once; each iteration recomputes only the scores.
    """
    edges = _symmetrize_edges(checkpoint(weighted_edges.toDF("a", "b", "weight"))).toDF(
        "node", "target", "weight"
    )
    nodes = measure(
        edges.groupBy("node").agg(
            count("*").alias("neighbours"), F.sum("weight").alias("strength")
        )
    )
    join_on_node = prepare_join(edges, nodes, "node", "inner")
    transition_prob = (col("weight") / col("strength")).alias("share")
    transitions = checkpoint(
        join_on_node(edges, nodes.rows).select("node", "target", transition_prob)
    )

    uniform_score = 1 / max(nodes.row_count, 1)
    next_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )
    scores = nodes.rows.select("node", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = join_on_node(transitions, scores).groupBy(
            col("target").alias("node")
        )
        scores = contributions.agg(next_score.alias("score"))
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return nodes.rows.join(scores, "node")
