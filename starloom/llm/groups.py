"""Connected components of similar items, and tiled pairwise comparison of large groups."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starloom.operators.graph import connected_components
from starloom.operators.joins import Measured, lookup, measure
from starloom.session import rows_per_task

EDGE_SCHEMA = "a long, b long"
TILE_KEY = ("group", "low", "high")


def find_spanning_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return an edge from each non-root node `a` to the smallest node `b` in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([src, dst]).astype(np.int64), return_inverse=True
    )
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    non_root = parent != np.arange(len(nodes))
    return pa.table({"a": nodes[non_root], "b": nodes[parent[non_root]]})


def find_connected_components(edges: DataFrame) -> Measured:
    """Map each non-root `node` to its `group`, the smallest node in its connected component.

    Edge contraction is distributed across the cluster unless the edges fit in a single task.
    """
    edges = measure(edges.toDF("a", "b").distinct())
    if edges.row_count > rows_per_task(edges.rows.sparkSession):
        components = connected_components(edges.rows).filter(
            col("node") != col("component")
        )
    else:
        components = edges.rows.coalesce(1).mapInArrow(
            _contract_partition_edges, EDGE_SCHEMA
        )
    return measure(components.toDF("node", "group"))


def with_component_roots(components: DataFrame) -> DataFrame:
    """Add a row for each component's root node to the output of `find_connected_components`."""
    return components.union(
        components.select(col("group").alias("node"), "group").distinct()
    )


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        yield from find_spanning_edges(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        ).to_batches()


def assign_tiles(
    members: Measured,
    n_kinds: int,
    should_compare: Callable[[int, int], bool],
    capacity: int,
) -> DataFrame:
    """Assign group members to tiles of bounded size for pairwise comparison.

    `members` has `group`, `node`, a zero-based `kind` and `weight`. Within a group, each kind is
    hash-partitioned into chunks with a total weight of about `capacity`. A tile pairs chunks `low`
    and `high` whose kinds satisfy `should_compare`, which must be symmetric. Each pair of members
    to compare is assigned to exactly one tile. Returns the `TILE_KEY` columns and each `node` with
    its own `chunk`.
    """
    kind, chunks = col("kind"), col("chunks")
    weights = (
        F.sum(when(kind == k, col("weight")).otherwise(0)) for k in range(n_kinds)
    )
    chunk_counts = array(*(ceil(weight / capacity) for weight in weights))
    paired_kinds = [
        [other for other in range(n_kinds) if should_compare(own, other)]
        for own in range(n_kinds)
    ]
    other_kind = col("other_kind")
    own = pmod(xxhash64("node"), chunks[kind]) * n_kinds + kind
    other = col("other_chunk") * n_kinds + other_kind
    return (
        lookup(
            members,
            members.rows.groupBy("group").agg(chunk_counts.alias("chunks")),
            "group",
            "inner",
        )
        .withColumn("other_kind", explode(lit(paired_kinds)[kind]))
        .filter(chunks[other_kind] > 0)
        .withColumn("other_chunk", explode(sequence(lit(0), chunks[other_kind] - 1)))
        .select("group", least(own, other), greatest(own, other), own, "node")
        .toDF(*TILE_KEY, "chunk", "node")
    )


def split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return a tile's two chunks, smaller first, or the same table twice for a self-join."""
    if tile["low"][0] == tile["high"][0]:
        return tile, tile
    sides = (
        tile.filter(pc.equal(tile["chunk"], tile[side])) for side in ("low", "high")
    )
    return tuple(sorted(sides, key=len))
