"""Near-duplicate embedding detection using random projection LSH (Charikar, 2002).

Each pass centres the normalized vectors on their label's mean and packs the signs of 63 random
projections into a sort key. Vectors are sorted by that key within their label, and each is compared
with a bounded window of its successors. Pairs that meet the exact cosine threshold in any pass
become edges, and the connected components form the duplicate groups.

A group larger than the window can mask matches between its members and nearby vectors, so every
vector within its search radius is compared with it exactly. Recall is then estimated per label by
comparing a sample of probe vectors with the whole label. A label below the target gets more passes
until it meets it, or falls back to an all-pairs comparison once that is cheaper.

A window cannot cover all pairs in a large group, so edges are then counted exactly per group.
Vectors within half the threshold angle of their group's centroid form a clique, so their edges are
counted without comparisons. The rest are compared with the whole group, in tiles of bounded size.
"""

from collections.abc import Callable
from math import acos, ceil, log, log2, pi, sqrt
from operator import ne, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from starloom.llm.arrays import to_list_array, from_list_array
from starloom.llm.documents import bind, uniform
from starloom.llm.groups import (
    EDGE_SCHEMA,
    TILE_KEY,
    find_connected_components,
    find_spanning_edges,
    split_tile,
    assign_tiles,
    with_component_roots,
)
from starloom.operators.grouping import first_per_key
from starloom.operators.joins import Measured, lookup, measure
from starloom.operators.lineage import checkpoint
from starloom.operators.ordering import add_surrogate_key

# Number of vectors a task processes at a time, per sorted block or per side of a tile.
BLOCK = 1024

# Sample one in this many vectors per label as recall probes, with a minimum of about one block.
_PROBE_EVERY = 20

_KEY_BITS = 63
_CENTRAL, _OUTER = 0, 1


def estimate_required_passes(
    vectors: int, cosine: float, window: int, recall: float
) -> int:
    """Estimate the passes needed to find a pair at the threshold with probability `recall`.

    A pair is found if its keys share enough leading bits to narrow the candidates to one window.
    Two extra bits are required because real embeddings give a skewed key distribution.
    """
    prefix_bits = max(0.0, log2(max(vectors, 1) / window)) + 2
    miss_rate = 1 - (1 - acos(cosine) / pi) ** prefix_bits
    return max(1, ceil(log(1 - recall) / log(miss_rate))) if miss_rate else 1


def near_duplicate_vectors(
    embeddings: DataFrame,
    cosine: float = 0.93,
    window: int = 128,
    recall: float = 0.99,
    count_links: bool = True,
) -> DataFrame:
    """Group near-duplicate vectors in a DataFrame of `vec_id`, `embedding` and `label`.

    Two vectors match if they have the same label and dimension and their cosine similarity, in
    double precision, is at least `cosine`. For each row, returns `vec_id`, `n_links` (its edge
    count), `component_id` (the smallest id in its component) and `kept` (whether it has that id).
    Counting edges is quadratic for a group that is a long chain rather than a tight cluster; pass
    `count_links=False` to skip it.

    There are no false positives. `recall` is the target fraction of edges to find per label,
    regardless of density. Estimating it compares a 5% sample of a label with the whole label.
    Results are exact for labels with up to `BLOCK` vectors.

    A row has no matches if its id or label is null, or if its vector is null, empty or zero or has
    a null or non-finite element. Rows sharing an id are deduplicated to their smallest valid label
    and embedding, and get the same result. Identical vectors with different ids match. Other
    columns are ignored, and empty input gives empty output.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1 and 0 < window <= BLOCK):
        raise ValueError(
            f"need 0 < cosine <= 1, 0 < recall < 1 and 0 < window <= {BLOCK}"
        )
    vectors = checkpoint(_prepare_vectors(embeddings))
    groups = with_component_roots(_find_groups(vectors, cosine, window, recall))
    if count_links:
        groups = _with_edge_counts(
            measure(groups.join(vectors.drop("space"), "node")), cosine
        )

    component = coalesce("group", "node")
    input_ids = embeddings.select("vec_id", col("vec_id").cast("long").alias("node"))
    return lookup(input_ids, groups, "node").select(
        "vec_id",
        *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one valid vector per id as a `node`, with its search `space` (label and dimension)."""
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_vectors = embeddings.filter(
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & is_finite
        & exists(vector, lambda value: value != 0)
    ).select(
        col("vec_id").cast("long").alias("node"),
        struct("label", size(vector).alias("length")).alias("space"),
        vector,
    )
    return first_per_key(valid_vectors, ["node"], ["space"])


def _find_groups(
    vectors: DataFrame, cosine: float, window: int, recall: float
) -> DataFrame:
    """Return the connected components once every space has run its passes and meets `recall`."""
    groups = vectors.select("node", col("node").alias("group")).limit(0)
    spaces = measure(_plan_search_spaces(vectors, cosine, window, recall))
    passes_done = 0
    while spaces.row_count:
        max_size, planned_passes = spaces.rows.agg(
            F.max("size"), F.max("passes")
        ).first()
        pending = lookup(vectors, spaces, "space", "inner")
        if passes_done:
            passes = range(passes_done, max(planned_passes, 2 * passes_done))
            # All-pairs tiling shuffles a vector once per block in its space; LSH, once per pass.
            if max_size <= len(passes) * BLOCK:
                edges = _find_probe_edges(
                    _with_groups(pending, groups), lit(True), cosine
                )
                return _merge_groups(groups, edges)
        else:
            passes = range(
                min(
                    planned_passes,
                    2 * estimate_required_passes(max_size, cosine, window, recall),
                )
            )
        groups = _merge_groups(
            groups, _find_neighbour_edges(pending, cosine, window, passes)
        )
        groups = _expand_large_groups(pending, groups, cosine, window)
        passes_done = passes.stop

        # Resample the probes each round, since all edges of earlier probes are already known.
        sample_fraction = greatest(lit(1 / _PROBE_EVERY), BLOCK / col("size"))
        is_probe = uniform("node", lit(passes_done)) < sample_fraction
        probe_edges = checkpoint(
            _find_probe_edges(_with_groups(pending, groups), is_probe, cosine)
        )
        groups = _merge_groups(groups, probe_edges)
        spaces = measure(_find_pending_spaces(spaces, probe_edges, passes_done, recall))
    return groups


def _plan_search_spaces(
    vectors: DataFrame, cosine: float, window: int, recall: float
) -> DataFrame:
    """Compute each search space's `size`, centroid (`centre`) and required `passes`.

    Centring a dense space widens the angles between its vectors, so the estimate adjusts for it.
    """

    def estimate_passes(sizes: pa.Array, spreads: pa.Array) -> pa.Array:
        centred_cosines = 1 - (1 - cosine) / np.clip(
            spreads.to_numpy(), max(1 - cosine, 1e-9), 1
        )
        space_stats = zip(sizes.to_pylist(), centred_cosines.tolist(), strict=True)
        return pa.array(
            [estimate_required_passes(*stats, window, recall) for stats in space_stats],
            pa.int64(),
        )

    spread = 1 - _dot(col("centre"), col("centre"))
    spaces = _compute_centroids(vectors, "space").withColumn("spread", spread)
    return spaces.withColumn(
        "passes", arrow_udf(estimate_passes, "long")("size", "spread")
    ).drop("spread")


def _find_pending_spaces(
    spaces: Measured, probe_edges: DataFrame, passes_done: int, recall: float
) -> DataFrame:
    """Return the spaces that have passes remaining or an estimated recall below the target.

    All edges within a group count as one, so a large group cannot outweigh isolated pairs. The
    miss count is increased by two standard deviations to allow for sampling error.
    """
    miss_count = count_if(col("a") != col("b"))
    is_below_target = miss_count + 2 * F.sqrt(miss_count) > (1 - recall) * count("*")
    return (
        spaces.rows.join(
            probe_edges.groupBy("space").agg(is_below_target.alias("short")),
            "space",
            "left",
        )
        .filter((col("size") > BLOCK) & (col("short") | (col("passes") > passes_done)))
        .drop("short")
    )


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    new_edges = measure(edges.select("a", "b").filter("a != b").distinct())
    return (
        find_connected_components(groups.union(new_edges.rows)).rows
        if new_edges.row_count
        else groups
    )


def _with_groups(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    return vectors.join(groups, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )


def _expand_large_groups(
    vectors: DataFrame, groups: DataFrame, cosine: float, window: int
) -> DataFrame:
    """Merge each group larger than the window with every vector that matches one of its members.

    A match is at most the threshold angle further from the centroid than the outermost member.
    """
    large_groups = measure(
        groups.groupBy("group").count().filter(col("count") >= window).select("group")
    )
    if not large_groups.row_count:
        return groups
    grouped = _with_groups(vectors.select("node", "space", "embedding"), groups)
    members = measure(lookup(grouped, large_groups, "group", "left_semi"))
    centroids = measure(_compute_centroids(members.rows, "group"))
    # If the members cancel out to a zero centroid, fall back to an arbitrary direction.
    is_nonzero = exists("centre", lambda value: value != 0)
    fallback = array_repeat(lit(1.0), size("centre"))
    centroid = when(is_nonzero, col("centre")).otherwise(fallback)
    angle = F.acos(
        greatest(lit(-1.0), _dot(_unit(col("embedding")), _unit(centroid)) - 1e-9)
    )
    min_cosine = cos(least(F.max(angle) + acos(cosine), lit(pi))) - 1e-9
    thresholds = (
        lookup(members, centroids, "group")
        .groupBy("space", "group")
        .agg(min_cosine.alias("reach"))
    )

    queries = thresholds.join(centroids.rows, "group")
    queries = queries.withColumns({"node": col("group"), "embedding": centroid})
    search_input = _build_comparison_side(queries, "space", True, col("reach")).union(
        _build_comparison_side(grouped, "space", False, 1.0)
    )
    candidates = (
        _compared(search_input, ne, _select_group_candidates)
        .toDF("space", "crowd", "node")
        .drop("space")
    )
    candidate_side = _build_comparison_side(
        candidates.join(grouped, "node"), "crowd", False, cosine
    )
    verification_input = _build_comparison_side(
        members.rows, "group", True, cosine
    ).union(candidate_side)
    return _merge_groups(groups, _compared(verification_input, ne, _select_group_pairs))


def _find_probe_edges(grouped: DataFrame, is_probe: Column, cosine: float) -> DataFrame:
    """Return the distinct group pairs (`a`, `b`) connected by probe edges, including self-pairs."""
    return _compared(
        _build_comparison_side(grouped, "space", is_probe, cosine),
        or_,
        _select_group_pairs,
    ).distinct()


def _build_comparison_side(
    grouped: DataFrame,
    group_key: str,
    is_query: Column | bool,
    min_cosine: Column | float,
) -> DataFrame:
    """Format vectors as input to `_compared`. Query vectors match at `min_cosine` or above."""
    min_cosine = lit(min_cosine).cast("double").alias("least")
    return grouped.select(
        col(group_key).alias("group"),
        struct("node", "group", "embedding", min_cosine).alias("node"),
        lit(is_query).cast("int").alias("kind"),
        lit(1).alias("weight"),
    )


def _compared(
    members: DataFrame, should_compare: Callable, select_pairs: Callable
) -> DataFrame:
    """Compare members exactly in tiles and return the (`a`, `b`) pairs from `select_pairs`."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        sides = split_tile(tile)
        pairs = np.zeros((2, 0), np.int64)
        if len(sides[0]):
            by_kind = sorted(sides, key=lambda side: side["chunk"][0].as_py() % 2)
            candidates, queries = (
                pa.Table.from_struct_array(side["node"]) for side in by_kind
            )
            cosines = (
                _to_unit_vectors(queries["embedding"])
                @ _to_unit_vectors(candidates["embedding"]).T
            )
            pairs = select_pairs(
                queries, candidates, cosines >= queries["least"].to_numpy()[:, None]
            )
        space = tile["group"].take(np.zeros(len(pairs[0]), np.int64))
        return pa.table([space, *pairs], ["space", "a", "b"])

    schema = (
        members.select(col("group").alias("space"))
        .schema.add("a", "long")
        .add("b", "long")
    )
    return (
        assign_tiles(measure(members), 2, should_compare, BLOCK)
        .groupBy(*TILE_KEY)
        .applyInArrow(compare_tile, schema)
    )


def _select_group_candidates(
    crowds: pa.Table, vectors: pa.Table, close: np.ndarray
) -> tuple:
    group_ids = crowds["group"].to_numpy()
    rows, columns = np.nonzero(
        close & (group_ids[:, None] != vectors["group"].to_numpy())
    )
    return group_ids[rows], vectors["node"].to_numpy()[columns]


def _select_group_pairs(left: pa.Table, right: pa.Table, close: np.ndarray) -> tuple:
    group_ids, group_indices = np.unique(
        np.append(left["group"], right["group"]), return_inverse=True
    )
    rows, columns = np.nonzero(close)
    adjacency = np.zeros((len(group_ids), len(group_ids)), bool)
    adjacency[group_indices[rows], group_indices[len(left) + columns]] = True
    a, b = (
        group_ids[indices]
        for indices in np.divmod(np.flatnonzero(adjacency), len(group_ids))
    )
    return np.minimum(a, b), np.maximum(a, b)


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix with L2-normalized rows."""
    matrix = from_list_array(vectors)[1].astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_sort_keys(
    passes: range, vectors: pa.Array, centroids: pa.Array
) -> pa.Array:
    keys = np.zeros((len(vectors), len(passes)), np.int64)
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        means = from_list_array(centroids.take(rows))[1].reshape(len(rows), -1)
        centred = _to_unit_vectors(vectors.take(rows)) - means
        for column, pass_number in enumerate(passes):
            hyperplanes = np.random.default_rng(pass_number).standard_normal(
                (dimension, _KEY_BITS)
            )
            keys[rows, column] = (centred @ hyperplanes > 0) @ (
                1 << np.arange(_KEY_BITS)
            )
    return to_list_array(np.arange(len(vectors) + 1) * len(passes), keys.ravel())


def _find_neighbour_edges(
    vectors: DataFrame, cosine: float, window: int, passes: range
) -> DataFrame:
    """Find edges between vectors that are within `window` positions of each other in key order.

    The keys of all passes are sorted together, then the embeddings are joined to the sorted blocks.
    Consecutive blocks overlap so that no window is truncated at a block boundary.
    """
    sort_keys_udf = arrow_udf(
        lambda batch, centroids: _compute_sort_keys(passes, batch, centroids),
        "array<long>",
    )
    node_keys = checkpoint(
        vectors.select(
            "node", "space", sort_keys_udf("embedding", "centre").alias("keys")
        )
    )
    pass_keys = node_keys.select(
        "node", "space", posexplode("keys").alias("pass", "key")
    )
    sort_order = ["pass", "space", "key", xxhash64("pass", "node")]
    first_block, last_block = (
        expr(f"(place + {shift}) div {BLOCK}") for shift in (0, window)
    )
    return (
        add_surrogate_key(pass_keys, "place", sort_order, start=0)
        .select(
            "node",
            "pass",
            "place",
            explode(sequence(first_block, last_block)).alias("block"),
        )
        .join(vectors.select("node", "space", "embedding"), "node")
        .groupBy("block", "pass", "space")
        .applyInArrow(
            lambda block: _compare_windows(block, cosine, window), EDGE_SCHEMA
        )
    )


def _compare_windows(block: pa.Table, cosine: float, window: int) -> pa.Table:
    block = block.sort_by("place")
    nodes = block["node"].to_numpy()
    unit_vectors = _to_unit_vectors(block["embedding"])
    pairs = []
    for start in range(0, len(nodes), window):
        cosines = (
            unit_vectors[start : start + window]
            @ unit_vectors[start : start + 2 * window].T
        )
        pairs.append(
            start + np.argwhere(np.tril(np.triu(cosines >= cosine, 1), window))
        )
    return find_spanning_edges(*nodes[np.vstack(pairs)].T)


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _unit(vector: Column) -> Column:
    """L2-normalize a vector, rescaling it first so that squaring cannot overflow or underflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return zip_with(values, array_repeat(divisor, size(values)), lambda a, b: a / b)

    vector = vector.cast("array<double>")
    scaled = divide(vector, greatest(array_max(vector), -array_min(vector)))
    return bind(scaled, lambda values: divide(values, F.sqrt(_dot(values, values))))


def _compute_centroids(vectors: DataFrame, key: str) -> DataFrame:
    """Compute the vector count (`size`) and the mean of the unit vectors (`centre`) per `key`."""
    centroid = sort_array(collect_list(struct("pos", "mean")))["mean"]
    return (
        vectors.select(key, posexplode(_unit(col("embedding"))))
        .groupBy(key, "pos")
        .agg(avg("col").alias("mean"), count("*").alias("size"))
        .groupBy(key)
        .agg(F.max("size").alias("size"), centroid.alias("centre"))
    )


def _with_edge_counts(grouped: Measured, cosine: float) -> DataFrame:
    """Return each `node` with its `group` and its exact edge count within that group."""
    members = measure(_classify_by_centrality(grouped, cosine))
    central_members = members.rows.filter(col("kind") == _CENTRAL)
    clique_degrees = central_members.groupBy("group", "kind").agg(
        (count("*") - 1).alias("n_links")
    )
    clique_counts = lookup(members, clique_degrees, ["group", "kind"]).select(
        "node", "group", "n_links"
    )
    tile_counts = (
        assign_tiles(
            members, 2, lambda kind_a, kind_b: _OUTER in (kind_a, kind_b), BLOCK
        )
        .join(grouped.rows.drop("group"), "node")
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: _count_edges_in_tile(tile, cosine),
            "node long, group long, n long",
        )
    )
    return (
        clique_counts.union(tile_counts)
        .groupBy("node", "group")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _classify_by_centrality(grouped: Measured, cosine: float) -> DataFrame:
    """Classify group members as central or outer by their angle to the centroid.

    Any reference direction would be correct; the centroid is used so that most members are central.
    """
    unit_vector = _unit(col("embedding"))
    centroid = col("centre")
    half_angle_cosine = sqrt((1 + cosine) / 2) + 1e-9
    is_central = _dot(unit_vector, centroid) > half_angle_cosine * F.sqrt(
        _dot(centroid, centroid)
    )
    kind = when(is_central, _CENTRAL).otherwise(_OUTER)
    with_centroids = lookup(grouped, _compute_centroids(grouped.rows, "group"), "group")
    return with_centroids.select(
        "group", "node", kind.alias("kind"), lit(1).alias("weight")
    )


def _count_edges_in_tile(tile: pa.Table, cosine: float) -> pa.Table:
    left, right = split_tile(tile)
    members, edge_counts = left, np.zeros(0, np.int64)
    if len(left):
        is_match = (
            _to_unit_vectors(left["embedding"]) @ _to_unit_vectors(right["embedding"]).T
            >= cosine
        )
        if left is right:
            is_match = np.triu(is_match, 1)
        members = pa.concat_tables([left, right])
        edge_counts = np.append(is_match.sum(axis=1), is_match.sum(axis=0))
    return members.select(["node", "group"]).append_column("n", pa.array(edge_counts))
