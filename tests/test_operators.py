"""Tests of generic operators against brute-force results on skewed data with nulls and duplicates."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, product
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lead,
    lit,
    row_number,
    sign,
    spark_partition_id,
)

from starloom.operators import baskets, grouping, joins, ordering, skew
from starloom.operators.asof import as_of_join
from starloom.operators.baskets import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from starloom.operators.graph import connected_components, page_rank, build_star_edges
from starloom.operators.lineage import get_checkpoint_dir
from starloom.operators.quantiles import cumulative_distribution, quantile
from starloom.operators.similarity import find_similar_pairs
from starloom.session import BROADCAST_BYTES
from tests.helpers import assert_rows_equal, make_df, collect_rows, settings


@pytest.fixture
def rng():
    return random.Random(7)


def make_skewed_keys(rng, count):
    """Generate keys where about a third are `hot`, a sixth are null and the rest are rare."""
    rare_keys = "abcdefghijklmnop"
    return [
        rng.choice(["hot", "hot", None, *rng.sample(rare_keys, 3)])
        for _ in range(count)
    ]


def max_partition_size(spark, build_df):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sizes = build_df().groupBy(spark_partition_id()).count().collect()
    return max(row["count"] for row in sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_native_join_with_hot_keys_on_both_sides(
    spark, rng, any_scale, how
):
    fact_keys = [*make_skewed_keys(rng, 300), *["unmatched"] * 50, "crowded"]
    fact_df = make_df(spark, list(enumerate(fact_keys)), "n int, key string")
    dim_keys = [*["hot"] * 45, *["crowded"] * 70, *[None] * 30, *"abcabc"]
    dim_df = make_df(
        spark, [(key, n % 40) for n, key in enumerate(dim_keys)], "key string, m int"
    )
    result_df = joins.lookup(fact_df, dim_df, "key", how)
    assert_rows_equal(
        result_df, fact_df.join(dim_df, "key", how).select(result_df.columns)
    )


def test_lookup_distributes_hot_key_across_partitions(spark, at_scale):
    fact_df = spark.range(0, 3200, numPartitions=32).select(
        lit(1).alias("one"), sign("id")
    )
    dim_df = make_df(spark, [(1.0, "x")], "key double, label string")
    joined_df = joins.lookup(fact_df.toDF("one", "key"), dim_df, "key")
    assert max_partition_size(spark, lambda: joined_df) <= 3200 / 3


def test_lookup_distributes_duplicate_rows_from_single_partition(spark, at_scale):
    fact_df = spark.range(0, 3200, numPartitions=1).select(sign("id").alias("key"))
    joined_df = joins.lookup(
        fact_df, make_df(spark, [(1.0, "x")], "key double, label string"), "key"
    )
    assert max_partition_size(spark, lambda: joined_df) <= 3200 / 3


def test_lookup_splits_all_hot_keys_when_they_outnumber_slots(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(skew, "SLOTS", 2)
    fact_df = spark.range(0, 4000, numPartitions=8).select(
        (col("id") % 10).cast("int").alias("id")
    )
    joined_df = joins.lookup(
        fact_df, spark.range(5, 50).withColumn("known", lit(1)), "id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = collect_rows(joined_df.withColumn("task", spark_partition_id()))
    assert Counter(row[:2] for row in rows) == {
        (n, 1 if n >= 5 else None): 400 for n in range(10)
    }
    assert max(Counter(rows).values()) <= 400 / 2


def test_lookup_all_detects_hot_keys_for_all_large_dimensions_in_one_scan(
    spark, at_scale
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    join_keys = col("id").alias("rare"), sign("id").cast("long").alias("hot")
    fact_df = (
        spark.range(0, 1600, numPartitions=4)
        .mapInArrow(count_rows, "id long")
        .select(*join_keys)
    )
    dim_df = spark.range(3).select("id", -col("id"))
    joined_df = joins.lookup_all(
        fact_df, {key: dim_df.toDF(key, f"{key}_of") for key in fact_df.columns}
    )
    assert rows_scanned.value == 1600
    assert_rows_equal(
        joined_df,
        [(n, min(n, 1), -n if n < 3 else None, -min(n, 1)) for n in range(1600)],
    )
    assert max_partition_size(spark, lambda: joined_df) <= 1600 / 3


@pytest.fixture(params=["64m", "-1"], ids=["broadcast", "shuffled"])
def either_join(request, spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


def rows_and_checksum_by_task(df, checksum_col):
    totals = (
        df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.sum(checksum_col))
        .collect()
    )
    return [row[1] for row in totals], sum(row[2] or 0 for row in totals)


def test_enrich_distributes_duplicate_key_fan_out_across_partitions(spark, either_join):
    customers_df = make_df(spark, [("K",), ("alone",)], "key string")
    source_dfs = [
        spark.range(2000).select(lit("k"), "id").toDF("cid", name) for name in "ab"
    ]
    enriched_df = joins.enrich(customers_df, "key", *((df, "cid") for df in source_dfs))
    sizes, checksum = rows_and_checksum_by_task(enriched_df, col("a") * col("b"))
    assert (sum(sizes), checksum) == (2000**2 + 1, sum(range(2000)) ** 2)
    assert max(sizes) <= sum(sizes) / 3


def test_similar_pairs_for_duplicate_names_are_distributed_across_partitions(
    spark, either_join
):
    people_df = spark.range(2000).select(
        "id", lit(1).alias("born"), lit("ann lind").alias("name")
    )
    pairs_df = find_similar_pairs(people_df, "id", "born", "name", max_edits=2)
    sizes, checksum = rows_and_checksum_by_task(pairs_df, col("id_b") - col("id_a"))
    assert (sum(sizes), checksum) == (1_999_000, 1999 * 2000 * 2001 // 6)
    assert max(sizes) <= sum(sizes) / 3


def test_dimension_is_broadcast_only_within_size_threshold(spark):
    fact_df = make_df(spark, [(1,)], "key int")
    with settings(spark, {BROADCAST_BYTES: "1000"}):
        for length, should_broadcast in ((10, True), (1000, False)):
            dim_df = make_df(spark, [(1, ["x" * length])], "key int, v array<string>")
            assert (
                joins.prepare_join(fact_df, joins.measure(dim_df), "key").broadcast
                is should_broadcast
            )


@pytest.mark.parametrize(("limit", "kept"), [(1000, [3, 5]), (10, range(500))])
def test_dimension_is_prefiltered_only_for_small_batches(spark, limit, kept):
    batch_df = make_df(spark, [(3,), (3,), (5,), (None,), (-1,)], "id long")
    with settings(spark, {BROADCAST_BYTES: str(limit)}):
        assert_rows_equal(
            joins.prefilter_dimension(spark.range(500), batch_df, "id"),
            [(key,) for key in kept],
        )


@pytest.mark.parametrize(
    ("parent", "certain", "plain"),
    [
        ([1, 1], [2, 2], [2, 2, None]),
        ([1, None], [], [2, 2, None]),
        ([], *[[1, 2, 2, None]] * 2),
    ],
)
def test_orphans_follows_sql_not_in_semantics(spark, any_scale, parent, certain, plain):
    child_df = make_df(spark, [(1,), (2,), (2,), (None,)], "fk int")
    join_args = (
        child_df,
        col("fk"),
        make_df(spark, [(key,) for key in parent], "pk int"),
        col("pk"),
    )
    assert_rows_equal(joins.orphans(*join_args), [(key,) for key in certain])
    assert_rows_equal(
        joins.orphans(*join_args, null_aware=False), [(key,) for key in plain]
    )


def test_enrich_ignores_case_and_trailing_spaces_and_returns_all_matches(spark):
    left_df = make_df(spark, [("a ",), (" a",), (None,)], "key string")
    right_df = make_df(
        spark, [("A", 1), ("a  ", 2), (None, 3)], "code string, value int"
    )
    expected = [("a ", 1), ("a ", 2), (" a", None), (None, None)]
    assert_rows_equal(joins.enrich(left_df, "key", (right_df, "code")), expected)


def test_latest_per_key_prefers_non_null_dates_and_breaks_ties_by_value(spark):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    latest_rows = [
        (1, "B", february),
        (2, "D", None),
        (3, None, january),
        (None, "H", february),
    ]
    superseded_rows = [
        (1, "A", january),
        (1, "A", None),
        (3, "E", january),
        (None, "G", january),
    ]
    df = make_df(
        spark,
        superseded_rows + latest_rows + latest_rows,
        "id int, name string, day date",
    )
    assert_rows_equal(grouping.latest_per_key(df, ["id"], "day"), latest_rows)


def test_repeat_rows_numbers_each_copy(spark, any_scale):
    df = make_df(spark, [("a", 0), ("b", 1), (None, 45)], "key string, copies int")
    expected = [("b", 1), *((None, n) for n in range(1, 46))]
    assert_rows_equal(grouping.repeat_rows(df, "copies"), expected)


@pytest.fixture
def many_blocks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_surrogate_keys_match_row_number(spark, rng, many_blocks):
    rows = [(key, rng.randrange(2)) for key in make_skewed_keys(rng, 500)]
    df = make_df(spark, rows, "k string, v int")
    sort_cols = ["k", col("v").desc()]
    expected_df = df.select(row_number().over(Window.orderBy(*sort_cols)) + 9, "*")
    assert_rows_equal(
        ordering.add_surrogate_key(df, "key", sort_cols, start=10), expected_df
    )


def test_sort_into_blocks_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 3200, numPartitions=32).select(
        sign("id").alias("value")
    )
    assert (
        max_partition_size(
            spark, lambda: ordering.sort_into_blocks(duplicates_df, ["value"])
        )
        <= 3200 / 4
    )


def test_running_totals_accumulate_across_partitions(spark, rng, many_blocks):
    amounts = [None if n > 150 else rng.randrange(100) for n in range(200)]
    df = make_df(spark, rng.sample(list(enumerate(amounts)), 200), "n int, amount int")
    zero_filled = [amount or 0 for amount in amounts]
    expected = [
        (n, amounts[n], n + 1, sum(zero_filled[:n]), sum(zero_filled))
        for n in range(200)
    ]
    assert_rows_equal(
        ordering.rank_with_running_total(df, ["n"], col("amount")), expected
    )


def test_next_value_matches_lead(spark, rng, any_scale, many_blocks):
    rows = [(key, rng.choice([None, *range(9)])) for key in make_skewed_keys(rng, 300)]
    df = make_df(spark, rows, "k string, v int")
    expected_df = df.withColumn(
        "next", lead("v").over(Window.partitionBy("k").orderBy("v"))
    )
    assert_rows_equal(
        ordering.with_next_value(df, ["k"], ["v"], "v", "next"), expected_df
    )


def test_quantiles_are_exact(spark, rng, any_scale, many_blocks):
    rows = [(key, rng.randrange(300)) for key in make_skewed_keys(rng, 900)] + [
        ("alone", 5)
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    percentiles = (1, 50, 90, 100)
    expected = [
        (
            key,
            *(
                sorted(group)[(len(group) * percentile - 1) // 100]
                for percentile in percentiles
            ),
        )
        for key, group in groups.items()
    ]
    cumulative_df = cumulative_distribution(
        make_df(spark, rows, "k string, v int"), ["k"], "v"
    )
    assert_rows_equal(
        cumulative_df.groupBy("k").agg(*(quantile("v", p) for p in percentiles)),
        expected,
    )


def test_as_of_join_selects_effective_version(spark, rng, any_scale):
    def make_random_date():
        return (
            None
            if rng.random() < 0.1
            else date(2024, 1, 1) + timedelta(rng.randrange(60))
        )

    facts = [(key, make_random_date()) for key in make_skewed_keys(rng, 300)]
    versions = [
        (key, make_random_date(), rng.choice([None, 1, 2]))
        for key in make_skewed_keys(rng, 120)
    ]

    def get_effective_version(key, day):
        candidates = [
            v[1:]
            for v in versions
            if key and day and v[0] == key and v[1] and v[1] <= day
        ]
        return max(candidates, key=lambda v: (v[0], v[1] or 0), default=(None, None))

    result_df = as_of_join(
        make_df(spark, facts, "k string, day date"),
        make_df(spark, versions, "k string, start date, id int"),
        key="k",
        on_date="day",
        start="start",
        ties=["id"],
    )
    assert_rows_equal(
        result_df, [(*fact, *get_effective_version(*fact)) for fact in facts]
    )


def test_connected_components_handles_long_chain_star_and_degenerate_edges(
    spark, any_scale
):
    chain_edges = [(n, n + 1) for n in range(100, 300)]
    hub_edges = [(450, n) for n in range(400, 500)]
    edges_df = make_df(
        spark,
        [*chain_edges, *hub_edges, (2, 1), (1, 2), (7, 7), (8, None)],
        "x long, y long",
    )
    expected = [(n, 100) for n in range(100, 301)] + [(n, 400) for n in range(400, 500)]
    assert_rows_equal(connected_components(edges_df), [*expected, (1, 1), (2, 1)])


def test_build_star_edges_links_each_member_to_group_minimum(spark):
    members = [(3, "a"), (1, "a"), (2, "a"), (4, "b"), (5, None), (6, None)]
    df = make_df(spark, members, "n int, k string")
    assert_rows_equal(build_star_edges(df, "n", ["k"]), [(1, 2), (1, 3)])


def test_page_rank_matches_power_iteration(spark, rng, any_scale):
    edges = [(0, n, rng.randint(1, 9)) for n in range(1, 60)] + [(1, 2, 4), (70, 71, 1)]
    weights = defaultdict(dict)
    for a, b, weight in edges:
        weights[a][b] = weights[b][a] = weight
    weighted_degree = {
        node: sum(neighbours.values()) for node, neighbours in weights.items()
    }
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(7):
        contributions = {
            node: sum(scores[n] * w / weighted_degree[n] for n, w in neighbours.items())
            for node, neighbours in weights.items()
        }
        scores = {
            node: 0.15 / len(weights) + 0.85 * contributions[node] for node in weights
        }
    expected = [
        (node, len(weights[node]), weighted_degree[node], scores[node])
        for node in weights
    ]
    assert_rows_equal(
        page_rank(make_df(spark, edges, "a int, b int, w int"), iterations=7), expected
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize(
    ("edits", "crowd"), [(2, 10_000), (2, 3), (2, 0), (1, 3), (3, 10_000)]
)
def test_similar_pairs_match_brute_force(spark, rng, edits, crowd):
    texts = [
        "".join(letters) for size in range(4) for letters in product("aé", repeat=size)
    ]
    texts += ["".join(rng.choices("aé😀", k=rng.randint(4, 9))) for _ in range(200)]
    rows = [
        (n, rng.choice([1, 1, 1, 2]), text)
        for n, text in enumerate(texts + texts[::20])
    ]
    expected = [
        (a[0], b[0], a[1], distance)
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and (distance := edit_distance(a[2], b[2])) <= edits
    ]
    rows_with_nulls = [(-1, None, "a"), (-2, None, "a"), (-3, 1, None)]
    people_df = make_df(spark, rows + rows_with_nulls, "n int, born int, name string")
    assert_rows_equal(
        find_similar_pairs(people_df, "n", "born", "name", edits, crowd), expected
    )


def make_baskets(spark, transactions):
    rows = [(n, item) for n, items in enumerate(transactions) for item in items]
    null_and_duplicate_rows = [(None, 1), (None, 2), (0, None), *rows[:20]]
    return Baskets.of(
        make_df(spark, rows + null_and_duplicate_rows, "b int, i int"), "b", "i"
    )


@pytest.mark.parametrize(("least", "tile"), [(3, 512), (3, 4), (5, 2), (1, 6)])
def test_frequent_pairs_match_brute_force_across_basket_sizes(
    spark, rng, any_scale, least, tile
):
    sizes = [40, 40, 30, 25, 20, 12, 9, *(rng.randint(1, 6) for _ in range(150))]
    transactions = [sorted(rng.sample(range(40), size)) for size in sizes]
    counts = Counter(pair for items in transactions for pair in combinations(items, 2))
    expected = [(*pair, count) for pair, count in counts.items() if count >= least]
    assert_rows_equal(
        find_frequent_pairs(make_baskets(spark, transactions), least, tile), expected
    )


def test_frequent_pairs_avoid_pairwise_expansion_of_large_basket(spark):
    items_df = spark.range(100_000).toDF("item")
    large_basket_df = items_df.select(lit(-1).alias("basket"), "item")
    small_baskets_df = items_df.select(floor(col("item") / 2).alias("basket"), "item")
    pairs_df = find_frequent_pairs(
        Baskets.of(large_basket_df.union(small_baskets_df), "basket", "item"),
        min_baskets=2,
    )
    assert collect_rows(pairs_df.groupBy(col("b") - col("a"), "baskets").count()) == [
        (1, 2, 50_000)
    ]


@pytest.mark.parametrize("tile", [512, 4])
def test_finds_frequent_itemsets_of_all_sizes(spark, rng, any_scale, tile):
    transactions = [
        sorted(rng.sample(range(12), rng.randint(1, 6))) for _ in range(120)
    ]
    transactions += [list(range(6))] * 4 + [list(range(12))]
    counts = Counter(
        itemset
        for items in transactions
        for n in range(2, 13)
        for itemset in combinations(items, n)
    )
    expected = [
        (list(itemset), count) for itemset, count in counts.items() if count >= 5
    ]
    assert_rows_equal(
        find_frequent_itemsets(make_baskets(spark, transactions), 5, tile), expected
    )


def test_frequent_itemsets_count_large_basket_without_collecting_it_into_array(
    spark, monkeypatch
):
    captured_dfs = []
    original_contents = baskets._contents

    def capture_contents(entries_df):
        captured_dfs.append(original_contents(entries_df))
        return captured_dfs[-1]

    monkeypatch.setattr(baskets, "_contents", capture_contents)
    items_df = spark.range(30_000).toDF("item")
    large_basket_df = items_df.select(lit(-1).alias("basket"), "item")
    small_baskets_df = items_df.select(floor(col("item") / 3).alias("basket"), "item")
    itemsets_df = find_frequent_itemsets(
        Baskets.of(large_basket_df.union(small_baskets_df), "basket", "item"),
        min_baskets=2,
    )
    assert_rows_equal(
        itemsets_df.groupBy(F.size("items"), "baskets").count(),
        [(2, 2, 30_000), (3, 2, 10_000)],
    )
    assert grouping.union_all(captured_dfs).agg(F.max(F.size("rest"))).first()[0] == 3


def test_get_checkpoint_dir_raises_on_cluster_without_shared_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
