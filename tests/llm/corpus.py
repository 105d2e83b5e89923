"""Small synthetic corpora with the edge-case rows and columns that every operator must handle."""

import random
import re
from collections import defaultdict

from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from tests.helpers import make_df

# Extra columns that collide with the operators' internal column names, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc",
    "node",
    "group",
    "key",
    "position",
    "found",
    "_work_0",
    "_WORK_1",
    "a.b",
)

# Null and empty texts, a null ID, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t "),
    (None, "a text that has no id at all"),
    (None, None),
    (903, "a row that is there twice"),
    (903, "a row that is there twice"),
    (904, "one of two texts with this id"),
    (904, "Ünïcödé 🙂 is the other, 第二。"),
]


def with_clashing_columns(df):
    return df.withColumns({name: lit("untouched") for name in CLASHING_COLUMNS})


def documents(spark, rows):
    """Create a DataFrame from `(doc_id, text)` rows and add `CLASHING_COLUMNS`."""
    return with_clashing_columns(make_df(spark, rows, "doc_id long, text string"))


def check_passthrough_and_collect(df):
    """Assert that `CLASHING_COLUMNS` are unchanged and return the rows as dicts without them."""
    rows = df.toArrow().to_pylist()
    assert all(
        row.pop(name) == "untouched" for row in rows for name in CLASHING_COLUMNS
    )
    return rows


def sort_in_corpus_order(spark, rows):
    """Return the distinct rows sorted by ID, with nulls last and ties broken by hash."""
    distinct_df = make_df(spark, rows, "doc_id long, text string").distinct()
    tiebreaker = xxhash64(col("doc_id").isNull(), "text")
    return [
        tuple(row)
        for row in distinct_df.orderBy(asc_nulls_last("doc_id"), tiebreaker).collect()
    ]


def random_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = defaultdict(set)
    component_by_node = {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = start
                stack += neighbours[node]
    return component_by_node


def passes_luhn(value):
    digits = [int(digit) for digit in reversed(re.findall(r"\d", value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df):
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
