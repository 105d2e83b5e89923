"""Compare each named query with its SQL definition on sample, messy and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from starloom.catalog import get_named_queries
from starloom.definitions import list_definitions
from starloom.session import with_settings
from tests.helpers import AT_SCALE_SETTINGS, assert_matches_definition, write_extracts
from tests.messy_extracts import generate_messy_tables

QUERIES = get_named_queries()
EXPECTED_RESULT_NAMES = {
    name: name for name in QUERIES if name in list_definitions()
} | {"stream_fact_sales": "gold_fact_sales"}


def run_and_compare(spark, data_dir, name):
    """Run a query, compare it with its SQL definition if it has one, and return the row count.

    Queries without a definition only need to complete; their own tests verify their output.
    """
    result_df = QUERIES[name](spark, data_dir)
    if name in EXPECTED_RESULT_NAMES:
        return assert_matches_definition(
            result_df, data_dir, EXPECTED_RESULT_NAMES[name]
        )
    return len(result_df.collect())


@contextmanager
def comparisons(request, spark, data_dir):
    """Submit a comparison for each selected test that uses the requesting fixture.

    Yields futures keyed by query name. Queries run concurrently because a single query on
    such a small dataset leaves most cores idle.
    """
    selected = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_and_compare, spark, data_dir, name)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_the_sample(request, spark, data_root):
    with comparisons(request, spark, str(data_root / "sf0.01")) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_messy_rows(request, spark, tmp_path_factory):
    messy_dir = write_extracts(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1)
    )
    with comparisons(
        request, with_settings(spark, AT_SCALE_SETTINGS), messy_dir
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    empty_dir = write_extracts(tmp_path_factory.mktemp("empty"), {})
    with comparisons(request, spark, empty_dir) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED_RESULT_NAMES)
def test_query_on_sample_data(on_the_sample, name):
    assert on_the_sample[name].result() > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_messy_rows_with_hot_keys_and_no_broadcasts(on_messy_rows, name):
    on_messy_rows[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
