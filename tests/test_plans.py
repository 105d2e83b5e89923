"""Tests for the load plans: failure handling, reruns, and warehouse setup and reset."""

from itertools import takewhile

import pytest

from starloom.defaults import LOAD_TIME
from starloom.layers import gold, silver
from starloom.plans import queries
from starloom.plans.bronze_load import read_rejected_lines, load_bronze
from starloom.plans.quality_run import check_star, run_quality
from starloom.plans.refresh import refresh_warehouse
from starloom.schemas import BRONZE, CUSTOMERS, FEEDS, PRODUCTS, SALES, SILVER
from starloom.sources.warehouse import (
    Warehouse,
    scratch_location_and_name,
    scratch_warehouse,
)
from tests.helpers import run_sql_definition, collect_rows, write_extracts
from tests.messy_extracts import generate_messy_tables


@pytest.fixture
def loaded(spark, deliver):
    warehouse = scratch_warehouse(spark)
    assert load_bronze(warehouse, deliver()).succeeded
    return warehouse


def summary(report, *fields):
    return [
        tuple(getattr(outcome, field) for field in fields)
        for outcome in report.outcomes
    ]


@pytest.mark.parametrize(("sales", "rejects"), [(["bad"] * 11, 11), (None, 0)])
def test_bronze_load_stops_at_failed_feed_and_keeps_existing_rows(
    loaded, deliver, sales, rejects
):
    report = load_bronze(loaded, deliver({CUSTOMERS: ["bad"] * 10, SALES: sales}))
    assert summary(report, "status", "rejected_lines", "table_rows") == [
        ("loaded", 10, 0),
        ("loaded", 0, 2),
        ("failed", rejects, 2),
        *[("skipped", None, 1)] * 3,
    ]
    assert [bool(outcome.error) for outcome in report.outcomes] == [
        n == 2 for n in range(6)
    ]
    assert report.seconds >= sum(outcome.seconds for outcome in report.outcomes)
    assert [loaded.bronze.by_name(feed).count() for feed in FEEDS] == [0, 2, 2, 1, 1, 1]
    assert read_rejected_lines(loaded).count() == 1 + 10 + rejects


def test_reset_refuses_to_drop_managed_table(spark, loaded):
    spark.range(1).write.saveAsTable(f"{loaded.gold.database}.handmade")
    with pytest.raises(ValueError, match="handmade"):
        loaded.reset()
    assert loaded.bronze.by_name(SALES).count() == 2


def test_duplicate_warehouse_name_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="elsewhere"):
        Warehouse(spark, str(tmp_path), scratch_warehouse(spark).name)


def test_downstream_stages_run_after_failed_feed(spark, deliver):
    location, name = scratch_location_and_name(spark)
    report = refresh_warehouse(spark, deliver({SALES: None}), location, LOAD_TIME, name)
    assert not report.succeeded
    assert summary(report, "status", "table_rows")[-3:] == [
        ("loaded", n) for n in (1, 2, 0)
    ]


@pytest.fixture(scope="module", params=["sf0.01", "messy"])
def sample(request, data_root, tmp_path_factory):
    """Return an extracts directory. In the messy dataset, a feed in the latest delivery fails."""
    if request.param == "messy":
        return write_extracts(
            tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=2)
        )
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def latest_delivery(sample, tmp_path_factory):
    """Write the latest delivery, parsed by the SQL definitions, up to its first failed feed."""

    def get_accepted_rows(feed):
        if feed == SALES:
            return run_sql_definition(sample, "bronze_sales_ingest")
        columns = ", ".join(BRONZE[feed].names)
        return run_sql_definition(
            sample, "bronze_master_ingest", columns, f"table_name = '{feed}'"
        )

    tables = dict(
        zip(FEEDS, takewhile(bool, map(get_accepted_rows, FEEDS)), strict=False)
    )
    return write_extracts(tmp_path_factory.mktemp("typed"), tables)


def test_setup_lists_columns_of_twelve_empty_tables(spark, sample):
    column_metadata = collect_rows(queries.warehouse_setup(spark, sample))
    assert len(column_metadata) == 71 and {row[-1] for row in column_metadata} == {0}
    assert {
        ("bronze", SALES, 4, "sls_order_dt", "int", 0),
        ("silver", SALES, 4, "sls_order_dt", "date", 0),
        ("silver", PRODUCTS, 2, "cat_key", "string", 0),
        ("silver", CUSTOMERS, 8, "dwh_create_date", "timestamp_ntz", 0),
    } <= set(column_metadata)
