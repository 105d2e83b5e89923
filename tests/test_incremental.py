"""Tests that incremental loads match a full load regardless of batch order or replays."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import input_file_name

from starloom.defaults import LOAD_TIME, PREVIOUS_LOAD_TIME
from starloom.incremental import customers, fact, products, sales
from starloom.layers.silver import clean_products
from starloom.operators.lineage import checkpoint
from starloom.schemas import CUSTOMERS, PRODUCTS, RESENDS, SALES
from starloom.sources.tables import scratch_table
from tests.helpers import assert_rows_equal, make_df, raw, collect_rows

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def test_upsert_preserves_surrogate_keys_and_latest_record_on_replay(spark):
    batches = {
        1: [
            (20, "K", "Newer", "b", "S", "F", MARCH),
            (30, "K", "Z", "b", "S", "F", MARCH),
        ],
        2: [
            (10, "K", "Late"),
            (30, "K", " Zz", "b", "S", "F", MARCH),
            (None, "K", "No id"),
        ],
        3: [(20, "K", "Older", "b", "S", "F", JANUARY)],
    }
    table = scratch_table(spark, "customers", customers.KEY_RANGE)

    def upsert(batch_id):
        batch_df = raw(spark, CUSTOMERS, batches[batch_id])
        return customers.upsert_customers(table, batch_df, batch_id, keys_per_range=2)

    assert upsert(1) == 2
    first_partition = table.folders()[0]
    assert upsert(2) == 2 and first_partition in table.folders()
    assert [upsert(batch_id) for batch_id in (3, 1, 2, 3)] == [1, 0, 0, 0]
    columns = ["customer_key", "cst_id", "cst_firstname", "first_batch", "last_batch"]
    assert_rows_equal(
        customers.read_current_customers(table).select(columns),
        [(1, 20, "Newer", 1, 3), (2, 30, "Zz", 1, 2), (3, 10, "Late", 2, 2)],
    )


def test_customer_history_adds_version_only_when_attributes_change(spark):
    records = [
        (1, "K", "Ann", None, "S", "F", JANUARY),
        (1, "K", " Ann ", None, "s", "f", FEBRUARY),
        (1, "K", "Ann", None, "M", "F", MARCH),
        (1, "K", "Ann", None, "S", "F", MARCH),
        (1, "K", "Undated"),
    ]
    versions_df = customers.build_customer_versions(raw(spark, CUSTOMERS, records * 2))
    assert_rows_equal(
        versions_df.select(
            "version_no", "cst_material_status", "valid_from", "valid_to"
        ),
        [(1, "Single", JANUARY, date(2025, 2, 28)), (2, "Married", MARCH, None)],
    )


def test_merge_versions_matches_full_load_with_backdated_versions(spark, any_scale):
    old_rows = [(1, "AA-BB-P", "p", 1.0, "M", JANUARY)] * 30 + [
        (3, "AA-BB-P", "p", 3.0, "M", MARCH),
        (4, None, "keyless", None, None, None),
        (5, "AA-BB-Q", "q", 1.0, "R", JANUARY),
    ]
    new_rows = [
        (2, "AA-BB-P", "p", 2.0, "M", FEBRUARY),
        (6, None, "keyless", None, None, MARCH),
    ]
    table = scratch_table(spark, "history", products.SEGMENT)
    for batch_id, versions in ((1, old_rows), (2, new_rows), (2, new_rows)):
        products.merge_versions(table, raw(spark, PRODUCTS, versions), batch_id)
    history_df = products.read_history_with_actions(table, batch=2)
    assert_rows_equal(
        history_df.drop("action"),
        clean_products(raw(spark, PRODUCTS, old_rows + new_rows)),
    )
    assert_rows_equal(
        history_df.filter("action <> 'unchanged'").select("prd_id", "action"),
        [(1, "closed"), (4, "closed"), (2, "inserted"), (6, "inserted")],
    )


def test_merge_versions_closes_one_duplicate_regardless_of_row_order(spark, any_scale):
    table = scratch_table(spark, "history", products.SEGMENT)
    old_row, new_row = (
        (1, "AA-BB-P", "p", 1.0, "M", start) for start in (JANUARY, MARCH)
    )
    products.merge_versions(table, raw(spark, PRODUCTS, [old_row] * 30), batch=1)
    open_version_first_df = table.read().coalesce(1).sortWithinPartitions("prd_end_dt")
    table.replace(checkpoint(open_version_first_df))
    products.merge_versions(table, raw(spark, PRODUCTS, [new_row]), batch=2)
    closed_df = products.read_history_with_actions(table, batch=2).filter(
        "action = 'closed'"
    )
    assert_rows_equal(closed_df.select("prd_end_dt"), [(date(2025, 2, 28),)])


def test_merging_newer_versions_does_not_rewrite_closed_version_files(spark):
    def make_versions(product_ids, start):
        return [(n, f"AA-BB-{n}", "p", 1.0, "M", start) for n in product_ids]

    def get_files(condition):
        return set(
            collect_rows(table.read().filter(condition).select(input_file_name()))
        )

    batches = [
        make_versions(range(100), date(2024, 1, 1))
        + make_versions(range(100), FEBRUARY),
        make_versions(range(100, 160), MARCH),
        make_versions(range(60), MARCH),
        make_versions([7], JANUARY),
    ]
    table = scratch_table(spark, "history", products.SEGMENT)
    products.merge_versions(table, raw(spark, PRODUCTS, batches[0]), 0)
    all_files = get_files("true")
    closed_version_files = get_files("prd_end_dt IS NOT NULL")
    for batch_id, unchanged_files in (
        (1, all_files),
        (2, closed_version_files),
        (3, set()),
    ):
        products.merge_versions(
            table, raw(spark, PRODUCTS, batches[batch_id]), batch_id
        )
        assert unchanged_files <= get_files("true")
    full_load_df = clean_products(raw(spark, PRODUCTS, sum(batches, [])))
    assert_rows_equal(
        products.read_history_with_actions(table, 3).drop("action"), full_load_df
    )


def test_out_of_order_batch_replay_loses_no_rows(spark):
    history_table = scratch_table(spark, "history", products.SEGMENT)
    fact_table = scratch_table(spark, "keyed-sales", fact.SEGMENT)
    customer_keys_df = make_df(spark, [(1, 10)], "cst_id long, customer_key long")
    for batch_id in (2, 1, 1):
        version = (batch_id, "AA-BB-P", "p", 1.0, "M", date(2025, batch_id, 1))
        products.merge_versions(
            history_table, raw(spark, PRODUCTS, [version]), batch_id
        )
        fact.add_keyed_sales(
            fact_table,
            raw(spark, SALES, [("A", "P", str(batch_id))]),
            customer_keys_df,
            batch_id,
        )
    assert_rows_equal(
        history_table.read().select("prd_id", "prd_end_dt"),
        [(1, date(2025, 1, 31)), (2, None)],
    )
    assert_rows_equal(
        fact_table.read().select("sls_cust_id", "customer_key"),
        [("1", 10), ("2", None)],
    )


def line(order_number, order_date, quantity=1):
    return order_number, "P", "1", order_date, None, None, None, quantity, 10.0


@pytest.mark.parametrize("arrival", [(0, 1, 1), (1, 0, 1)])
def test_latest_resend_replaces_order_regardless_of_arrival_sequence(spark, arrival):
    earlier, later = (datetime(2025, 4, day, tzinfo=UTC) for day in (1, 2))
    batches = [
        [
            (*line("A", 20250301, 2), earlier),
            (*line(" ", 20250301), earlier),
            line("B", 0),
        ],
        [(*line(" a", 20250401, 3), later)] * 2 + [(*line("NEW", 0), later)],
    ]
    initial_rows = [
        line("A", 20250101),
        line("a ", 0),
        *[line("B", 20250201)] * 2,
        line(None, 20250101),
    ]
    table = scratch_table(spark, "sales", sales.ORDER_MONTH)
    quarantine = scratch_table(spark, "set-aside")
    sales.store_sales(table, raw(spark, SALES, initial_rows), PREVIOUS_LOAD_TIME)
    [february_partition] = [
        folder for folder in table.folders() if folder.endswith(str(FEBRUARY))
    ]
    for batch_id in arrival:
        resends_df = raw(spark, RESENDS, batches[batch_id])
        sales.merge_resends(table, quarantine, resends_df, batch_id, LOAD_TIME)
    assert_rows_equal(
        table.read().select("sls_ord_num", "sls_quantity"),
        [(" a", 3), ("NEW", 1), ("B", 1), ("B", 1), (None, 1)],
    )
    assert february_partition in table.folders() and quarantine.count() == 2


def test_backfill_overwrites_target_months_and_clears_those_without_source_rows(spark):
    table = scratch_table(spark, "sales", sales.ORDER_MONTH)
    initial_rows = [
        line("A", day) for day in (20241231, 20250131, 20250201, 20250301, 0)
    ]
    sales.store_sales(table, raw(spark, SALES, initial_rows), PREVIOUS_LOAD_TIME)
    initial_partitions = set(table.folders())
    backfill_rows = [
        line("A", day, 5) for day in (20241231, 20250131, 20250230, 20250301)
    ]
    sales.reload_months(
        table, raw(spark, SALES, backfill_rows), JANUARY, FEBRUARY, LOAD_TIME
    )
    unchanged_totals = [
        (month, 10.0, PREVIOUS_LOAD_TIME) for month in (date(2024, 12, 1), MARCH, None)
    ]
    totals_df = sales.get_monthly_totals(table).select(
        "order_month", "revenue", "last_loaded"
    )
    assert_rows_equal(totals_df, [*unchanged_totals, (JANUARY, 50.0, LOAD_TIME)])
    assert len(initial_partitions & set(table.folders())) == 3


@pytest.mark.parametrize("steps", [("merge", "reload"), ("reload", "merge")])
def test_backfill_preserves_resent_orders(spark, steps):
    sales_df = raw(
        spark, SALES, [line("A", 20250301), line("B", 20250302), line(None, 20250303)]
    )
    sent_at = datetime(2025, 5, 1, tzinfo=UTC)
    resends_df = raw(
        spark,
        RESENDS,
        [(*line("a ", 20250401, 2), sent_at), (*line("N", 20250309), sent_at)],
    )
    table = scratch_table(spark, "sales", sales.ORDER_MONTH)
    quarantine = scratch_table(spark, "x")
    sales.store_sales(table, sales_df, PREVIOUS_LOAD_TIME)
    for step in steps:
        if step == "merge":
            sales.merge_resends(table, quarantine, resends_df, 1, LOAD_TIME)
        else:
            sales.reload_months(table, sales_df, MARCH, MARCH, LOAD_TIME)
    assert_rows_equal(
        table.read().select("sls_ord_num", "sls_quantity", sales.ORDER_MONTH),
        [
            ("a ", 2, date(2025, 4, 1)),
            ("B", 1, MARCH),
            ("N", 1, MARCH),
            (None, 1, MARCH),
        ],
    )


def test_late_arriving_customer_updates_only_their_unmatched_lines(spark, any_scale):
    table = scratch_table(spark, "keyed-sales", fact.SEGMENT)

    def load_batch(batch_id, customer_ids, customer_keys):
        lines_df = raw(
            spark, SALES, [("A", "P", customer_id) for customer_id in customer_ids]
        )
        customer_keys_df = make_df(
            spark, customer_keys, "cst_id long, customer_key long"
        )
        fact.add_keyed_sales(table, lines_df, customer_keys_df, batch_id)

    load_batch(1, ["7", "GUEST", "9", *["8"] * 50], [(7, 1)])
    [resolved_partition] = [
        folder for folder in table.folders() if folder.endswith("=1")
    ]
    for _ in range(2):
        load_batch(2, [" 7"], [(7, 1), (8, 2)])
    assert_rows_equal(
        table.read().select("sls_cust_id", "customer_key", fact.KEYED_IN),
        [
            ("7", 1, 1),
            ("GUEST", None, 1),
            ("9", None, None),
            *[("8", 2, 2)] * 50,
            (" 7", 1, 2),
        ],
    )
    assert resolved_partition in table.folders()
    partitions_before = table.folders()
    load_batch(3, ["7", "6"], [(7, 1), (8, 2)])
    assert (
        set(partitions_before) < set(table.folders())
        and fact.read_unmatched_lines(table).count() == 2
    )
