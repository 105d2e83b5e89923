"""Tests for reports and audits on small datasets with hand-calculated expected results."""

from datetime import date

from starloom.incremental.customers import build_customer_versions
from starloom.layers.silver import clean_sales
from starloom.marts.returns import match_returns_to_purchases, compute_return_rates
from starloom.marts.revenue import build_yearly_revenue_bridge
from starloom.marts.sales import join_customer_as_of
from starloom.marts.shipping import compute_month_end_backlog
from starloom.quality.deliveries import detect_blank_field_drift, find_changed_keys
from starloom.quality.identity import build_golden_records
from starloom.quality.suite import build_star_schema_checks, summarize
from starloom.schemas import BRONZE, CUSTOMERS, FEED_LINES, LOCATIONS, SALES
from tests.helpers import assert_rows_equal, make_df, raw

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def test_revenue_bridge_reconciles_year_over_year_change(spark):
    prior = date(2024, 6, 1)
    sales = [
        ("KEPT", prior, 10, 100.0),
        ("KEPT", MARCH, 12, 144.0),
        ("LOST", prior, 1, 30.0),
    ]
    excluded = [
        ("KEPT", MARCH, -1, -12.0),
        ("KEPT", None, 1, 1.0),
        ("UNKNOWN", MARCH, 1, 1.0),
    ]
    sales_df = make_df(
        spark,
        [*sales, ("NEW", MARCH, 2, 7.5), *excluded],
        "product_number string, order_date date, quantity int, sales_amount double",
    )
    product_rows = [
        (product_number, None) for product_number in ("KEPT", "LOST", "NEW")
    ]
    products_df = make_df(spark, product_rows, "product_number string, category string")
    assert_rows_equal(
        build_yearly_revenue_bridge(sales_df, products_df, date(2026, 1, 1)),
        [
            (None, 2024, 0, 0, 0, 0, 130, 130),
            (None, 2025, 130, -30, 20, 24, 7.5, 151.5),
        ],
    )


def build_backlog_report(spark, raw_dates):
    """Compute the backlog for order lines with the given raw dates and amounts 1, 2, 4, etc."""
    lines = [
        ("A", "P", "1", *dates, None, 1, 2.0**n) for n, dates in enumerate(raw_dates)
    ]
    products_df = make_df(
        spark, [("P", "Road")], "product_number string, product_line string"
    )
    return compute_month_end_backlog(
        raw(spark, SALES, lines), products_df, date(2025, 3, 31)
    )


def test_order_line_stays_in_backlog_until_ship_month(spark):
    raw_dates = [
        (20250101, 0, 20250228),
        (20250101, 20250201, 19000101),
        (20250101, 20250131, 20250101),
        (20250301, 0, None),
    ]
    assert_rows_equal(
        build_backlog_report(spark, raw_dates),
        [
            ("Road", date(2025, 1, 31), 2, 3.0, 0, 0.0, 0, 0),
            ("Road", date(2025, 2, 28), 1, 1.0, 1, 1.0, 0, 0),
        ],
    )


def test_invalid_and_sentinel_dates_are_counted_separately_from_backlog(spark):
    shipping_dates = (2025011, 20250230, None, 20991231, 20250101)
    invalid_ship_dates = [(20250105, day, 20250106) for day in shipping_dates]
    invalid_order_dates = [(day, 0, None) for day in (19000101, 18991231, 20991231, 0)]
    assert_rows_equal(
        build_backlog_report(spark, invalid_ship_dates + invalid_order_dates),
        [
            ("Road", date(2025, 1, 31), 0, 0.0, 0, 0.0, 5, 0),
            ("Road", None, 0, 0.0, 0, 0.0, 0, 4),
        ],
    )


def test_change_detection_compares_only_parsed_loadable_rows(spark):
    # Synthetic customers; some lines are intentionally malformed.
    header = ",".join(BRONZE[CUSTOMERS].names)
    ann = ",K7,Ann,,,,"
    bob = "8,K8,Bob,,,,"
    files = {
        (JANUARY, CUSTOMERS): [header, f"7{ann}", bob, header],
        (FEBRUARY, CUSTOMERS): [header, f"007{ann}", bob, f"9,{'x' * 51},,,,,"],
        (MARCH, CUSTOMERS): [header, "7,K7,Anna,,,,", "9,K9,Cy,,,,"],
        (JANUARY, LOCATIONS): ["", "K7,DE", "K8,US"],
        (MARCH, LOCATIONS): ["", "K7,DE"],
        (JANUARY, SALES): ["", "A,P,7,,,,1.50,,"],
        (FEBRUARY, SALES): ["", *["spoilt"] * 11],
        (MARCH, SALES): ["", "A,P,7,,,,1.5,,"],
    }
    lines = [
        (*file, 1, *line)
        for file, texts in files.items()
        for line in enumerate(texts, 1)
    ]
    assert_rows_equal(
        find_changed_keys(raw(spark, FEED_LINES, lines)),
        [
            (MARCH, CUSTOMERS, "7", "updated", 1, 1, 0),
            (MARCH, CUSTOMERS, "8", "deleted", 1, 0, 0),
            (MARCH, CUSTOMERS, "9", "inserted", 0, 1, 0),
            (MARCH, LOCATIONS, "K8", "deleted", 1, 0, 0),
        ],
    )


def test_returns_match_purchases_lifo_without_double_counting(spark, any_scale):
    transactions = [
        ("EARLY", 1, -1),
        ("A", 2, 100),
        ("B", 5, 2),
        ("R1", 5, -1),
        ("R2", 8, -71),
        ("C", 9, 1),
        ("C", 9, 1),
        ("R3", 10, -40),
        ("LATE", 11, 5),
    ]
    sales_df = make_df(
        spark,
        [
            (order, 7, "P", date(2025, 1, day), units, 1.0)
            for order, day, units in transactions
        ]
        + [("GUEST", None, "P", MARCH, -3, -2.0), ("BLANK", 7, "P", MARCH, None, None)],
        "order_number string, customer_id long, product_number string, order_date date, "
        "quantity int, sales_amount double",
    )
    result = match_returns_to_purchases(sales_df)
    assert_rows_equal(
        result.matches.select("return_order", "purchase_order", "units"),
        [
            ("R1", "B", 1),
            ("R2", "B", 1),
            ("R2", "A", 70),
            *[("R3", "C", 1)] * 2,
            ("R3", "A", 30),
        ],
    )
    unmatched_df = result.unmatched.select("return_order", "unmatched_units")
    assert_rows_equal(unmatched_df, [("EARLY", 1), ("R3", 8), ("GUEST", 3)])
    rates_df = compute_return_rates(sales_df, result.matches)
    assert_rows_equal(rates_df, [("P", 109, 116, 104, 104 / 109, 665 / 104, -1)])


def test_as_of_join_uses_customer_version_valid_on_order_date(spark):
    records = [
        (1, "K", None, None, "S", "F", JANUARY),
        (1, "K", None, None, "M", "F", MARCH),
    ]
    expected = {20241231: None, 20250228: "Single", 20250301: "Married", 0: None}
    sales_df = clean_sales(
        raw(spark, SALES, [(str(day), "P", " 01", day) for day in expected])
    )
    joined_df = join_customer_as_of(
        sales_df, build_customer_versions(raw(spark, CUSTOMERS, records))
    )
    assert_rows_equal(
        joined_df.select("sls_ord_num", "cst_material_status"),
        [(str(day), status) for day, status in expected.items()],
    )


def test_golden_record_fills_missing_values_from_older_records_and_linked_ids(spark):
    # A synthetic customer who registered twice.
    records = [
        (1, "K1", "Ann", "Lind", "S", "F", JANUARY),
        (1, "K1", "Undated", None, "M", None, None),
        (2, " ", " Anna ", "", "?", None, MARCH),
    ]
    clusters_df = make_df(
        spark,
        [(1, 1, 2), (2, 1, 2)],
        "customer_id long, master_id long, cluster_size long",
    )
    assert_rows_equal(
        build_golden_records(raw(spark, CUSTOMERS, records), clusters_df),
        [(1, 2, 3, "K1", "Anna", "Lind", "Single", "Female", JANUARY, MARCH)],
    )


def test_drift_is_flagged_only_for_column_with_blank_rate_spike(spark):
    blank_country_counts = {JANUARY: 2, FEBRUARY: 3, MARCH: 40}
    lines = [
        (day, LOCATIONS, 1, line_number, text)
        for day, blank_count in blank_country_counts.items()
        for line_number, text in enumerate(
            [",", ",,", *["K, "] * blank_count, *["K,DE"] * 60], 1
        )
    ]
    drift_df = detect_blank_field_drift(raw(spark, FEED_LINES, lines), threshold=4)
    flagged_df = drift_df.filter("drifted").select(
        "delivery_date", "column_name", "lines", "blank_share"
    )
    assert_rows_equal(flagged_df, [(MARCH, "cntry", 100, 0.4)])
    assert drift_df.count() == 6


def test_star_schema_checks_detect_key_violations(spark, any_scale):
    customer_schema = "customer_key int, customer_id int, country string"
    customers_df = make_df(
        spark, [(1, 7, "DE"), (1, 8, "DE"), (None, 9, "DE")], customer_schema
    )
    products_df = make_df(spark, [(1, "Camp")], "product_key int, category string")
    fact_df = make_df(
        spark, [(1, 1), (2, 1), (2, 3), (None, 1)], "customer_key int, product_key int"
    )
    failed_df = summarize(
        build_star_schema_checks(customers_df, products_df, fact_df)
    ).filter("status = 'fail'")
    assert_rows_equal(
        failed_df.select("check_no", "result_rows"),
        [(24, 2), (26, 2), (27, 1), (31, 1)],
    )
