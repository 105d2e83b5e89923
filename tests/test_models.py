"""Model tests: holdout accuracy, data leakage, edge cases and very small inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from starloom.defaults import TRAINING_CUTOFF
from starloom.layers.silver import conform_products
from starloom.marts.queries import load_enriched_lines, order_summary
from starloom.models import queries
from starloom.models.anomalies import score_orders
from starloom.models.forecast import forecast_demand
from starloom.models.imputation import predict_product_lines
from starloom.models.recommendations import PRIOR_PURCHASES, recommend
from starloom.models.repeat_purchase import predict_repeat_purchases
from starloom.models.segments import segment_customers
from starloom.schemas import PRODUCTS
from tests.helpers import (
    assert_rows_equal,
    run_sql_definition,
    make_df,
    raw,
    collect_rows,
)

YEAR_END = date(2025, 12, 31)
RFM_SCHEMA = "customer_id long, recency_days int, orders long, spend double"


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sample(request, data_root):
    return str(data_root / request.param)


@pytest.fixture
def small_sample(data_root):
    return str(data_root / "sf0.01")


def before_cutoff(df):
    return df.where(col("order_date") < lit(TRAINING_CUTOFF))


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, sample):
    result_df = queries.customer_segments(spark, sample)
    expected = run_sql_definition(
        sample, "customer_rfm", "customer_id, recency_days, orders, spend"
    )
    assert_rows_equal(result_df.drop("segment"), expected)

    pdf = result_df.toArrow().to_pandas()
    features = np.log1p(
        pdf[["recency_days", "orders", "spend"]].clip(lower=0).to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(pdf.segment.unique()) == [0, 1, 2, 3, 4]
    centroids = np.array([features[pdf.segment == n].mean(axis=0) for n in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    assert (
        distances[np.arange(len(pdf)), pdf.segment].sum() <= 0.38 * (features**2).sum()
    )


def test_identical_customers_share_segment_with_fewer_distinct_points_than_clusters(
    spark,
):
    rfm_rows = [(n, 3, 1, -5.0 if n % 2 else 900.0) for n in range(10)]
    result_df = segment_customers(make_df(spark, rfm_rows, RFM_SCHEMA))
    assert_rows_equal(
        result_df.select("spend", "segment").distinct(), [(-5.0, 0), (900.0, 1)]
    )


def test_segmentation_handles_single_customer(spark):
    assert collect_rows(
        segment_customers(make_df(spark, [(1, 0, 1, 0.0)], RFM_SCHEMA))
    ) == [(1, 0, 1, 0.0, 0)]


def test_repeat_purchase_model_matches_or_beats_recency_and_constant_baselines(
    spark, sample
):
    pdf = queries.repeat_purchase_model(spark, sample).toArrow().to_pandas()
    labels = pdf.bought_again
    assert pdf.probability.between(0, 1).all()
    recency_auc = area_under_curve(-pdf.recency_days, labels)
    assert area_under_curve(pdf.probability, labels) >= recency_auc - 0.005
    assert ((pdf.probability - labels) ** 2).mean() <= 0.8 * labels.var(ddof=0)


def test_repeat_purchase_features_and_labels_match_order_history(spark, small_sample):
    dates_by_customer = defaultdict(list)
    for customer, day in run_sql_definition(
        small_sample, "order_summary", "customer_id, order_date"
    ):
        if customer is not None and day is not None:
            dates_by_customer[customer].append(day)
    expected = [
        (
            customer,
            len(training_dates),
            (TRAINING_CUTOFF - max(training_dates)).days,
            any(TRAINING_CUTOFF <= day <= YEAR_END for day in order_dates),
        )
        for customer, order_dates in dates_by_customer.items()
        if (training_dates := [day for day in order_dates if day < TRAINING_CUTOFF])
    ]
    assert_rows_equal(
        queries.repeat_purchase_model(spark, small_sample).drop("probability"), expected
    )


def test_repeat_purchase_model_has_no_data_leakage(spark, small_sample):
    orders_df = order_summary(spark, small_sample)
    full_result_df, pre_cutoff_result_df = (
        predict_repeat_purchases(input_df, TRAINING_CUTOFF, YEAR_END).drop(
            "bought_again"
        )
        for input_df in (orders_df, before_cutoff(orders_df).repartition(5))
    )
    assert_rows_equal(pre_cutoff_result_df, full_result_df)


def test_repeat_purchase_probability_defaults_to_half_without_training_examples(spark):
    orders = [
        (1, date(2025, 6, 30)),
        (1, None),
        (None, date(2024, 1, 1)),
        (2, TRAINING_CUTOFF),
    ]
    orders_df = make_df(spark, orders, "customer_id long, order_date date")
    assert collect_rows(
        predict_repeat_purchases(orders_df, TRAINING_CUTOFF, YEAR_END)
    ) == [(1, 1, 1, False, 0.5)]


def test_recommendations_are_complete_and_beat_popularity_baseline(spark, sample):
    training = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_sql_definition(
        sample, "sales_mart", "customer_id, product_number, order_date"
    ):
        if None not in row and row[2] <= YEAR_END:
            (training if row[2] < TRAINING_CUTOFF else holdout)[row[0]].add(row[1])
    buyer_counts = Counter(
        product for products in training.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recs_by_customer = defaultdict(list)
    for customer, *entry in sorted(
        collect_rows(queries.product_recommendations(spark, sample))
    ):
        recs_by_customer[customer].append(entry)
    hits = baseline_hits = 0
    for customer, purchased in training.items():
        recs = recs_by_customer[customer]
        ranks, products, scores = zip(*recs, strict=True) if recs else [()] * 3
        assert ranks == tuple(range(1, min(10, len(buyer_counts) - len(purchased)) + 1))
        assert len(set(products) - purchased) == len(products) and all(
            p in buyer_counts for p in products
        )
        assert list(scores) == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        baseline = [
            p for p in best_sellers[: len(purchased) + 10] if p not in purchased
        ][:10]
        hits += not holdout[customer].isdisjoint(products)
        baseline_hits += not holdout[customer].isdisjoint(baseline)
    assert hits > 1.1 * baseline_hits


def test_recommends_only_remaining_products_when_customer_bought_nearly_all(
    spark, any_scale
):
    day = date(2025, 1, 1)
    lines = [(1, f"P{n:02}", f"C{n % 7}", day) for n in range(60)]
    lines += [
        (2, "RARE", None, date(1000, 1, 1)),
        (2, "P00", "C0", day),
        (2, "P00", "C0", day),
    ]
    lines += [
        (2, "NEW", "C0", TRAINING_CUTOFF),
        (None, "X", "C0", day),
        (3, None, None, day),
    ]
    schema = (
        "customer_id long, product_number string, category_key string, order_date date"
    )
    result_df = recommend(
        make_df(spark, lines, schema), TRAINING_CUTOFF, places=3
    ).drop("score")
    assert_rows_equal(
        result_df, [(1, 1, "RARE"), (2, 1, "P07"), (2, 2, "P14"), (2, 3, "P21")]
    )


def test_recommendations_match_brute_force_scoring(spark, any_scale):
    rng = random.Random(5)
    day = TRAINING_CUTOFF - timedelta(1)
    categories = {f"P{n:02d}": f"C{n % 6}" for n in range(60)}
    purchases = {
        (rng.choice([0, 0, *range(40)]), rng.choice(list(categories)))
        for _ in range(400)
    }
    buyer_counts = Counter(product for _, product in purchases)
    category_totals = Counter(categories[product] for _, product in purchases)
    expected = []
    for customer in {customer for customer, _ in purchases}:
        counts = Counter(
            categories[product] for buyer, product in purchases if buyer == customer
        )
        affinity = {
            category: counts[category] * len(purchases) / category_totals[category]
            for category in counts
        }
        scores = [
            count
            / len(purchases)
            * (1 + affinity.get(categories[product], 0) / PRIOR_PURCHASES)
            for product, count in buyer_counts.items()
            if (customer, product) not in purchases
        ]
        expected += [
            (customer, *entry)
            for entry in enumerate(sorted(scores, reverse=True)[:5], 1)
        ]
    lines_df = make_df(
        spark,
        [
            (customer, product, categories[product], day)
            for customer, product in sorted(purchases)
        ]
        * 2,
        "customer_id long, product_number string, category_key string, order_date date",
    )
    assert_rows_equal(
        recommend(lines_df, TRAINING_CUTOFF, places=5).drop("product_number"), expected
    )


def test_fourth_ranked_category_contributes_to_recommendation_score(spark):
    purchases = [(1, f"{category}{n}") for category in "ABC" for n in (1, 2)]
    purchases += [(1, "D1"), (2, "D2"), (3, "E1"), (4, "E1")]
    lines_df = make_df(
        spark,
        [
            (customer, product, product[0], date(2025, 1, 1))
            for customer, product in purchases
        ],
        "customer_id long, product_number string, category_key string, order_date date",
    )
    # D2 has 10% of all purchases and category D has 20%, so one purchase in D doubles D2's score.
    result_df = recommend(lines_df, TRAINING_CUTOFF, places=2).where("customer_id = 1")
    assert_rows_equal(
        result_df.select("product_number", "score"), [("D2", 0.2), ("E1", 0.2)]
    )


def test_forecast_learns_seasonality_from_history_older_than_four_years(spark):
    monthly_rows = [
        (
            "Camp",
            "Tents",
            date(year, month, 1),
            3000 if month == 9 and year < 2020 else 1000,
            1,
        )
        for year in range(2016, 2026)
        for month in range(1, 13)
    ]
    schema = (
        "category string, subcategory string, order_date date, orders int, quantity int"
    )

    def run_forecast(rows):
        order_numbers = explode(sequence(lit(1), "orders"))
        lines_df = make_df(spark, rows, schema).withColumn(
            "order_number", order_numbers
        )
        forecasts = (
            forecast_demand(lines_df, TRAINING_CUTOFF, 3)
            .orderBy("forecast_month")
            .collect()
        )
        return [row.forecast_units for row in forecasts]

    july, august, september = run_forecast(monthly_rows)
    assert max(july, august) < 1000 and september > 1200
    date_outlier = ("Camp", "Tents", date(1900, 1, 1), 1, 1)
    assert run_forecast([*monthly_rows, date_outlier]) == pytest.approx(
        [july, august, september]
    )


def test_forecast_beats_flat_baseline(spark, sample):
    pdf = queries.demand_forecast(spark, sample).toArrow().to_pandas()
    assert (pdf.forecast_units >= 0).all()
    forecast_error = (pdf.forecast_units - pdf.actual_units).abs().sum()
    max_error_ratio = 0.85 if sample.endswith("sf0.1") else 1
    assert (
        forecast_error
        < max_error_ratio * (pdf.baseline_units - pdf.actual_units).abs().sum()
    )


def test_forecast_reports_exact_actual_and_baseline_units(spark, small_sample):
    units = Counter()
    sales_rows = run_sql_definition(
        small_sample,
        "sales_mart",
        "subcategory, date_trunc('month', order_date)::DATE, quantity",
        "subcategory IS NOT NULL AND order_date IS NOT NULL AND quantity > 0",
    )
    for subcategory, month, quantity in sales_rows:
        units[subcategory, month] += quantity
    trailing_months = [date(2024 + (month < 7), month, 1) for month in range(1, 13)]
    expected = [
        (
            name,
            month,
            units[name, month],
            sum(units[name, m] for m in trailing_months) / 12,
        )
        for name in {name for name, month in units if month < TRAINING_CUTOFF}
        for month in (date(2025, month_number, 1) for month_number in range(7, 13))
    ]
    assert_rows_equal(
        queries.demand_forecast(spark, small_sample).drop("forecast_units"), expected
    )


def test_forecast_has_no_data_leakage(spark, small_sample):
    lines_df = load_enriched_lines(spark, small_sample, "category", "subcategory")
    full_result_df, pre_cutoff_result_df = (
        forecast_demand(input_df, TRAINING_CUTOFF, 6).drop("actual_units")
        for input_df in (lines_df, before_cutoff(lines_df))
    )
    assert_rows_equal(pre_cutoff_result_df, full_result_df)


def test_forecast_recovers_opposite_seasonality_despite_date_and_quantity_outliers(
    spark,
):
    def compute_demand(peak, month):
        return round(30_000 * (1 + 0.3 * math.cos((month - peak) * math.pi / 6)))

    peak_months = {"Tents": 7, "Gloves": 1}
    monthly_rows = [
        (name, name, date(year, month, 15), compute_demand(peak, month), 1)
        for name, peak in peak_months.items()
        for year in range(2021, 2026)
        for month in range(1, 13)
    ]
    monthly_rows += [
        (None, "Relics", date(1899, 12, 30), 5, 1),
        ("Camp", "Novelties", YEAR_END, 5, 1),
    ]
    bulk_order = ("Tents", "Tents", date(2023, 10, 1), 1, 1_000_000)
    schema = (
        "category string, subcategory string, order_date date, orders int, quantity int"
    )
    lines_df = make_df(spark, [*monthly_rows, bulk_order], schema).withColumn(
        "order_number", explode(sequence(lit(1), "orders"))
    )
    result = collect_rows(forecast_demand(lines_df, TRAINING_CUTOFF, 6))
    assert Counter(row[0] for row in result) == {"Tents": 6, "Gloves": 6, "Relics": 6}
    for _, _, actual, _, forecast in result:
        assert forecast == pytest.approx(actual, rel=0.01)


def test_product_line_imputation_beats_majority_class_baseline(spark, sample):
    pdf = queries.product_line_imputation(spark, sample).toArrow().to_pandas()
    assert pdf.product_number.is_unique and pdf.predicted_line.notna().all()
    labelled_pdf = pdf[pdf.product_line != "N/A"]
    baseline_accuracy = labelled_pdf.product_line.value_counts(normalize=True).max()
    assert (
        labelled_pdf.predicted_line == labelled_pdf.product_line
    ).mean() >= baseline_accuracy + 0.3


def test_product_line_imputation_has_no_target_leakage(spark, any_scale):
    other_products = [(n, f"AA-BB-R{n}", "Asphalt Tyre", 1.0, "R") for n in range(3)]
    other_products += [(n, f"AA-BB-M{n}", "Crag Tyre", 1.0, "M") for n in range(25)]
    other_products += [
        (1, None, "Asphalt", 1.0, "T"),
        (1, "AA-BB-NAMELESS", None, 1.0, None),
    ]
    for label in ("T", "M", None):
        versions_df = raw(
            spark,
            PRODUCTS,
            [*other_products, (9, "AA-BB-x ", "Rare Asphalt", 1.0, label)],
        )
        predictions = {
            row[0]: row[2]
            for row in collect_rows(
                predict_product_lines(conform_products(versions_df))
            )
        }
        assert (predictions["X"], predictions["NAMELESS"], len(predictions)) == (
            "Road",
            "Montain",
            30,
        )


def test_product_line_imputation_uses_latest_product_version(spark):
    old_date = date(2020, 1, 1)
    new_date = date(2021, 1, 1)
    versions = [
        (9, "AA-BB-P", "x", 1.0, "M", old_date),
        (9, "AA-BB-P", "x", 1.0, "M", None),
        (None, "AA-BB-P", "x", 1.0, "M", new_date),
        (-2, "AA-BB-P", "x", 1.0, "M", new_date),
        (1, "AA-BB-P", "x", 1.0, "T", new_date),
        (1, "CC-DD-p", "x", 1.0, "R", new_date),
    ]
    assert collect_rows(
        predict_product_lines(conform_products(raw(spark, PRODUCTS, versions)))
    ) == [("P", "Road", None)]


def test_injected_anomalies_rank_highest_with_expected_reason(spark, any_scale):
    rng, day = random.Random(1), date(2025, 1, 1)

    def make_line(order_number, price=20.0, quantity=1, days_to_ship=3):
        customer = rng.randrange(1, 20)
        product = f"P{rng.randrange(5)}"
        shipping_date = day + timedelta(days=days_to_ship)
        return (
            order_number,
            customer,
            product,
            10.0,
            day,
            shipping_date,
            20.0,
            quantity,
            price,
        )

    lines = [
        make_line(f"O{n}", days_to_ship=rng.choice([2, 3, 4]))
        for n in range(300)
        for _ in range(1 + n % 2)
    ]
    lines += [make_line("BULK", quantity=500), make_line("SLOW", days_to_ship=400)]
    lines += [
        make_line("TYPO", price=2000.0),
        make_line("TYPO"),
        make_line(None),
        ("BLANK", *[None] * 8),
    ]
    schema = (
        "order_number string, customer_id long, product_number string, cost double, "
        "order_date date, shipping_date date, sales_amount double, quantity int, price double"
    )
    ranked_orders = (
        score_orders(make_df(spark, lines, schema)).orderBy("place").collect()
    )
    assert [row.place for row in ranked_orders] == list(range(1, 305))
    assert {row.order_number: row.main_reason for row in ranked_orders[:3]} == {
        "BULK": "quantity",
        "SLOW": "shipping_time",
        "TYPO": "price_for_product",
    }
