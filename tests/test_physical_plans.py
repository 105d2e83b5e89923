"""Physical plan checks on the scans, shuffles and joins that determine how the core jobs scale."""

import re

import pytest

from starloom.catalog import get_named_queries
from starloom.defaults import AS_OF, LOAD_TIME
from starloom.layers.gold import enrich_product_versions
from starloom.layers.silver import conform_products, build_silver_table
from starloom.operators.lineage import checkpoint
from starloom.quality.suite import build_standard_checks, summarize
from starloom.schemas import CATEGORIES, FEEDS, PRODUCTS
from starloom.sources.extracts import Extracts

QUERIES = get_named_queries()
EXPENSIVE_OPERATORS = ("Exchange", "Window", "HashAggregate", "Expand")
UNSCALABLE_OPERATOR_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython|InPandas|InArrow"
)


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name):
        QUERIES[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def steps(plan):
    """Return the operator names in a formatted plan, from the first scan to the result."""
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "silver_sales",
        "silver_demographics",
        "silver_locations",
        "check_order_dates",
        "audit_sample",
    ],
)
def test_row_level_rules_use_one_scan_and_no_shuffle(plan_of, name):
    operators = steps(plan_of(name))
    assert operators.count("Scan") == 1
    assert set(operators) <= {"Scan", "ColumnarToRow", "Filter", "Project", "Generate"}


@pytest.mark.parametrize(
    "name", ["gold_fact_sales", "check_orphan_customers", "sales_at_historic_cost"]
)
def test_small_dimensions_are_broadcast_without_shuffling_sales(plan_of, name):
    operators = steps(plan_of(name))
    assert "BroadcastHashJoin" in operators and "Exchange" not in operators


def test_large_dimension_joins_use_salted_keys(plan_of, at_scale):
    plan = plan_of("gold_fact_sales")
    for join_key in ("customer_id", "product_number"):
        assert f"hashpartitioning({join_key}, _salt" in plan


def test_rollup_shuffles_sales_once_and_aggregates_before_expand(plan_of):
    operators = [
        op for op in steps(plan_of("revenue_rollup")) if op in EXPENSIVE_OPERATORS
    ]
    assert operators[:4] == ["Exchange", "Window", "HashAggregate", "Exchange"]
    assert operators.count("Exchange") == 3 and operators.index("Expand") > 3


@pytest.mark.parametrize(("name", "scans"), [("layer_reconciliation", 2)])
def test_audits_avoid_redundant_sales_scans(plan_of, name, scans):
    assert len(re.findall(r"ReadSchema: .*(sls_|order_number)", plan_of(name))) == scans


def test_raw_sales_checks_share_one_scan(spark, data_root, capsys):
    raw = Extracts(spark, str(data_root / "sf0.001"))
    cleaned = {
        name: checkpoint(build_silver_table(name, raw[name], LOAD_TIME))
        for name in FEEDS
    }
    summarize(build_standard_checks(raw, cleaned, AS_OF)).explain("formatted")
    assert len(re.findall(r"ReadSchema: .*sls_", capsys.readouterr().out)) == 1


def test_category_join_does_not_materialize_products(spark, data_root):
    raw = Extracts(spark, str(data_root / "sf0.001"))
    [file] = enrich_product_versions(
        conform_products(raw[PRODUCTS]), raw[CATEGORIES]
    ).inputFiles()
    assert PRODUCTS in file


def test_customers_are_partially_aggregated_before_single_shuffle(plan_of):
    operators = steps(plan_of("silver_customers"))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize(
    "name",
    [
        "cohort_retention",
        "rolling_active_customers",
        "demographic_cube",
        "revenue_bridge",
    ],
)
def test_reports_aggregate_sales_before_joining(plan_of, at_scale, name):
    operators = steps(plan_of(name))
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert operators.index("Exchange") < operators.index("SortMergeJoin")


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("check_product_costs", "prd_cost:double", "LessThan(prd_cost,0.0)"),
        ("check_order_dates", "sls_order_dt:int", "GreaterThan(sls_order_dt,20260101)"),
        ("check_birth_dates", "bdate:date", "LessThan(bdate,1924-01-01)"),
    ],
)
def test_checks_use_column_pruning_and_predicate_pushdown(
    plan_of, name, columns, pushed
):
    plan = plan_of(name)
    assert f"ReadSchema: struct<{columns}>" in plan and pushed in plan


@pytest.mark.parametrize(
    "name",
    [
        "gold_dim_customers",
        "gold_dim_products",
        "product_abc_classes",
        "check_orphan_products",
    ],
)
def test_global_numbering_and_not_in_avoid_unscalable_operators(
    plan_of, at_scale, name
):
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan_of(name))
