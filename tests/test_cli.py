"""End-to-end CLI tests that run a sequence of commands against a single warehouse."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from starloom import cli
from starloom.catalog import get_named_queries, parse_parameters
from starloom.schemas import CUSTOMERS, PRODUCTS, RESENDS, SALES
from starloom.sources.warehouse import scratch_location_and_name
from tests.helpers import assert_rows_equal, reset_catalog, raw


class CliRunner:
    """Runs CLI commands against a fresh warehouse."""

    def __init__(self, spark, folders):
        self.spark, self.folders = spark, folders
        self.location, self.name = scratch_location_and_name(spark)

    def run(self, command, *args):
        return cli.main([command, self.location, *args, "--name", self.name])

    def load(self, command, table, rows, *args):
        assert cli.main([command, self.location, self.parquet(table, rows), *args]) == 0

    def result(self, command, *args):
        output_path = self.new_path()
        assert self.run(command, *args, "--output", output_path) == 0
        return self.spark.read.parquet(output_path)

    def new_path(self):
        return str(self.folders.mktemp("console") / "rows")

    def parquet(self, table, rows, path=None):
        path = path or self.new_path()
        raw(self.spark, table, rows).write.mode("append").parquet(path)
        return path


@pytest.fixture
def console(spark, tmp_path_factory):
    return CliRunner(spark, tmp_path_factory)


def sale(order_number, order_date, quantity=1):
    return order_number, "T1", "7", order_date, None, None, None, quantity, 10.0


def test_list_shows_every_query_with_documented_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_named_queries())
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert all(
        f"| `{name}` | {description} |" in docs
        for name, description in descriptions.items()
    )


def test_query_parameters_are_parsed_by_declared_type():
    queries = get_named_queries()
    params = parse_parameters(
        queries["demand_forecast"], ["cutoff=2025-01-01", "months=3"]
    )
    assert params == {"cutoff": date(2025, 1, 1), "months": 3}
    quantiles_query = queries["approx_order_value_quantiles"]
    assert parse_parameters(quantiles_query, ["percents=5,95"]) == {"percents": [5, 95]}
    with pytest.raises(ValueError, match="percents"):
        parse_parameters(quantiles_query, ["data_dir=elsewhere"])


def test_pipeline_stages_run_individually(spark, console, deliver, capsys):
    run = console.run
    findings_dir = console.new_path()
    assert run("setup") == 0
    assert run("load-bronze", deliver({SALES: None})) == 1
    assert [run("load-bronze", deliver()), run("load-silver")] == [0, 0]
    assert [run("check", "--findings", findings_dir), run("publish")] == [0, 0]
    assert "sales of unknown products" in capsys.readouterr().out
    assert_rows_equal(
        spark.read.parquet(f"{findings_dir}/check_11").select("sls_prd_key"), [("T9",)]
    )

    reset_catalog(spark, console.name)
    revenue_sql = f"SELECT sum(sales_amount) AS n FROM {console.name}_gold.fact_sales"
    assert_rows_equal(console.result("sql", revenue_sql), [(125.0,)])
    history = console.result(
        "sql", "SELECT status, count(*) AS n FROM load_history GROUP BY 1"
    )
    assert_rows_equal(history, [("loaded", 14), ("failed", 1), ("skipped", 3)])
    failed_checks = console.result("check-star").filter("status = 'fail'")
    assert_rows_equal(
        failed_checks.select("check_no", "result_rows"), [(31, 1), (32, 1)]
    )

    capsys.readouterr()
    assert (
        run("erase", "2026-01-01") == run("stale") == 0
        and not capsys.readouterr().out.strip()
    )
    views = console.result("republish").select("stale", "view_rows")
    assert_rows_equal(views, [(False, 0), (False, 2), (False, 2)])
    assert (
        cli.main(
            ["release", console.location, deliver({CUSTOMERS: None}), "2025-12-31"]
        )
        == 2
    )
    assert "held back" in capsys.readouterr().err


def test_reports_and_streams_run_on_refreshed_warehouse(
    spark, console, deliver, capsys
):
    assert console.run("resume") == 2
    assert console.run("refresh", deliver(), "--stop-after", f"silver.{SALES}") == 0
    assert console.run("resume") == 0
    assert console.run("refresh", "mistyped/delivery") == 2
    history = console.result(
        "sql", "SELECT run_no, count(*) AS n FROM load_history GROUP BY 1"
    )
    assert_rows_equal(history, [(1, 9), (2, 7)])

    output_path = console.new_path()
    assert (
        cli.main(["run", "order_summary", console.location, "--output", output_path])
        == 0
    )
    orders_df = spark.read.parquet(output_path).select(
        "order_number", "customer_id", "amount"
    )
    assert_rows_equal(orders_df, [("ON1", 7, 120.0), ("ON2", None, 5.0)])

    input_dir = console.parquet(SALES, [sale("ON3", 0)])
    assert console.run("stream", "fact-sales", input_dir) == 0
    assert cli.main(["compact", console.location, "fact-sales"]) == 0
    fact_df = console.result(
        "stream", "fact-sales", console.parquet(SALES, [sale("ON4", 0)], input_dir)
    )
    keys = fact_df.select("order_number", "customer_key", "product_key")
    assert_rows_equal(keys, [("ON3", 1, 2), ("ON4", 1, 2)])

    capsys.readouterr()
    assert console.run("retired") == 0
    retired = [
        Path(line.removeprefix("file:"))
        for line in capsys.readouterr().out.splitlines()
    ]
    # Expect the 12 empty tables from setup, plus the versions replaced by the delete and compaction.
    non_empty = [path.parts[-3:-1] for path in retired if any(path.iterdir())]
    assert (len(retired), non_empty) == (
        14,
        [("silver", CUSTOMERS), ("fact-sales", "fact_sales")],
    )


def test_incremental_loads_persist_state_across_commands(console):
    for batch_id, customer_id in (("1", 9), ("2", 8), ("2", 8)):
        console.load(
            "upsert-customers", CUSTOMERS, [(customer_id,)], "--batch", batch_id
        )
    keys = console.result("sql", "SELECT customer_key, cst_id FROM customers")
    assert_rows_equal(keys, [(1, 9), (2, 8)])

    console.load("key-sales", SALES, [sale("EARLY", 0)], "--batch", "2")
    console.load("upsert-customers", CUSTOMERS, [(7,)], "--batch", "3")
    console.load("key-sales", SALES, [], "--batch", "3")
    assert_rows_equal(
        console.result("sql", "SELECT customer_key FROM keyed_sales"), [(3,)]
    )

    for month in (1, 2):
        version = (month, "CP-TE-T1", "Tent", 40.0, "T", date(2025, month, 1))
        console.load("merge-products", PRODUCTS, [version], "--batch", str(month))
    end_dates = console.result("sql", "SELECT prd_id, prd_end_dt FROM product_history")
    assert_rows_equal(end_dates, [(1, date(2025, 1, 31)), (2, None)])

    february_args = "--months", "2025-02-01", "2025-02-28"
    resent = (*sale("A", 20250301, 3), datetime(2025, 4, 1, tzinfo=UTC))
    console.load("store-sales", SALES, [sale("A", 20250101), sale("B", 20250201)])
    console.load(
        "store-sales",
        SALES,
        [sale("C", 20250101), sale("B", 20250201, 2)],
        *february_args,
    )
    console.load("merge-resends", RESENDS, [resent], "--batch", "1")
    stored_df = console.result("sql", "SELECT sls_ord_num, sls_quantity FROM sales")
    assert_rows_equal(stored_df, [("A", 3), ("B", 2)])
