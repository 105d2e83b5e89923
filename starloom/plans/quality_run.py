"""Data quality step that runs after the silver load and before the star schema is published."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from starloom import schemas
from starloom.plans.gold_publish import VIEWS
from starloom.plans.silver_load import purge_unidentified_customers
from starloom.quality.suite import (
    Check,
    build_standard_checks,
    build_star_schema_checks,
    summarize,
)
from starloom.session import map_concurrently, run_concurrently
from starloom.sources.extracts import TableProvider
from starloom.sources.warehouse import Warehouse


def run_quality(
    warehouse: Warehouse, as_of: date, bronze: TableProvider | None = None
) -> list[Check]:
    """Run the standard checks and delete silver customers with a null id.

    The first check reads the customers before the delete so that it can report the deleted rows;
    all others read them after it. Results are written to `warehouse.quality_summary`. Each check's
    findings are registered as a temp view, `check_01` to `check_23`, prefixed with the warehouse
    name if it has one. Findings never fail the run.
    """
    pre_purge_df = warehouse.silver[schemas.CUSTOMERS]
    purge_unidentified_customers(warehouse)
    raw_tables = warehouse.bronze if bronze is None else bronze
    checks = build_standard_checks(
        raw_tables, warehouse.silver, as_of, loaded_customers=pre_purge_df
    )

    def write_summary() -> None:
        warehouse.quality_summary.replace(summarize(checks).hint("rebalance"))

    def create_views() -> None:
        for check in checks:
            check.findings.rows.createOrReplaceTempView(warehouse.prefixed(check.name))

    run_concurrently(warehouse.spark, write_summary, create_views)
    return checks


def check_star(warehouse: Warehouse) -> DataFrame:
    """Return a summary of the star schema checks on the tables backing the published views."""
    return summarize(
        build_star_schema_checks(
            *(warehouse.gold[table_name] for table_name in VIEWS.values())
        )
    )


def save_findings(
    warehouse: Warehouse, checks: Sequence[Check], output_dir: str
) -> None:
    """Write each check's findings to a new Parquet folder so they persist after the session."""
    map_concurrently(
        warehouse.spark,
        lambda check: check.findings.rows.write.parquet(f"{output_dir}/{check.name}"),
        checks,
    )
