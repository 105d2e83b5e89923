"""Full reload of the raw tables from one delivery of CSV files."""

import time
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from starloom import schemas
from starloom.operators.grouping import union_all
from starloom.plans.report import (
    FAILED,
    SKIPPED,
    Listener,
    LoadReport,
    Outcome,
    attempt,
    log_outcome,
)
from starloom.session import map_concurrently
from starloom.sources.csv_feeds import MAX_REJECTS_PER_FILE, find_feed, read_feed
from starloom.sources.extracts import TableProvider
from starloom.sources.warehouse import Warehouse


def load_bronze(
    warehouse: Warehouse,
    delivery: str,
    feeds: Sequence[str] = schemas.FEEDS,
    max_rejects: int = MAX_REJECTS_PER_FILE,
    stop_at_failure: bool = True,
    listener: Listener = log_outcome,
) -> LoadReport:
    """Overwrite each feed's bronze table with the valid lines from its files in `delivery`.

    A feed fails if it has no file, or if any file has more than `max_rejects` rejected lines. A
    failure may indicate a bad delivery, so the remaining feeds are skipped. If `stop_at_failure`
    is false, the feeds load independently and concurrently. Tables that are not loaded keep their
    existing rows. Rejected lines are appended to `warehouse.rejected_lines`.
    """
    start_time = time.monotonic()

    def process_feed(feed: str, skip: bool = False) -> Outcome:
        load_fn = partial(_load_feed, warehouse, delivery, feed, max_rejects)
        outcome = (
            Outcome("bronze", feed, SKIPPED)
            if skip
            else attempt("bronze", feed, load_fn)
        )
        if outcome.table_rows is None:
            outcome = replace(outcome, table_rows=warehouse.bronze.table(feed).count())
        listener(outcome)
        return outcome

    if not stop_at_failure:
        return LoadReport.since(
            start_time, map_concurrently(warehouse.spark, process_feed, feeds)
        )
    outcomes: list[Outcome] = []
    for feed in feeds:
        outcomes.append(
            process_feed(feed, skip=any(prior.status == FAILED for prior in outcomes))
        )
    return LoadReport.since(start_time, outcomes)


def _load_feed(
    warehouse: Warehouse, delivery: str, feed: str, max_rejects: int
) -> dict[str, Any]:
    spark = warehouse.spark
    schema = schemas.BRONZE[feed]
    table = warehouse.bronze.table(feed)
    path = find_feed(spark, delivery, feed)
    if path is None:
        return {
            "status": FAILED,
            "rejected_lines": 0,
            "error": f"no file in {delivery}",
        }
    labels = {"delivery": delivery, "feed": feed}
    parsed = read_feed(spark, path, schema, table.new_folder(), labels)
    invalid_file = parsed.file_with_more_rejects_than(max_rejects)
    warehouse.rejected_lines(feed).adopt(parsed.rejects_folder, parsed.rejects.schema)
    if invalid_file:
        error = f"{invalid_file} has more than {max_rejects} rejected lines"
        return {"status": FAILED, "rejected_lines": parsed.reject_count, "error": error}
    table.commit([parsed.rows_folder], schema)
    return {"rejected_lines": parsed.reject_count, "table_rows": parsed.row_count}


def read_rejected_lines(warehouse: Warehouse) -> DataFrame:
    """Return all lines rejected since the last reset, with their delivery, file and reason."""
    tables = [
        table
        for table in map(warehouse.rejected_lines, schemas.FEEDS)
        if table.exists()
    ]
    if not tables:
        raise FileNotFoundError(f"no feed has been read into {warehouse.location}")
    return union_all(table.read() for table in tables)


def store_bronze(warehouse: Warehouse, typed_tables: TableProvider) -> None:
    """Load the bronze layer from already typed tables, such as Parquet extracts."""
    map_concurrently(
        warehouse.spark,
        lambda feed: warehouse.bronze.table(feed).replace(typed_tables[feed]),
        schemas.FEEDS,
    )
