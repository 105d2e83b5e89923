"""End-to-end warehouse refresh that can be resumed from any step.

A refresh resets the warehouse, loads bronze and silver, runs the quality checks and publishes
the star schema. Each table's outcome is persisted immediately, so a stopped or crashed run can
be resumed, even from another session, without reloading completed tables.
"""

import threading
import time
from dataclasses import asdict, replace
from datetime import datetime

from pyspark.sql import SparkSession

from starloom import schemas
from starloom.plans.bronze_load import load_bronze
from starloom.plans.gold_publish import VIEWS, publish_gold
from starloom.plans.quality_run import run_quality
from starloom.plans.report import LOADED, LoadReport, Outcome, attempt, log_outcome
from starloom.plans.silver_load import load_silver
from starloom.sources.files import FileSystemClient
from starloom.sources.warehouse import Warehouse

# The stages of a refresh in order, and the tables that each one writes.
STAGES = {
    "bronze": schemas.FEEDS,
    "silver": schemas.FEEDS,
    "audit": ("quality_summary",),
    "gold": tuple(VIEWS),
}
STEPS = tuple(
    f"{stage}.{table}" for stage, tables in STAGES.items() for table in tables
)


def refresh_warehouse(
    spark: SparkSession,
    delivery: str,
    location: str,
    load_time: datetime,
    name: str = "",
    stop_after: str = STEPS[-1],
) -> LoadReport:
    """Rebuild the warehouse at `location` from the CSV files in the `delivery` folder.

    Failed tables are reported, and later stages run on the data currently stored. `stop_after`
    must be one of `STEPS`; use `resume_refresh` to run the remaining steps.
    """
    steps = _steps_through(stop_after)
    delivery = FileSystemClient(spark).qualified(delivery)
    warehouse = Warehouse(spark, location, name)
    warehouse.reset()
    warehouse.refresh_progress.write(
        {
            "delivery": delivery,
            "load_time": load_time.isoformat(),
            "run_no": 0,
            "outcomes": {},
        }
    )
    return _RefreshRun(warehouse, steps).execute()


def resume_refresh(
    spark: SparkSession, location: str, name: str = "", stop_after: str = STEPS[-1]
) -> LoadReport:
    """Resume the latest refresh of the warehouse at `location` and report on all its runs.

    Failed silver tables are retried. If a retry succeeds, its downstream steps are rerun.
    """
    return _RefreshRun(
        Warehouse(spark, location, name), _steps_through(stop_after)
    ).execute()


def _steps_through(last_step: str) -> tuple[str, ...]:
    if last_step not in STEPS:
        raise ValueError(f"{last_step!r} is not a step; choose from {', '.join(STEPS)}")
    return STEPS[: STEPS.index(last_step) + 1]


def _get_downstream_steps(outcome: Outcome) -> list[str]:
    """Return the steps that depend on the outcome's table, directly or transitively."""
    if outcome.layer not in ("bronze", "silver"):
        return []
    silver_steps = [f"silver.{outcome.table_name}"] if outcome.layer == "bronze" else []
    return silver_steps + [
        step for step in STEPS if step.startswith(("audit.", "gold."))
    ]


class _RefreshRun:
    """A single run of the pending steps of a refresh."""

    def __init__(self, warehouse: Warehouse, steps: tuple[str, ...]):
        self._warehouse = warehouse
        self._steps = steps
        self._saving = threading.Lock()
        self._progress = warehouse.refresh_progress.read()
        if not self._progress:
            raise FileNotFoundError(
                f"no refresh has been started at {warehouse.location}"
            )
        self._progress["run_no"] += 1

    def execute(self) -> LoadReport:
        """Run the pending steps in stage order."""
        start_time = time.monotonic()
        warehouse = self._warehouse
        load_time = datetime.fromisoformat(self._progress["load_time"])
        delivery = self._progress["delivery"]
        load_bronze(warehouse, delivery, self._pending("bronze"), listener=self._save)
        load_silver(
            warehouse, load_time, tables=self._pending("silver"), listener=self._save
        )
        if self._pending("audit"):
            self._check_quality(load_time)
        if self._pending("gold"):
            self._publish()
        outcomes = self._progress["outcomes"]
        return LoadReport.since(
            start_time,
            (Outcome(**outcomes[step]) for step in STEPS if step in outcomes),
        )

    def _pending(self, stage: str) -> list[str]:
        """Return the tables in `stage` that are in scope for this run and not yet loaded.

        Feed failures are caused by the input files, so bronze is not retried once a later stage
        has loaded a table.
        """
        outcomes = self._progress["outcomes"]
        loaded_steps = {
            step for step, outcome in outcomes.items() if outcome["status"] == LOADED
        }
        if stage == "bronze" and any(
            not step.startswith("bronze.") for step in loaded_steps
        ):
            return []
        pending_steps = set(self._steps) - loaded_steps
        return [name for name in STAGES[stage] if f"{stage}.{name}" in pending_steps]

    def _save(self, outcome: Outcome) -> None:
        """Persist an outcome. A successful load invalidates downstream steps in the same write."""
        log_outcome(outcome)
        run_outcome = replace(outcome, run_no=self._progress["run_no"])
        with self._saving:
            outcomes = self._progress["outcomes"]
            outcomes[f"{outcome.layer}.{outcome.table_name}"] = asdict(run_outcome)
            for step in (
                _get_downstream_steps(outcome) if outcome.status == LOADED else ()
            ):
                outcomes.pop(step, None)
            self._warehouse.refresh_progress.write(self._progress)

    def _check_quality(self, load_time: datetime) -> None:
        def run_checks() -> dict[str, int]:
            checks = run_quality(self._warehouse, load_time.date())
            customer_count = self._warehouse.silver.table(schemas.CUSTOMERS).count()
            self._progress["outcomes"][f"silver.{schemas.CUSTOMERS}"][
                "table_rows"
            ] = customer_count
            return {"table_rows": len(checks)}

        self._save(attempt("audit", "quality_summary", run_checks))

    def _publish(self) -> None:
        """Publish the gold views together, recording the same status and duration for each."""
        warehouse, row_counts = self._warehouse, {}
        outcome = attempt(
            "gold", "star schema", lambda: row_counts.update(publish_gold(warehouse))
        )
        for view, table_name in VIEWS.items():
            row_count = (
                row_counts[view]
                if row_counts
                else warehouse.gold.table(table_name).count()
            )
            self._save(replace(outcome, table_name=view, table_rows=row_count))
