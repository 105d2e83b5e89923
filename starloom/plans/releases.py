"""Immutable releases of the star schema, one per complete delivery."""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, last_day, lit, struct

from starloom.functions.amounts import sum_money, total
from starloom.functions.dates import month_start
from starloom.layers.gold import VERSION_START
from starloom.operators.grouping import union_all
from starloom.plans.gold_publish import VIEWS
from starloom.plans.refresh import refresh_warehouse, resume_refresh
from starloom.schemas import FEEDS
from starloom.session import create_literal_df
from starloom.sources.files import FileSystemClient, VersionedState
from starloom.sources.tables import Table

_RESTATEMENTS_SCHEMA = (
    "delivery_date date, order_month date, fact_rows bigint, revenue double, "
    "previous_rows bigint, previous_revenue double, restated boolean"
)


class ReleaseStore:
    """Publish and read the releases stored at `location`.

    Each release is a separate warehouse, so later deliveries cannot modify it. Readers discover
    releases through a small index, which lists a release only after all its tables are written.
    """

    def __init__(self, spark: SparkSession, location: str):
        fs = FileSystemClient(spark)
        self.spark = spark
        self.location = fs.qualified(location)
        self._index = VersionedState(fs, f"{self.location}/_index")

    def _recorded(self, field: str) -> dict[date, str]:
        entries = sorted(self._index.read().items())
        return {
            date.fromisoformat(day): entry[field]
            for day, entry in entries
            if field in entry
        }

    def dates(self) -> list[date]:
        """Return the delivery dates that have a release, oldest first."""
        return list(self._recorded("folder"))

    def held_back(self) -> dict[date, str]:
        """Return the failure reason for each unreleased delivery, keyed by delivery date."""
        return self._recorded("reason")

    def add(self, delivery_dir: str, day: date, load_time: datetime) -> bool:
        """Publish a release if all CSV files in `delivery_dir` load, and return True on success.

        A failed delivery can be retried. Adding an already released delivery is a no-op.
        """
        if day in self.dates():
            return True
        name = f"release_{day:%Y%m%d}_{uuid.uuid4().hex[:8]}"
        location = f"{self.location}/{name}"
        last_feed = f"bronze.{FEEDS[-1]}"
        report = refresh_warehouse(
            self.spark, delivery_dir, location, load_time, name, last_feed
        )
        if report.succeeded:
            report = resume_refresh(self.spark, location, name)
        entry = {"folder": name} if report.succeeded else {"reason": report.errors}
        self._index.write(self._index.read() | {day.isoformat(): entry})
        return report.succeeded

    def read(self, view: str, as_of: date = date.max) -> DataFrame:
        """Read a star schema view from the latest release on or before `as_of`."""
        folders = [
            folder for day, folder in self._recorded("folder").items() if day <= as_of
        ]
        if not folders:
            raise FileNotFoundError(f"{self.location} has no release by {as_of}")
        table = Table(self.spark, f"{self.location}/{folders[-1]}/gold/{VIEWS[view]}")
        return table.read().drop(VERSION_START)

    def restatements(self) -> DataFrame:
        """Compare each release's monthly row counts and revenue with the previous release.

        A month is `restated` if it had ended by the previous release and its totals have changed.
        """
        release_dates = self.dates()
        comparisons = map(self._compared, release_dates, [None, *release_dates])
        return union_all(
            [create_literal_df(self.spark, [], _RESTATEMENTS_SCHEMA), *comparisons]
        )

    def _monthly(self, release_date: date) -> DataFrame:
        month = month_start(col("order_date")).alias("order_month")
        aggregates = count("*").alias("fact_rows"), sum_money("sales_amount").alias(
            "revenue"
        )
        return self.read("fact_sales", release_date).groupBy(month).agg(*aggregates)

    def _compared(self, release_date: date, prev_date: date | None) -> DataFrame:
        current_cols = ["fact_rows", "revenue"]
        prev_cols = ["previous_rows", "previous_revenue"]
        monthly = self._monthly(release_date)
        if prev_date is None:
            monthly = monthly.withColumn("restated", lit(False))
        else:
            was_closed = last_day("order_month") <= lit(prev_date)
            is_restated = was_closed & (struct(*current_cols) != struct(*prev_cols))
            monthly = (
                union_all(
                    [monthly, self._monthly(prev_date).toDF("order_month", *prev_cols)]
                )
                .groupBy("order_month")
                .agg(*(total(name).alias(name) for name in current_cols + prev_cols))
                .withColumn("restated", coalesce(is_restated, lit(False)))
            )
        return monthly.withColumn("delivery_date", lit(release_date))
