"""Streaming job definitions.

No job uses a watermark, so late data is always processed and a mistyped far-future date cannot
cause other rows to be dropped. State tracking and deduplication use aggregations, which partially
aggregate the rows of a hot key before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    unix_date,
    when,
    window,
)

from starloom import schemas
from starloom.functions.amounts import HALF_CENT, is_inconsistent, to_cents, total
from starloom.functions.dates import parse_yyyymmdd, utc_date, week_start
from starloom.functions.text import normalize_order_number
from starloom.incremental.sales import has_order_key_and_sent_time
from starloom.layers import gold, silver
from starloom.operators.grouping import last_per_key
from starloom.session import run_concurrently
from starloom.sources.archive import get_data_lines
from starloom.sources.csv_feeds import parse_lines, rejected_lines
from starloom.streaming.runner import StreamJob
from starloom.streaming.state import MergeOnReadTable, deduplicate_batch


class FeedIngest(StreamJob):
    """Ingest sales CSV lines, cleaning valid lines and quarantining the rest with a reason."""

    source = schemas.FEED_LINES

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sales = self.table("sales")
        self.quarantine = self.table("rejected_lines")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_data_lines(stream_df.filter(col("feed") == schemas.SALES))

    def store(self, df: DataFrame, batch: int) -> None:
        schema = schemas.BRONZE[schemas.SALES]
        valid_df = parse_lines(df, schema).filter(col("reason").isNull())
        cleaned_df = silver.clean_sales(
            valid_df.select("delivery_date", "file_no", *schema.names)
        )
        run_concurrently(
            df.sparkSession,
            lambda: self.sales.append(cleaned_df, batch),
            lambda: self.quarantine.append(
                rejected_lines(df, {schemas.SALES: schema}), batch
            ),
        )

    def read(self) -> DataFrame:
        return self.sales.read()


class FactFeed(StreamJob):
    """Clean incoming sales lines, look up their surrogate keys and append them to a fact table."""

    source = schemas.SALES

    def __init__(self, spark: SparkSession, folder: str, keys: gold.SurrogateKeys):
        super().__init__(spark, folder)
        self.keys = keys
        self.fact = self.table("fact_sales")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return silver.clean_sales(stream_df)

    def store(self, df: DataFrame, batch: int) -> None:
        self.fact.append(gold.fact_sales(df, self.keys.for_batch(df)), batch)

    def read(self) -> DataFrame:
        return self.fact.read()


class LatestCustomers(StreamJob):
    """Maintain the latest cleaned record and a `records_seen` count for each customer."""

    source = schemas.CUSTOMERS
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.customers = MergeOnReadTable(self.table("customers"), self._best_informed)

    @staticmethod
    def _best_informed(updates_df: DataFrame) -> DataFrame:
        return last_per_key(updates_df, ["cst_id"], ["records_seen"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        latest_df = silver.get_latest_customer_records(
            silver.drop_null_customer_ids(stream_df), records_seen=count("*")
        )
        return silver.conform_customers(latest_df)

    def store(self, df: DataFrame, batch: int) -> None:
        self.customers.upsert(df, batch)

    def read(self) -> DataFrame:
        return self.customers.read()


class WeeklyRevenue(StreamJob):
    """Aggregate weekly line counts, units and revenue from deduplicated sales with valid dates."""

    source = schemas.SALES

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = self.table("seen_lines")
        self.weeks = MergeOnReadTable(self.table("weeks"), self._added_up, max_parts=1)

    @staticmethod
    def _added_up(partials_df: DataFrame) -> DataFrame:
        sum_exprs = (total(name).alias(name) for name in ("lines", "units", "revenue"))
        return partials_df.groupBy("week_start").agg(*sum_exprs)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(parse_yyyymmdd(col("sls_order_dt")).isNotNull())

    def store(self, df: DataFrame, batch: int) -> None:
        new_df = silver.clean_sales(
            deduplicate_batch(df, batch, self.seen, "sls_order_dt")
        ).select(
            week_start(col("sls_order_dt")).alias("week_start"),
            lit(1).alias("lines"),
            col("sls_quantity").alias("units"),
            col("sls_sales").alias("revenue"),
        )
        self.weeks.upsert(self._added_up(new_df), batch)

    def read(self) -> DataFrame:
        """Return weekly totals, rounding revenue only on read so batching cannot affect it."""
        return self.weeks.read().withColumn("revenue", to_cents(col("revenue")))


class OrderState(StreamJob):
    """Track each resent order's message count and its latest message's line count and amount.

    Each line also emits a message marker row containing only the order number and send time.
    After deduplication, a batch contains only new messages and lines, which are added to the
    stored state without reading it.
    """

    source = schemas.RESENDS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = self.table("seen_entries")
        self.orders = MergeOnReadTable(self.table("orders"), self._added_up)

    @staticmethod
    def _added_up(partials_df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.sum("messages").alias("messages"),
            F.min("first_sent").alias("first_sent"),
        ]
        measure_columns = ("lines", "amount")
        return (
            partials_df.groupBy("order_number", "last_sent")
            .agg(*agg_exprs, *(total(name).alias(name) for name in measure_columns))
            .groupBy("order_number")
            .agg(
                *agg_exprs,
                F.max("last_sent").alias("last_sent"),
                *(max_by(name, "last_sent").alias(name) for name in measure_columns),
            )
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_line = col("is_line")
        line_columns = schemas.BRONZE[schemas.SALES].names
        return (
            stream_df.filter(has_order_key_and_sent_time())
            .withColumn("order_number", normalize_order_number(col("sls_ord_num")))
            .withColumn("sent_on", unix_date(utc_date(col("sent_at"))))
            .withColumn("is_line", explode(lit([True, False])))
            .withColumns({name: when(is_line, col(name)) for name in line_columns})
        )

    def store(self, df: DataFrame, batch: int) -> None:
        is_line = col("is_line")
        new_df = silver.clean_sales(
            deduplicate_batch(df, batch, self.seen, "sent_on")
        ).select(
            "order_number",
            (~is_line).cast("int").alias("messages"),
            col("sent_at").alias("first_sent"),
            col("sent_at").alias("last_sent"),
            is_line.cast("int").alias("lines"),
            col("sls_sales").alias("amount"),
        )
        self.orders.upsert(self._added_up(new_df), batch)

    def read(self) -> DataFrame:
        return self.orders.read().withColumn("amount", to_cents(col("amount")))


class QualityMonitor(StreamJob):
    """Count invalid lines in seven-day sliding windows that start daily at midnight UTC.

    A window's `alert` flag is set when more than `alert_percent` percent of its lines are invalid.
    """

    source = schemas.RESENDS
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, alert_percent: int = 10):
        super().__init__(spark, folder)
        self.alert_percent = alert_percent
        self.windows = MergeOnReadTable(
            self.table("windows"), self._best_informed, max_parts=1
        )

    @staticmethod
    def _best_informed(updates_df: DataFrame) -> DataFrame:
        return last_per_key(updates_df, ["window_start"], ["lines"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        bad_date = col("bad_date")
        bad_amount = col("bad_amount")
        flagged_df = stream_df.select(
            "sent_at",
            parse_yyyymmdd(col("sls_order_dt")).isNull().alias("bad_date"),
            is_inconsistent(*silver.sales_measure_columns(), tolerance=HALF_CENT).alias(
                "bad_amount"
            ),
        )
        counts_df = flagged_df.groupBy(window("sent_at", "7 days", "1 day")).agg(
            count("*").alias("lines"),
            count_if(bad_date).alias("bad_dates"),
            count_if(bad_amount).alias("bad_amounts"),
            count_if(bad_date | bad_amount).alias("bad_lines"),
        )
        return counts_df.select(
            utc_date(col("window.start")).alias("window_start"),
            *counts_df.columns[1:],
            (col("bad_lines") * 100 > col("lines") * self.alert_percent).alias("alert"),
        )

    def store(self, df: DataFrame, batch: int) -> None:
        self.windows.upsert(df, batch)

    def read(self) -> DataFrame:
        return self.windows.read()
