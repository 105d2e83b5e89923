"""CLI command handlers. Each handler's docstring is used as its command's help text."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom import schemas
from starloom.catalog import get_named_queries, parse_parameters
from starloom.incremental import customers, fact, products, sales
from starloom.layers.silver import add_load_time
from starloom.plans import bronze_load, gold_publish, quality_run, silver_load
from starloom.plans.erasure import erase_customers
from starloom.plans.refresh import refresh_warehouse, resume_refresh
from starloom.plans.releases import ReleaseStore
from starloom.plans.report import LoadReport
from starloom.sources.files import FileSystemClient
from starloom.sources.tables import Table, list_tables
from starloom.sources.warehouse import Warehouse
from starloom.streaming import jobs

STREAM_JOBS = {
    "feed-ingest": jobs.FeedIngest,
    "fact-sales": jobs.FactFeed,
    "latest-customers": jobs.LatestCustomers,
    "weekly-revenue": jobs.WeeklyRevenue,
    "order-state": jobs.OrderState,
    "quality-monitor": jobs.QualityMonitor,
}

# Partition column of each incremental table. These tables are stored alongside the layers.
INCREMENTAL_TABLES = {
    "customers": customers.KEY_RANGE,
    "product_history": products.SEGMENT,
    "sales": sales.ORDER_MONTH,
    "resends_set_aside": None,
    "keyed_sales": fact.SEGMENT,
}


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name)


def _open_incremental_table(spark: SparkSession, args: Namespace, name: str) -> Table:
    return Table(
        spark, f"{args.warehouse}/incremental/{name}", INCREMENTAL_TABLES[name]
    )


def _get_stream_dir(args: Namespace, job_name: str) -> str:
    return f"{args.warehouse}/streams/{job_name}"


def _read_raw_extract(
    spark: SparkSession, args: Namespace, extract_name: str
) -> DataFrame:
    return spark.read.schema(schemas.EXTRACTS[extract_name]).parquet(args.rows)


def _recorded(
    report: LoadReport, warehouse: Warehouse, last_run_no: int = 0
) -> LoadReport:
    results_df = report.to_frame(warehouse.spark).filter(col("run_no") > last_run_no)
    warehouse.load_history.append(
        add_load_time(results_df, datetime.now()).hint("rebalance")
    )
    return report


def refresh(spark: SparkSession, args: Namespace) -> LoadReport:
    """Rebuild the whole warehouse from a delivery of CSV files."""
    if not FileSystemClient(spark).exists(args.delivery):
        raise FileNotFoundError(
            f"there is no delivery at {args.delivery}; nothing was changed"
        )
    report = refresh_warehouse(
        spark, args.delivery, args.warehouse, args.load_time, args.name, args.stop_after
    )
    return _recorded(report, _open_warehouse(spark, args))


def resume(spark: SparkSession, args: Namespace) -> LoadReport:
    """Resume a stopped or crashed refresh."""
    warehouse = _open_warehouse(spark, args)
    last_run_no = warehouse.refresh_progress.read().get("run_no", 0)
    report = resume_refresh(spark, args.warehouse, args.name, args.stop_after)
    return _recorded(report, warehouse, last_run_no)


def setup(spark: SparkSession, args: Namespace) -> str:
    """Create the layers with empty tables, dropping any existing ones."""
    warehouse = _open_warehouse(spark, args)
    warehouse.reset()
    return f"empty warehouse at {warehouse.location}"


def load_bronze(spark: SparkSession, args: Namespace) -> LoadReport:
    """Reload the bronze tables from a delivery of CSV files."""
    warehouse = _open_warehouse(spark, args)
    return _recorded(bronze_load.load_bronze(warehouse, args.delivery), warehouse)


def load_silver(spark: SparkSession, args: Namespace) -> LoadReport:
    """Refresh the silver tables from the bronze layer."""
    warehouse = _open_warehouse(spark, args)
    return _recorded(silver_load.load_silver(warehouse, args.load_time), warehouse)


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the data quality checks and delete silver customers with a null id."""
    warehouse = _open_warehouse(spark, args)
    checks = quality_run.run_quality(warehouse, args.load_time.date())
    if args.findings:
        quality_run.save_findings(warehouse, checks, args.findings)
    return warehouse.quality_summary.read().orderBy("check_no")


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the star schema and publish its views."""
    warehouse = _open_warehouse(spark, args)
    gold_publish.publish_gold(warehouse)
    return gold_publish.describe_views(warehouse)


def stale(spark: SparkSession, args: Namespace) -> str:
    """List the views that are stale relative to the silver tables."""
    return "\n".join(gold_publish.stale_views(_open_warehouse(spark, args)))


def republish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild only the stale views and show the number of changed rows."""
    return gold_publish.republish_stale(_open_warehouse(spark, args))


def release(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save a complete delivery's star schema as a release and show the restated months."""
    release_store = ReleaseStore(spark, f"{args.warehouse}/releases")
    if not release_store.add(args.delivery, args.day, args.load_time):
        raise ValueError(
            f"the delivery is held back: {release_store.held_back()[args.day]}"
        )
    is_current_delivery = col("delivery_date") == lit(args.day)
    return (
        release_store.restatements()
        .filter(is_current_delivery & col("restated"))
        .orderBy("order_month")
    )


def erase(spark: SparkSession, args: Namespace) -> str:
    """Erase customers last active before a date and list the obsolete directories to delete."""
    return "\n".join(
        erase_customers(_open_warehouse(spark, args), args.day, args.load_time)
    )


def check_star(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the keys of the published star schema."""
    return quality_run.check_star(_open_warehouse(spark, args)).orderBy("check_no")


def upsert_customers(spark: SparkSession, args: Namespace) -> str:
    """Upsert a batch of CRM records into the customer table, preserving surrogate keys."""
    records_df = _read_raw_extract(spark, args, schemas.CUSTOMERS)
    table = _open_incremental_table(spark, args, "customers")
    return (
        f"{customers.upsert_customers(table, records_df, args.batch)} customers changed"
    )


def merge_products(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a batch of product versions into the history table, closing superseded versions."""
    table = _open_incremental_table(spark, args, "product_history")
    products.merge_versions(
        table, _read_raw_extract(spark, args, schemas.PRODUCTS), args.batch
    )
    return (
        products.read_history_with_actions(table, args.batch).groupBy("action").count()
    )


def store_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write cleaned sales partitioned by order month, as a full load or for a range of months."""
    table = _open_incremental_table(spark, args, "sales")
    raw_sales_df = _read_raw_extract(spark, args, schemas.SALES)
    if args.months:
        sales.reload_months(table, raw_sales_df, *args.months, args.load_time)
    else:
        sales.store_sales(table, raw_sales_df, args.load_time)
    return sales.get_monthly_totals(table).orderBy(sales.ORDER_MONTH)


def merge_resends(spark: SparkSession, args: Namespace) -> str:
    """Replace stored orders that have a newer message in the batch."""
    table, quarantine_table = (
        _open_incremental_table(spark, args, name)
        for name in ("sales", "resends_set_aside")
    )
    resends_df = _read_raw_extract(spark, args, schemas.RESENDS)
    changed_count = sales.merge_resends(
        table, quarantine_table, resends_df, args.batch, args.load_time
    )
    return f"{changed_count} orders changed"


def key_sales(spark: SparkSession, args: Namespace) -> str:
    """Load sales with customer surrogate keys and backfill keys for late-arriving customers."""
    table, customer_table = (
        _open_incremental_table(spark, args, name)
        for name in ("keyed_sales", "customers")
    )
    fact.add_keyed_sales(
        table,
        _read_raw_extract(spark, args, schemas.SALES),
        customer_table.read(),
        args.batch,
    )
    return f"{fact.read_unmatched_lines(table).count()} lines are waiting for their customer"


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on the files that have arrived since it last ran."""
    job_class = STREAM_JOBS[args.job]
    stream_dir = _get_stream_dir(args, args.job)
    if job_class is jobs.FactFeed:
        job = jobs.FactFeed(
            spark, stream_dir, gold_publish.published_keys(_open_warehouse(spark, args))
        )
    else:
        job = job_class(spark, stream_dir)
    if args.every:
        job.follow(args.inbox, args.every)
    else:
        job.catch_up(args.inbox)
    return job.read()


def compact(spark: SparkSession, args: Namespace) -> str:
    """Compact small files in a streaming job's tables. The job must not be running."""
    tables = list_tables(spark, _get_stream_dir(args, args.job))
    for table in tables:
        table.compact()
    return f"{len(tables)} tables compacted"


def _get_auxiliary_tables(warehouse: Warehouse, args: Namespace) -> dict[str, Table]:
    audit_tables = {
        "quality_summary": warehouse.quality_summary,
        "load_history": warehouse.load_history,
    }
    quarantine_tables = {
        f"rejected_{feed}": warehouse.rejected_lines(feed) for feed in schemas.FEEDS
    }
    incremental_tables = {
        name: _open_incremental_table(warehouse.spark, args, name)
        for name in INCREMENTAL_TABLES
    }
    return audit_tables | quarantine_tables | incremental_tables


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement on the tables and views of the warehouse."""
    warehouse = _open_warehouse(spark, args)
    gold_publish.create_views(warehouse)
    for name, table in _get_auxiliary_tables(warehouse, args).items():
        if table.exists():
            table.read().createOrReplaceTempView(name)
    return spark.sql(args.statement)


def retired(spark: SparkSession, args: Namespace) -> str:
    """List directories no longer referenced by any table, for a retention job to delete."""
    warehouse = _open_warehouse(spark, args)
    base_dirs = [layer.path for layer in warehouse.layers.values()]
    base_dirs += [_get_stream_dir(args, job_name) for job_name in STREAM_JOBS]
    tables = [table for base_dir in base_dirs for table in list_tables(spark, base_dir)]
    tables += _get_auxiliary_tables(warehouse, args).values()
    return "\n".join(path for table in tables for path in table.retired_folders())


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a warehouse's bronze tables or a directory of Parquet extracts."""
    query = get_named_queries()[args.query]
    return query(spark, args.source, **parse_parameters(query, args.set))
