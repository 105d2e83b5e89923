"""SparkSession creation, library configuration and session utilities."""

import os
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import lru_cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

BROADCAST_BYTES = "spark.starloom.broadcastBytes"
ROWS_PER_TASK = "spark.starloom.rowsPerTask"
ROWS_IN_MEMORY = "spark.starloom.rowsInMemory"

# These settings only improve performance or reduce clutter; they never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode the data is small, and Spark's defaults would leave most cores idle.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def is_local(master: str) -> bool:
    """Return whether the master URL selects single-process local mode."""
    return master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. `spark-submit` sets `master` if omitted."""
    builder = SparkSession.builder.appName("starloom").config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a separate session with the given SQL config overrides, leaving `spark` unchanged."""
    return _get_or_create_session(
        spark, frozenset({**spark.conf.getAll, **settings}.items())
    )


@lru_cache(maxsize=8)
def _get_or_create_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Return a session with `settings`, cached because new sessions recompile generated code."""
    new_session = spark.newSession()
    for key, value in settings - new_session.conf.getAll.items():
        # A second `getOrCreate` leaves cluster settings in a session, where they have no effect.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size to broadcast, in bytes, or -1 if broadcasts are disabled.

    If the library setting is unset, use Spark's threshold if explicitly set, otherwise 64 MB.
    """
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "64m")
    if threshold.startswith("-"):
        return -1
    size = spark.conf.get(BROADCAST_BYTES, threshold).strip().lower()
    number, unit = re.fullmatch(r"(\d+)([kmgt]?)b?", size).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t").index(unit)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the per-task row limit above which a key is treated as skewed and split."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def rows_in_memory(spark: SparkSession) -> int:
    """Return the approximate number of rows a task may hold in memory to sort or group."""
    return int(spark.conf.get(ROWS_IN_MEMORY, "1000000"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed to fit the rows in memory: one, or else at least one per core."""
    min_tasks = -(-row_count // rows_in_memory(spark))
    return (
        1 if min_tasks <= 1 else max(min_tasks, spark.sparkContext.defaultParallelism)
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently, so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(thread_name_prefix="starloom") as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions with `map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a load report, without using Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
