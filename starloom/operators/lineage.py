"""Reliable checkpoints in the cluster's shared directory.

These checkpoints survive executor loss, so downstream stages can be retried without recomputing
or resampling upstream data.
"""

import tempfile
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starloom.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and return it with its lineage truncated."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed `df` and a function that gives its row count once it has been written."""
    observation = Observation()
    return (
        df.observe(observation, count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and compute named aggregates over it in the same pass."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint(df.observe(observation, *metric_cols)), observation.get
