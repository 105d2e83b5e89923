"""Parquet tables with atomic commits.

Overwriting plain Parquet deletes the old files first, so a failed job leaves an empty table, and
a job cannot overwrite the table it reads. Here every write is staged in a new directory and then
committed by saving the list of active directories. Writes never modify or delete files;
`retired_folders` lists what a retention job may remove. Concurrent writers to the same table are
not supported.
"""

from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from starloom.session import create_literal_df, estimate_task_count
from starloom.sources.files import (
    FileSystemClient,
    VersionedState,
    scratch_folder,
    unique_folder,
)

PartitionValue = date | int | None

_STATE_FOLDER = "_state"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _add_to_ranges(ranges: list[list[int]], number: int | None) -> list[list[int]]:
    """Add a number to a list of inclusive ranges, merging adjacent or overlapping ranges."""
    if number is None:
        return ranges
    merged: list[list[int]] = []
    for low, high in sorted([*ranges, [number, number]]):
        if merged and low <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return merged


class Table:
    """A Parquet table at `path`, optionally partitioned by a date or integer column.

    Write methods accept an optional `batch` ID. Batches that are already committed are skipped,
    which makes replays and stream restarts idempotent. Batches may arrive in any order.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.partition_by = partition_by
        self._files = FileSystemClient(spark)
        self.path = self._files.qualified(path)
        self._state = VersionedState(self._files, f"{self.path}/{_STATE_FOLDER}")

    def exists(self) -> bool:
        """Return whether the table has been written and not dropped since."""
        return bool(self._state.read())

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot."""
        return [f"{self.path}/{name}" for name in self._state.read().get("folders", [])]

    def retired_folders(self) -> list[str]:
        """Return the unreferenced directories left by superseded or uncommitted writes."""
        active_dirs = {
            name.partition("/")[0] for name in self._state.read().get("folders", [])
        }
        all_dirs = self._files.names_in(self.path)
        return [f"{self.path}/{name}" for name in all_dirs if name not in active_dirs]

    def discard_own_retired(self) -> list[str]:
        """Delete the unreferenced directories written by this application and return the rest."""
        return [
            path
            for path in self.retired_folders()
            if not self._files.delete_if_own(path)
        ]

    def built_from(self) -> list[str]:
        """Return the upstream table loads recorded as lineage by the latest commit."""
        return self._state.read().get("built_from", [])

    def has_taken(self, batch: int | None) -> bool:
        """Return whether this batch ID has already been committed."""
        return batch is not None and any(
            low <= batch <= high for low, high in self._batches()
        )

    def _batches(self) -> list[list[int]]:
        return self._state.read().get("batches", [])

    def _existing_state(self) -> dict[str, Any]:
        state = self._state.read()
        if not state:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return state

    def schema(self) -> StructType:
        """Return the table schema."""
        return StructType.fromJson(self._existing_state()["schema"])

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes don't affect the returned DataFrame."""
        state = self._existing_state()
        schema = StructType.fromJson(state["schema"])
        if not state["folders"]:
            return create_literal_df(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema)
        if self.partition_by:
            reader = reader.option("basePath", self.path)
        paths = [f"{self.path}/{name}" for name in state["folders"]]
        return reader.parquet(*paths).select(schema.names)

    def count(self) -> int:
        """Return the row count from the Parquet footers, or 0 if the table does not exist."""
        return self.read().count() if self.exists() else 0

    def new_folder(self) -> str:
        """Return a unique staging path, which readers ignore until it is committed."""
        return unique_folder(f"{self.path}/load={datetime.now(UTC):%Y%m%dT%H%M%S}")

    def clustered(self, rows: DataFrame, row_count: int = 0) -> DataFrame:
        """Repartition rows by the partition column to avoid writing many small files.

        Partitions too large for one task are still split. Each task sorts its rows during a
        partitioned write, so pass `row_count` to keep tasks within the per-task row limit.
        """
        num_tasks = estimate_task_count(self.spark, row_count)
        if num_tasks == 1 or not self.partition_by:
            return rows.hint(
                "rebalance", *([self.partition_by] if self.partition_by else [])
            )
        return (
            rows.withColumn("_origin", spark_partition_id())
            .repartitionByRange(
                num_tasks, self.partition_by, "_origin", xxhash64(*rows.columns)
            )
            .drop("_origin")
        )

    def stage(self, rows: DataFrame, **options: int | str) -> list[str]:
        """Write rows without committing them and return the staged directories.

        `options` are passed to the Parquet writer. Uses zstd unless the session sets a codec.
        """
        staging_dir = self.new_folder()
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        writer = rows.write.option("compression", codec).options(**options)
        if not self.partition_by:
            writer.parquet(staging_dir)
            return [staging_dir]
        writer.partitionBy(self.partition_by).parquet(staging_dir)
        return [f"{staging_dir}/{name}" for name in self._files.names_in(staging_dir)]

    def commit(
        self,
        paths: Sequence[str],
        schema: StructType,
        batch: int | None = None,
        built_from: Sequence[str] = (),
    ) -> None:
        """Atomically replace the table's active directories with `paths`."""
        self._state.write(
            {
                "schema": schema.toNullable().jsonValue(),
                "folders": [path.removeprefix(f"{self.path}/") for path in paths],
                "batches": _add_to_ranges(self._batches(), batch),
                "built_from": list(built_from),
            }
        )

    def create(self, schema: StructType) -> None:
        """Create or replace the table with the given schema, no rows and no batch history."""
        data_dir = self.new_folder()
        self._files.make_folder(data_dir)
        self.drop()
        self.commit([data_dir], schema)

    def drop(self) -> None:
        """Drop the table, leaving its data directories in place but unreferenced."""
        if self.exists():
            self._state.write({})

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table. `rows` may be derived from the table itself."""
        if not self.has_taken(batch):
            self.commit(self.stage(rows), rows.schema, batch)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows, creating the table if necessary."""
        if not self.has_taken(batch):
            self.commit(self.folders() + self.stage(rows), rows.schema, batch)

    def adopt(self, source_dir: str, schema: StructType) -> None:
        """Append newly written Parquet files by moving `source_dir` into the table."""
        target_dir = self.new_folder()
        self._files.make_folder(self.path)
        self._files.move(source_dir, target_dir)
        self.commit([*self.folders(), target_dir], schema)

    def replace_partitions(
        self,
        rows: DataFrame,
        values: Collection[PartitionValue],
        batch: int | None = None,
    ) -> None:
        """Overwrite the listed partitions with `rows`, emptying any that have no new rows.

        Files in all other partitions are left untouched.
        """
        if self.has_taken(batch):
            return
        partition_suffixes = tuple(
            f"/{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in values
        )
        staged_dirs = self.stage(rows)
        extra_dirs = [
            path for path in staged_dirs if not path.endswith(partition_suffixes)
        ]
        if extra_dirs:
            raise ValueError(
                f"rows lie outside the partitions to replace, as in {extra_dirs[0]}"
            )
        unchanged_dirs = [
            path for path in self.folders() if not path.endswith(partition_suffixes)
        ]
        self.commit(unchanged_dirs + staged_dirs, rows.schema, batch)

    def compact(self) -> None:
        """Compact the small files from many batches into fewer files under one directory."""
        initial_state = self._existing_state()
        df = self.read()
        staged_dirs = self.stage(self.clustered(df))
        if self._state.read() != initial_state:
            raise RuntimeError(
                f"{self.path} was written meanwhile, and is left as it is"
            )
        self.commit(staged_dirs, df.schema)

    def delete_where(self, condition: Column) -> int:
        """Delete the rows where `condition` is true and return the number deleted."""
        df = self.read()
        deleted_count = df.filter(condition).count()
        if deleted_count:
            self.replace(df.filter(~coalesce(condition, lit(False))))
        return deleted_count


def list_tables(spark: SparkSession, parent_dir: str) -> list[Table]:
    """List the tables directly under `parent_dir`, including dropped tables."""
    fs = FileSystemClient(spark)
    paths = (f"{parent_dir}/{name}" for name in fs.names_in(parent_dir))
    return [
        Table(spark, path) for path in paths if fs.exists(f"{path}/{_STATE_FOLDER}")
    ]


def scratch_table(
    spark: SparkSession, name: str, partition_by: str | None = None
) -> Table:
    """Return a handle to a new, unwritten table in the cluster's shared scratch space."""
    return Table(spark, scratch_folder(spark, name), partition_by)
