"""Typed Parquet extracts of the source systems."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.sources.tables import Table


class TableProvider(Protocol):
    """A DataFrame lookup by table name, such as extracts, a warehouse layer or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Extracts:
    """A reader for the raw source tables in a folder.

    The folder either contains one `<table>.parquet` file or folder per table, or is a
    warehouse root, in which case tables are read from the bronze layer.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        bronze_table = Table(self.spark, f"{self.folder}/bronze/{name}")
        if bronze_table.exists():
            return bronze_table.read()
        reader = self.spark.read.schema(schemas.EXTRACTS[name])
        return reader.parquet(f"{self.folder}/{name}.parquet")
