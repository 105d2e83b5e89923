"""Warehouse storage: bronze, silver and gold layers, each a database in the Spark catalog."""

import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.session import map_concurrently
from starloom.sources.files import FileSystemClient, VersionedState, scratch_folder
from starloom.sources.tables import Table


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable(Table):
    """A table registered in the Spark catalog that supports only full overwrites."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        super().__init__(spark, path)
        self.name = name

    def commit(
        self,
        paths: Sequence[str],
        schema: StructType,
        batch: int | None = None,
        built_from: Sequence[str] = (),
    ) -> None:
        """Commit a new data directory and update the table's location in the catalog."""
        if len(paths) != 1:
            raise ValueError(f"{self.name} can only be replaced as a whole")
        super().commit(paths, schema, batch, built_from)
        self._point_to(paths[0], schema)

    def register(self) -> None:
        """Register the stored table in this session's catalog."""
        self._point_to(self.folders()[0], self.schema())

    def _point_to(self, path: str, schema: StructType) -> None:
        location = f"LOCATION {_quote_sql_string(path)}"
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"ALTER TABLE {self.name} SET {location}")
        else:
            columns_ddl = schema.toNullable().toDDL()
            self.spark.sql(
                f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet {location}"
            )


class Layer:
    """A warehouse layer; `layer[name]` reads one of its tables."""

    def __init__(self, spark: SparkSession, path: str, database: str):
        self.spark = spark
        self.path = path
        self.database = database

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table(self, name: str) -> CatalogTable:
        """Return a handle to the named table, which may not exist yet."""
        return CatalogTable(
            self.spark, f"{self.path}/{name}", f"{self.database}.{name}"
        )

    def table_names(self) -> list[str]:
        """Return the names of the existing tables in the layer's directory."""
        return [
            name
            for name in FileSystemClient(self.spark).names_in(self.path)
            if self.table(name).exists()
        ]

    def register(self) -> None:
        """Create the layer's database if it does not exist and register the stored tables."""
        spark, database = self.spark, self.database
        if not spark.catalog.databaseExists(database):
            spark.sql(
                f"CREATE DATABASE {database} LOCATION {_quote_sql_string(self.path)}"
            )
        elif unquote(spark.catalog.getDatabase(database).locationUri) != unquote(
            self.path
        ):
            raise ValueError(
                f"database {database} lies elsewhere; give the warehouse another name"
            )
        for name in self.table_names():
            self.table(name).register()

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view in this layer."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {query}")

    def by_name(self, name: str) -> DataFrame:
        """Read a view or table through the catalog, as a SQL user would."""
        return self.spark.table(f"{self.database}.{name}")

    def catalog_entries(self) -> dict[str, str]:
        """Map each table or view in the database to its type (`VIEW`, `EXTERNAL` or `MANAGED`)."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
        names = [
            f"{self.database}.`{row.tableName}`"
            for row in tables
            if not row.isTemporary
        ]
        return {name: self.spark.catalog.getTable(name).tableType for name in names}


class Warehouse:
    """The warehouse stored at `location`, bound to one Spark session.

    Its layers are the databases `bronze`, `silver` and `gold`. If `name` is given, it is used as a
    prefix (e.g. `<name>_bronze`) so that multiple warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, location: str, name: str = ""):
        if not re.fullmatch(r"[A-Za-z0-9_]*", name):
            raise ValueError(
                f"a warehouse name takes letters, digits and underscores: {name!r}"
            )
        fs = FileSystemClient(spark)
        self.spark = spark
        self.name = name
        self.location = fs.qualified(location)
        self.layers = {
            layer: Layer(spark, f"{self.location}/{layer}", self.prefixed(layer))
            for layer in ("bronze", "silver", "gold")
        }
        self.bronze, self.silver, self.gold = self.layers.values()
        self.quality_summary = Table(spark, f"{self.location}/audit/quality_summary")
        self.load_history = Table(spark, f"{self.location}/audit/load_history")
        self.refresh_progress = VersionedState(fs, f"{self.location}/audit/refresh")
        for layer in self.layers.values():
            layer.register()

    def prefixed(self, name: str) -> str:
        """Prefix a database or view name with the warehouse name, if there is one."""
        return f"{self.name}_{name}" if self.name else name

    def rejected_lines(self, feed: str) -> Table:
        """Return the quarantine table for CSV lines rejected while loading `feed`."""
        return Table(self.spark, f"{self.location}/audit/rejected_lines/{feed}")

    def reset(self) -> None:
        """Drop every table and view, then create the twelve empty bronze and silver tables.

        All files and the load history are preserved. Dropping a managed table would delete its
        files, so if any layer contains one, the reset fails before making changes.
        """
        layers = list(self.layers.values())
        listings = map_concurrently(self.spark, Layer.catalog_entries, layers)
        entries = {
            name: table_type
            for listing in listings
            for name, table_type in listing.items()
        }
        managed = [
            name for name, table_type in entries.items() if table_type == "MANAGED"
        ]
        if managed:
            raise ValueError(
                f"drop or move these managed tables first: {', '.join(managed)}"
            )
        for name, table_type in entries.items():
            self.spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")

        self.refresh_progress.write({})
        layer_tables = [
            layer.table(name) for layer in layers for name in layer.table_names()
        ]
        audit_tables = [*map(self.rejected_lines, schemas.FEEDS), self.quality_summary]
        map_concurrently(self.spark, Table.drop, [*layer_tables, *audit_tables])
        map_concurrently(self.spark, self._create_empty, schemas.FEEDS)

    def _create_empty(self, feed: str) -> None:
        self.bronze.table(feed).create(schemas.BRONZE[feed])
        self.silver.table(feed).create(schemas.SILVER[feed])


def scratch_location_and_name(spark: SparkSession) -> tuple[str, str]:
    """Generate a unique location and name for a warehouse in the cluster's shared scratch space."""
    return scratch_folder(spark, "warehouse"), f"scratch_{uuid.uuid4().hex[:12]}"


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse with no tables in the cluster's shared scratch space."""
    return Warehouse(spark, *scratch_location_and_name(spark))
