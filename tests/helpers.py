"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starloom import schemas
from starloom.definitions import build_definition_sql
from starloom.session import ROWS_PER_TASK, create_literal_df

# Simulate large inputs: disable broadcast joins and lower the hot key threshold to 20 rows.
AT_SCALE_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_TASK: "20"}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_df(spark, rows, ddl):
    """Create a DataFrame from the given rows, spread over several partitions."""
    return create_literal_df(spark, rows, ddl)


def raw(spark, table_name, rows):
    """Create a DataFrame with a source table's schema, padding short rows with nulls."""
    schema = schemas.EXTRACTS[table_name]
    padded_rows = [(*row, *[None] * (len(schema) - len(row))) for row in rows]
    return make_df(spark, padded_rows, schema.toDDL())


def write_extracts(output_dir, tables):
    """Write every extract to `output_dir` as Parquet; those missing from `tables` are empty."""
    for name, schema in schemas.EXTRACTS.items():
        records = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, Path(output_dir) / f"{name}.parquet")
    return str(output_dir)


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _arrow_to_tuples(table):
    columns = [
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    return _arrow_to_tuples(df.toArrow())


def _sort_key(row):
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_equal(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(collect_rows(data) if hasattr(data, "toArrow") else data, key=_sort_key)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir, statement):
    """Run a statement in DuckDB against the extracts in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.EXTRACTS:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir, name, select="*", where="true"):
    """Run a SQL definition against the extracts in `data_dir` and return its rows as tuples."""
    return _arrow_to_tuples(
        run_sql(
            data_dir,
            f"SELECT {select} FROM ({build_definition_sql(name)}) WHERE {where}",
        )
    )


def assert_matches_definition(df, data_dir, name):
    """Assert that a result has the columns, types and rows of the SQL definition `name`."""
    actual = df.toArrow()
    expected = run_sql(data_dir, build_definition_sql(name))
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} != {expected_field}"
    assert_rows_equal(_arrow_to_tuples(actual), _arrow_to_tuples(expected))
    return actual.num_rows


def reset_catalog(spark, warehouse_name):
    """Drop a warehouse's catalog entries to simulate a new session, leaving its files intact."""
    for layer in ("gold", "silver", "bronze"):
        for entry in spark.catalog.listTables(f"{warehouse_name}_{layer}"):
            object_type = "VIEW" if entry.tableType == "VIEW" else "TABLE"
            if not entry.isTemporary:
                spark.sql(f"DROP {object_type} {warehouse_name}_{layer}.{entry.name}")
