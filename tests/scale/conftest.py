"""Fixtures for the memory usage and shuffle volume tests."""

import pytest

from starloom.session import ROWS_IN_MEMORY
from starloom.sources.tables import Table
from tests.helpers import settings


@pytest.fixture
def little_memory(spark):
    """Set the in-memory row limit to 100 per task."""
    with settings(spark, {ROWS_IN_MEMORY: "100"}):
        yield


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames passed to `Table.stage` during a test."""
    staged_dfs, original_stage = [], Table.stage

    def spy_stage(table, df, **options):
        staged_dfs.append(df)
        return original_stage(table, df, **options)

    monkeypatch.setattr(Table, "stage", spy_stage)
    return staged_dfs
