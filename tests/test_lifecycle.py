"""Lifecycle tests for a published warehouse: catch-up loads, releases and customer erasure."""

from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from starloom.defaults import LOAD_TIME
from starloom.plans import queries
from starloom.plans.erasure import erase_customers, count_stored_rows
from starloom.plans.refresh import refresh_warehouse
from starloom.plans.releases import ReleaseStore
from starloom.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACTS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starloom.sources.warehouse import Warehouse, scratch_location_and_name
from tests.helpers import assert_rows_equal

# DuckDB SQL expression for the event date of a raw row in each CRM table.
DATE_EXPRESSIONS = {
    CUSTOMERS: "cst_create_date",
    PRODUCTS: "prd_start_dt",
    SALES: "if(length(sls_order_dt::TEXT) = 8, try_strptime(sls_order_dt::TEXT, '%Y%m%d'), NULL)",
}


def test_releases_require_complete_deliveries_and_are_immutable(
    spark, deliver, tmp_path
):
    january = date(2025, 1, 31)
    february = date(2025, 2, 28)
    march = date(2025, 3, 31)
    initial_sales = [
        "A,T1,7,20241105,,,,1,5",
        "B,T1,7,20241205,,,,1,7",
        "C,T1,7,20250105,,,,1,9",
    ]
    revised_sales = [
        initial_sales[0],
        "C,T1,7,20250105,,,,2,9",
        "D,T1,7,20250205,,,,1,1",
        "E,T1,7,0,,,,1,2",
    ]
    releases = ReleaseStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        releases.read("fact_sales")
    for day, sales in (
        (january, initial_sales),
        (february, None),
        (march, revised_sales),
        (january, revised_sales),
    ):
        assert releases.add(deliver({SALES: sales}), day, LOAD_TIME) == bool(sales)

    assert (
        releases.dates() == [january, march]
        and "no file" in releases.held_back()[february]
    )
    assert [releases.read("fact_sales", day).count() for day in (february, march)] == [
        3,
        4,
    ]
    months = [date(2024, 11, 1), date(2024, 12, 1), date(2025, 1, 1), date(2025, 2, 1)]
    assert_rows_equal(
        releases.restatements(),
        [
            *(
                (january, months[n], 1, 5.0 + 2 * n, None, None, False)
                for n in range(3)
            ),
            (march, months[0], 1, 5.0, 1, 5.0, False),
            (march, months[1], 0, 0.0, 1, 7.0, True),
            (march, months[2], 1, 18.0, 1, 9.0, True),
            (march, months[3], 1, 1.0, 0, 0.0, False),
            (march, None, 1, 2.0, 0, 0.0, False),
        ],
    )


def test_erasure_removes_personal_data_and_preserves_unmanaged_directories(
    spark, deliver, tmp_path
):
    # Synthetic customers: 1 is long inactive, 2 is active and shares a customer number, 3 has no dates.
    overrides = {
        CUSTOMERS: [
            *(
                "1,gone ,Erased,,,,2020-01-01",
                "1,SHARED,Erased,,,,",
                ",GONE,Erased,,,,2025-01-01",
            ),
            *("2,shared,Buyer,,,,2020-01-01", "3,K3,Undated,,,,"),
        ],
        SALES: [
            "A,T1, 01,20221231,,,,1,5",
            "B,T1,2,20230101,,,,1,7",
            "C,T1,9,20200101,,,,1,9",
        ],
        DEMOGRAPHICS: ["nasGONE,1990-01-01,F", "SHARED,1991-01-01,F"],
        LOCATIONS: ["GO-NE,DE", "K-3,DE"],
    }
    name = scratch_location_and_name(spark)[1]
    refresh_warehouse(spark, deliver(overrides), str(tmp_path), LOAD_TIME, name)
    unmanaged_dir = tmp_path / "bronze" / CUSTOMERS / "load=by-another-application"
    unmanaged_dir.mkdir()
    warehouse = Warehouse(spark, str(tmp_path), name)
    counts = []
    for _ in range(2):
        [skipped_dir] = erase_customers(warehouse, date(2023, 1, 1), LOAD_TIME)
        assert Path(skipped_dir).name == unmanaged_dir.name and unmanaged_dir.exists()
        counts.append(count_stored_rows(warehouse))

    assert counts[0] == counts[1] and counts[0]["gold", "fact_sales"] == (3, 2)
    bronze_counts = [counts[0]["bronze", table] for table in overrides]
    assert bronze_counts == [(2, None), (3, 1), (1, None), (1, None)]
    sales_df = warehouse.silver[SALES].select("sls_cust_id", "sls_sales")
    assert_rows_equal(sales_df, [(None, 5.0), ("2", 7.0), ("9", 9.0)])
    parquet_contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in tmp_path.rglob("*.parquet")
        ]
    )
    assert "Buyer" in parquet_contents
    assert not any(
        value in parquet_contents.upper() for value in ("ERASED", "GONE", "GO-NE")
    )
