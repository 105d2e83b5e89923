"""Tests for denormalizing the star schema when profiles are too large to broadcast directly."""

import pytest

from starloom.layers.silver import clean_sales
from starloom.marts.sales import denormalize_sales
from starloom.schemas import SALES
from starloom.session import BROADCAST_BYTES
from tests.helpers import assert_rows_equal, make_df, raw, settings
from tests.scale.plans import get_physical_plan


@pytest.mark.parametrize(("limit", "is_shuffled"), [(5000, False), (1000, True)])
def test_low_cardinality_strings_are_restored_after_join(spark, limit, is_shuffled):
    categories = [("x" * 40, None), (None, "x" * 40), (None, None), ("", "y")]
    products = [(f"P{n}", *categories[n % 4]) for n in range(100)]
    profiles = make_df(
        spark, products, "product_number string, category string, subcategory string"
    )
    sales_df = clean_sales(
        raw(spark, SALES, [("A", f"p{n} ") for n in range(101)] + [("A", None)])
    )
    with settings(spark, {BROADCAST_BYTES: str(limit)}):
        wide_df = denormalize_sales(sales_df, products=profiles).select(
            profiles.columns
        )
    assert ("Exchange hashpartitioning" in get_physical_plan(wide_df)) is is_shuffled
    assert "Sort" not in get_physical_plan(wide_df)
    assert_rows_equal(wide_df, [*products, *[(None, None, None)] * 2])
