"""Tests for rebuilding and comparing large views without a row-level shuffle."""

import random
from datetime import date

import pytest

from starloom.layers import gold
from starloom.layers.silver import clean_sales
from starloom.operators.joins import measure
from starloom.schemas import SALES
from starloom.session import BROADCAST_BYTES
from tests.helpers import assert_rows_equal, make_df, raw, settings
from tests.scale.plans import get_physical_plan


@pytest.mark.parametrize(("step", "is_shuffled"), [(1, False), (2, True)])
def test_contiguous_customer_keys_join_to_sales_without_shuffle(
    spark, step, is_shuffled
):
    ids = sorted([*range(-130, 260, 2), 0, 0, 127, 127, 2**40])
    customer_keys = [(customer_id, 1 + step * n) for n, customer_id in enumerate(ids)]
    buyers = [*range(-135, 265), 2**40, 2**41, None]
    lines = [(str(buyer), "P", str(buyer)) for buyer in buyers]
    with settings(spark, {BROADCAST_BYTES: "2000"}):
        keys = gold.SurrogateKeys(
            gold.build_customer_key_lookup(
                make_df(spark, customer_keys, "customer_id long, customer_key long")
            ),
            measure(
                make_df(spark, [("P", 1)], "product_number string, product_key long")
            ),
        )
        fact_df = gold.fact_sales(clean_sales(raw(spark, SALES, lines)), keys)
    expected = [
        (str(buyer), key)
        for buyer in buyers
        for key in [key for customer_id, key in customer_keys if customer_id == buyer]
        or [None]
    ]
    assert ("Exchange hashpartitioning" in get_physical_plan(fact_df)) is is_shuffled
    assert_rows_equal(fact_df.select("order_number", "customer_key"), expected)
