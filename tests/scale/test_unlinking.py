"""Tests for flagging sales when the set of expired customers is too large to broadcast."""

from pyspark.sql.functions import col

from starloom.operators.joins import measure
from starloom.plans.erasure import ExpiredCustomerKeys
from starloom.session import BROADCAST_BYTES
from tests.helpers import assert_rows_equal, make_df, settings
from tests.scale.plans import get_physical_plan


def test_sales_are_not_shuffled_when_expired_ids_exceed_broadcast_limit(spark):
    ids = [*range(-300, 300, 3), 2**63 - 1, -(2**63)]
    buyers = [*range(-400, 400), 2**63 - 1, 2**63 - 2, -(2**63), None]
    expired = ExpiredCustomerKeys(
        measure(make_df(spark, [(customer_id,) for customer_id in ids], "key long")),
        measure(make_df(spark, [], "key string")),
    )
    with settings(spark, {BROADCAST_BYTES: "1000"}):
        assert not expired.ids.fits_broadcast
        sales_df = make_df(spark, [(buyer,) for buyer in buyers], "buyer long")
        flagged_df = expired.flagged(sales_df, col("buyer"))
    assert "Exchange hashpartitioning" not in get_physical_plan(flagged_df)
    assert_rows_equal(flagged_df, [(buyer, buyer in ids) for buyer in buyers])
