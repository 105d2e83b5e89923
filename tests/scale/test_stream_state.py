"""Tests for streaming deduplication state."""

from datetime import date

import pytest

from starloom.schemas import SALES
from starloom.sources.tables import scratch_table
from starloom.streaming import state
from starloom.streaming.jobs import WeeklyRevenue
from tests.helpers import assert_rows_equal, make_df, raw


def test_deduplicates_across_restarts_without_state_store(spark, tmp_path):
    lines = [
        ("A", None, "1", 20250309, 0, 0, amount, 2, 5.0) for amount in (0.0, -0.0, None)
    ]
    job = WeeklyRevenue(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    for batch_rows in (lines[:1] * 30, lines[1:]):
        raw(spark, SALES, batch_rows).write.mode("append").parquet(input_dir)
        job.catch_up(input_dir)
    assert_rows_equal(job.read(), [(date(2025, 3, 3), 2, 4, 20.0)])
    assert not (tmp_path / "job" / "progress" / "state").exists()


@pytest.mark.parametrize("listed", [1, 10])
def test_cross_batch_deduplication_is_idempotent_on_replay(spark, monkeypatch, listed):
    monkeypatch.setattr(state, "_MAX_LISTED_PERIODS", listed)
    state_table = scratch_table(spark, "seen")
    old = [(1, "a"), (None, "a"), (2, None), (4, "a")]
    new = [(1, "b"), (None, None), (3, "a")]
    for batch_id, rows, expected in [
        (0, old * 2, old),
        *[(1, old[:3] + new * 2, new)] * 2,
    ]:
        batch_df = make_df(spark, rows, "day int, text string")
        assert_rows_equal(
            state.deduplicate_batch(batch_df, batch_id, state_table, "day"), expected
        )
