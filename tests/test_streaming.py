"""Tests for exactly-once streaming across crashes, restarts and micro-batch boundaries."""

import os
from datetime import UTC, date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starloom.schemas import FEED_LINES, RESENDS, SALES
from starloom.sources.tables import Table, scratch_table
from starloom.streaming import jobs, queries
from starloom.streaming.runner import StreamJob
from starloom.streaming.state import MergeOnReadTable
from tests.helpers import (
    assert_matches_definition,
    assert_rows_equal,
    make_df,
    raw,
    settings,
)


@pytest.fixture(params=[False, True], ids=["before-commit", "after-commit"])
def crash_in_second_run(request, monkeypatch):
    """Crash a stream's second run just before or after it commits a batch, then restart it."""
    real_commit = Table.commit
    real_catch_up = StreamJob.catch_up
    run_counter = count()

    def failing_commit(*args):
        if request.param:
            real_commit(*args)
        raise RuntimeError("a crash made up for the test")

    def catch_up(job, inbox):
        if next(run_counter) == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Table, "commit", failing_commit)
                real_catch_up(job, inbox)
        real_catch_up(job, inbox)

    monkeypatch.setattr(StreamJob, "catch_up", catch_up)
    yield
    assert next(run_counter) > 1


@pytest.mark.parametrize("name", queries.__all__)
def test_crash_does_not_lose_or_duplicate_rows(
    spark, data_root, crash_in_second_run, name
):
    data_dir = str(data_root / "sf0.001")
    result_df = getattr(queries, name)(spark, data_dir)
    assert_matches_definition(
        result_df, data_dir, name.replace("stream_fact", "gold_fact")
    )


def test_malformed_lines_are_quarantined_once_after_crash(
    spark, tmp_path, crash_in_second_run
):
    # Synthetic data with intentionally malformed lines.
    texts = [
        "header",
        *["too,short"] * 4,
        *["A,P,1,soon,,,,,"] * 3,
        *["A,P,1,,,,,,"] * 3,
    ]
    lines = [(date(2025, 1, 1), SALES, 1, n, text) for n, text in enumerate(texts, 1)]
    job = jobs.FeedIngest(spark, str(tmp_path))
    job.replay(raw(spark, FEED_LINES, lines).coalesce(1))
    reason_counts_df = job.quarantine.read().groupBy("reason").count()
    assert_rows_equal(reason_counts_df, [("field_count", 4), ("bad_value", 3)])
    assert job.read().count() == 3


def test_late_file_is_ingested_regardless_of_modification_time(spark, tmp_path):
    job = jobs.FeedIngest(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    for order, file_times in (("NEW", None), ("OLD", (0, 0))):
        line = (date(2025, 1, 1), SALES, 1, 2, f"{order},P,1,,,,,,")
        raw(spark, FEED_LINES, [line]).write.parquet(str(input_dir / order))
        for file in (input_dir / order).iterdir():
            os.utime(file, file_times)
        job.catch_up(str(input_dir))
    assert_rows_equal(job.read().select("sls_ord_num"), [("NEW",), ("OLD",)])


def test_restarted_job_handles_split_late_and_duplicate_messages(spark, tmp_path):
    older = datetime(2025, 4, 1)
    newer = datetime(2025, 4, 2)

    def make_row(order, price, sent_at):
        return (
            order,
            "P",
            "1",
            20250301,
            0,
            0,
            None,
            1,
            price,
            sent_at.replace(tzinfo=UTC),
        )

    def run_job(*rows):
        input_dir = str(tmp_path / "inbox")
        raw(spark, RESENDS, rows).write.mode("append").parquet(input_dir)
        job = jobs.OrderState(spark, str(tmp_path / "job"))
        job.catch_up(input_dir)
        return job.read()

    assert_rows_equal(
        run_job(make_row("A", 1.004, newer)), [("A", 1, newer, newer, 1, 1.0)]
    )
    state_df = run_job(
        make_row("A", 1.004, newer),
        make_row("a ", 1.004, newer),
        make_row("A", 9.0, older),
    )
    assert_rows_equal(state_df, [("A", 2, older, newer, 2, 2.01)])


def test_follow_ingests_new_files_while_running(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")

    def write_orders(*orders):
        lines = [(order, "P", "1", 20250309, 0, 0, None, 2, 5.0) for order in orders]
        raw(spark, SALES, lines).write.mode("append").parquet(input_dir)

    class TwoBatchRevenueJob(jobs.WeeklyRevenue):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("a stop made up for the test")
            write_orders("A", "B")

    write_orders("A")
    job = TwoBatchRevenueJob(spark, str(tmp_path / "job"))
    with pytest.raises(StreamingQueryException, match="made up"):
        job.follow(input_dir, "1 second")
    assert_rows_equal(job.read(), [(date(2025, 3, 3), 2, 4, 20.0)])


def test_compaction_preserves_totals_and_batch_id(spark):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    totals = MergeOnReadTable(scratch_table(spark, "totals"), sum_by_key, max_parts=2)
    for batch_id, rows in [
        (0, [(1, 1), (2, 1)]),
        (1, [(1, 2)]),
        (2, [(3, 4)]),
        (2, [(3, 8)]),
    ]:
        totals.upsert(make_df(spark, rows, "key int, n long"), batch_id)
    assert_rows_equal(totals.read(), [(1, 3), (2, 1), (3, 4)])
    assert (len(totals.table.folders()), totals.table.count()) == (1, 3)


def test_quality_windows_use_utc_regardless_of_session_time_zone(spark, tmp_path):
    sent_at = datetime(2025, 3, 10, 0, 30, tzinfo=UTC)
    valid_row = ("A", "P", "1", 20250310, 0, 0, 20.004, 2, 10.0, sent_at)
    undated_row = ("A", "P", "1", 0, 0, 0, 20.0, 2, 10.0, sent_at)
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        job = jobs.QualityMonitor(spark, str(tmp_path))
        job.replay(
            raw(spark, RESENDS, [*[valid_row] * 9, undated_row, undated_row[:-1]]),
            arrivals=2,
        )
    assert_rows_equal(
        job.read(), [(date(2025, 3, day), 10, 1, 0, 1, False) for day in range(4, 11)]
    )
