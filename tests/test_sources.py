"""Tests for CSV feed parsing, restoring archived deliveries, and atomic table writes."""

import math
import random
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from starloom.schemas import BRONZE, DEMOGRAPHICS, FEED_LINES, LOCATIONS
from starloom.sources import archive
from starloom.sources.csv_feeds import find_feed, parse_lines, read_feed, rejected_lines
from starloom.sources.files import FileSystemClient, VersionedState
from starloom.sources.tables import Table
from tests.helpers import assert_rows_equal, make_df, raw, settings


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_every_line_is_ignored_accepted_or_rejected(spark, tmp_path, line_end):
    # Synthetic data with intentionally malformed lines.
    accepted = {
        ' a\t, 2024-02-29 ,"F"': (" a\t", date(2024, 2, 29), '"F"'),
        ",  ,": (None, None, None),
        "😀" * 50 + ",,a\rb": ("😀" * 50, None, "a\rb"),
        "#b,,\\": ("#b", None, "\\"),
    }
    rejected = {
        " ": "field_count",
        "a,": "field_count",
        '"a,b",,F': "field_count",
        "x" * 51 + ",never,F": "too_long",
        "a,2023-02-29,F": "bad_value",
        "cid,bdate,gen": "bad_value",
    }
    content = line_end.join(["﻿cid,bdate,gen", *accepted, "", *rejected])
    feed = read_feed(
        spark, write(tmp_path / "people.csv", content), BRONZE[DEMOGRAPHICS]
    )
    assert_rows_equal(feed.rows, accepted.values())
    assert_rows_equal(
        feed.rejects, [("people.csv", *reject) for reject in rejected.items()]
    )
    assert (feed.row_count, feed.reject_count) == (4, 6)


def plainly_parsed(field, type_name):
    """Parse a field with Python's built-in conversions, raising `ValueError` if it is invalid."""
    text = field if type_name == "string" else field.strip(" ")
    if not text or type_name == "string":
        return text or None
    if type_name == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        return date.fromisoformat(text)
    if (
        type_name == "double"
        and set(text) <= set("0123456789+-.eE")
        and math.isfinite(float(text))
    ):
        return float(text)
    limit = {"int": 2**31, "bigint": 2**63}.get(type_name, 0)
    if set(text) <= set("0123456789+-") and -limit <= int(text) < limit:
        return int(text)
    raise ValueError(field)


def reference_validate_line(line, type_names):
    """Return the line's rejection reason, or its parsed values if it is valid."""
    fields = line.split(",")
    if len(fields) != len(type_names):
        return "field_count"
    if any(
        name == "string" and len(field) > 50 for field, name in zip(fields, type_names)
    ):
        return "too_long"
    try:
        return tuple(map(plainly_parsed, fields, type_names))
    except ValueError:
        return "bad_value"


def test_boundary_value_parsing_matches_python_reference(spark):
    # Synthetic values just inside and just outside what each type accepts.
    limits = [
        sign * 2**bits + off for sign in (1, -1) for bits in (31, 63) for off in (-1, 0)
    ]
    edge_cases = [
        *map(str, limits),
        *("", " ", "\t", "+7", " 7 ", "7\r", "-", "٣"),
        *("1.", ".5", ".", "1e3", "1e999", "NaN", "1d"),
        *("0" * 30 + "1", "9" * 400, "😀" * 50, "😀" * 51, "a,b", "7\u2028"),
        *(
            "2024-02-29",
            "2023-02-29",
            " 0001-01-01",
            "0000-01-01",
            "2024-13-01",
            "2024-1-01",
        ),
    ]
    schema = StructType.fromDDL("a string, b int, c bigint, d double, e date")
    type_names = [column.dataType.simpleString() for column in schema]
    valid_row = ["x", "-5", "12", "3.25", "2024-01-28"]
    rng = random.Random(3)
    rows = [
        [*valid_row[:n], v, *valid_row[n + 1 :]] for n in range(5) for v in edge_cases
    ]
    rows += [
        [rng.choice([v, v, rng.choice(edge_cases)]) for v in valid_row]
        for _ in range(500)
    ]
    expected = {
        line: reference_validate_line(line, type_names) for line in map(",".join, rows)
    }
    rejects = [
        (line, result) for line, result in expected.items() if isinstance(result, str)
    ]

    lines_df = make_df(
        spark, [("odd", line) for line in expected], "feed string, line_text string"
    )
    parsed_df = parse_lines(lines_df, schema)
    assert_rows_equal(rejected_lines(lines_df, {"odd": schema}).drop("feed"), rejects)
    assert_rows_equal(parsed_df.select("line_text", "reason").dropna(), rejects)
    assert_rows_equal(
        parsed_df.filter("reason IS NULL").select("line_text", *schema.names),
        [
            (line, *result)
            for line, result in expected.items()
            if isinstance(result, tuple)
        ],
    )


def test_only_first_line_of_each_file_is_header_regardless_of_partitioning(
    spark, tmp_path
):
    feed_dir = tmp_path / "my feed"
    write(feed_dir / "long.csv", "cid,cntry\n" * 301)
    for n in range(20):
        write(feed_dir / f"short-{n}.csv", "any,header\nshort,DE\n")
    write(feed_dir / "blank-header.csv", "\nkept,FR\n")
    write(feed_dir / "empty.csv", "")
    conf = {
        "spark.sql.files.maxPartitionBytes": "256",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, conf):
        feed = read_feed(spark, str(feed_dir), BRONZE[LOCATIONS])
    assert_rows_equal(
        feed.rows.groupBy("cid").count(), [("cid", 300), ("short", 20), ("kept", 1)]
    )
    assert len(feed.rows.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_rejects_are_counted_per_delivered_file_across_its_parts(spark, tmp_path):
    feed_dir = tmp_path / "my feed"
    write(feed_dir / "a.csv", "header\n" + "bad\n" * 10)
    write(feed_dir / "b" / "part-1.csv", "header\n" + "bad\n" * 6)
    write(feed_dir / "b" / "part-2.csv", "header\n" + "bad\n" * 5)
    feed = read_feed(spark, str(feed_dir), BRONZE[LOCATIONS])
    assert (feed.reject_count, feed.rows.count()) == (21, 0)
    assert feed.file_with_more_rejects_than(10) == "b"
    assert feed.file_with_more_rejects_than(11) is None


def test_archived_file_is_restored_byte_for_byte(spark, tmp_path):
    lines = ["﻿cid,cntry\r", "z,DE\r", "", ' a,"Ö" ', "m,"]
    latest_rows = [
        (date(2025, 2, 1), LOCATIONS, 1, n, line) for n, line in enumerate(lines, 1)
    ]
    older_row = (date(2025, 1, 1), LOCATIONS, 1, 1, "old")
    archive_df = raw(spark, FEED_LINES, [*reversed(latest_rows), older_row])
    delivery = archive.restore_latest_delivery(archive_df, str(tmp_path / "files"))
    [restored_file] = Path(find_feed(spark, delivery, LOCATIONS)).rglob("part-*")
    assert restored_file.read_bytes() == "".join(f"{line}\n" for line in lines).encode()


def test_multipart_file_without_header_is_restored_without_data_loss(
    spark, tmp_path, at_scale
):
    lines = [(date(2025, 1, 1), LOCATIONS, 1, n, f"{n},DE") for n in range(2, 70)]
    delivery = archive.restore_latest_delivery(
        raw(spark, FEED_LINES, lines), str(tmp_path / "f")
    )
    feed = read_feed(spark, find_feed(spark, delivery, LOCATIONS), BRONZE[LOCATIONS])
    assert len(list(Path(delivery).rglob("part-*"))) > 1
    assert_rows_equal(feed.rows, [(str(n), "DE") for n in range(2, 70)])


def test_versioned_state_reads_latest_version(spark, tmp_path):
    assert VersionedState(FileSystemClient(spark), str(tmp_path)).read() == {}
    for version in range(10):
        VersionedState(FileSystemClient(spark), str(tmp_path)).write(
            {"version": version, "text": "é"}
        )
        assert VersionedState(FileSystemClient(spark), str(tmp_path)).read() == {
            "version": version,
            "text": "é",
        }


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"))
    table.replace(spark.range(3))
    failing_df = spark.range(100).select(
        when(col("id") == 99, raise_error("no")).otherwise(1)
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df.toDF("id"))
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])
    assert len(table.retired_folders()) == 1


def test_delete_rewrites_table_and_keeps_earlier_snapshot_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"))
    table.replace(make_df(spark, [(1,), (2,), (None,)], "n int"))
    snapshot_df = table.read()
    assert [table.delete_where(col("n") > 1) for _ in range(2)] == [1, 0]
    assert_rows_equal(table.read(), [(1,), (None,)])
    assert snapshot_df.count() == 3


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in (0, 0, 1, 0, 1):
        Table(spark, str(tmp_path / "t")).append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    assert_rows_equal(Table(spark, str(tmp_path / "t")).read(), [(0,), (1,)])


def test_append_accepts_out_of_order_batches(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"))
    for batch_id in (5, 1, 1, 3, 2, 5):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(table.read(), [(1,), (2,), (3,), (5,)])
    assert [batch_id for batch_id in range(7) if table.has_taken(batch_id)] == [
        1,
        2,
        3,
        5,
    ]


def test_compaction_preserves_rows_and_batch_ids_and_aborts_on_write_conflict(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "t"))
    for batch_id in range(3):
        table.append(spark.range(2), batch_id)
    table.compact()
    assert (len(table.read().inputFiles()), table.count(), table.has_taken(2)) == (
        1,
        6,
        True,
    )

    class TableWithConcurrentWrite(Table):
        def stage(self, df):
            table.append(spark.range(2), batch=3)
            return super().stage(df)

    with pytest.raises(RuntimeError, match="meanwhile"):
        TableWithConcurrentWrite(spark, table.path).compact()
    assert table.count() == 8


def test_replace_partitions_leaves_other_partitions_unchanged(spark, tmp_path):
    ddl = "part int, value string"
    table = Table(spark, str(tmp_path / "t"), partition_by="part")
    table.replace(make_df(spark, [(1, "a"), (11, "b"), (2, "c"), (None, "d")], ddl))
    [unchanged_partition] = [
        folder for folder in table.folders() if folder.endswith("part=11")
    ]
    table.replace_partitions(make_df(spark, [(1, "x"), (None, "y")], ddl), [1, 2, None])
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(make_df(spark, [(11, "stray")], ddl), [1])
    assert_rows_equal(table.read(), [(1, "x"), (11, "b"), (None, "y")])
    assert unchanged_partition in table.folders()
