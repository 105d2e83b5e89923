"""The line archive: a single table that stores every line of every delivered CSV file.

Archived deliveries can be queried directly, or restored to files and reloaded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, floor, lit, when

from starloom import schemas
from starloom.session import rows_per_task
from starloom.sources.csv_feeds import strip_carriage_return

_FILE_KEYS = ("delivery_date", "feed", "file_no")


def get_data_lines(archive_df: DataFrame) -> DataFrame:
    """Return the non-empty, non-header lines with the trailing CR removed."""
    return (
        archive_df.filter(col("line_no") != 1)
        .select(*_FILE_KEYS, strip_carriage_return(col("line_text")).alias("line_text"))
        .filter(col("line_text") != "")
    )


def list_delivery_dates(archive_df: DataFrame) -> list[date]:
    """Return the distinct delivery dates in ascending order."""
    return sorted(
        row[0] for row in archive_df.select("delivery_date").distinct().collect()
    )


def delivery_folder(folder: str, delivery_date: date | None) -> str:
    """Return the partition path that `restore_files` writes a delivery to."""
    return f"{folder}/delivery_date={delivery_date}"


def restore_files(
    archive_df: DataFrame, folder: str, feeds: Sequence[str] = schemas.FEEDS
) -> None:
    """Write the archived lines of `feeds` back to CSV files, in one folder per delivery.

    A file too large for one task is split into part files. The loader skips the first line of
    every part, so parts without the header start with an empty line.
    """
    partition_columns = [*_FILE_KEYS, "part_no"]
    is_header = col("line_no") == 1
    lines_df = archive_df.filter(col("feed").isin(*feeds)).withColumn(
        "part_no", floor(col("line_no") / rows_per_task(archive_df.sparkSession))
    )
    headers_df = lines_df.groupBy(*partition_columns).agg(
        array_join(collect_set(when(is_header, col("line_text"))), "").alias(
            "line_text"
        )
    )
    (
        lines_df.filter(~is_header)
        .unionByName(headers_df, allowMissingColumns=True)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, col("line_no").asc_nulls_first())
        .drop("line_no")
        .write.partitionBy(*partition_columns)
        .text(folder, lineSep="\n")
    )


def restore_latest_delivery(
    archive_df: DataFrame, folder: str, feeds: Sequence[str] = schemas.FEEDS
) -> str:
    """Restore the most recent delivery and return the folder that holds its feeds."""
    latest_date = archive_df.agg(F.max("delivery_date")).first()[0]
    restore_files(
        archive_df.filter(col("delivery_date") == lit(latest_date)), folder, feeds
    )
    return delivery_folder(folder, latest_date)
