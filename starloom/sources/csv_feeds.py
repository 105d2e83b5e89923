"""CSV feed ingestion: file discovery, line validation and type casting of accepted lines.

Files are UTF-8 with LF or CRLF line endings and one header line. Fields are positional,
comma-delimited and never quoted. Spark's CSV reader would silently pad short lines, skip blank ones
and parse numbers leniently, so the files are read as text and validated with column expressions.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    element_at,
    explode,
    get,
    left,
    length,
    lit,
    size,
    split,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.functions.parsing import COMMON_PATTERNS, PARSERS
from starloom.functions.text import empty_to_null
from starloom.operators.ordering import position_in_partition
from starloom.session import with_settings
from starloom.sources.files import FileSystemClient, scratch_folder

MAX_TEXT_LENGTH = 50
MAX_REJECTS_PER_FILE = 10

# Coalesce small input files into tasks of up to about this size to produce fewer output files.
_BYTES_PER_TASK = 256 * 2**20

# The path each source system writes its feeds to, relative to the delivery folder.
FEED_FILES = {
    schemas.CUSTOMERS: "source_crm/cust_info.csv",
    schemas.PRODUCTS: "source_crm/prd_info.csv",
    schemas.SALES: "source_crm/sales_details.csv",
    schemas.DEMOGRAPHICS: "source_erp/CUST_AZ12.csv",
    schemas.LOCATIONS: "source_erp/LOC_A101.csv",
    schemas.CATEGORIES: "source_erp/PX_CAT_G1V2.csv",
}


def find_feed(spark: SparkSession, delivery_path: str, feed: str) -> str | None:
    """Return a feed's standard path or `feed=<name>` partition in a delivery, or None if absent."""
    fs = FileSystemClient(spark)
    candidates = (f"{delivery_path}/{FEED_FILES[feed]}", f"{delivery_path}/feed={feed}")
    return next((path for path in candidates if fs.names_in(path)), None)


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing CR left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _needs_field_validation(schema: StructType) -> Column:
    """Flag lines that need per-field validation. Nearly all lines pass this fast-path regex."""
    patterns = COMMON_PATTERNS | {"string": f"[^,]{{1,{MAX_TEXT_LENGTH}}}+"}
    line_pattern = ",".join(
        f"(?:{patterns[column.dataType.simpleString()]})?+" for column in schema
    )
    return ~col("line_text").rlike(rf"\A{line_pattern}\z")


def _type_names(schema: StructType) -> Column:
    return lit([column.dataType.simpleString() for column in schema])


def _field_error(field: Column, type_name: Column) -> Column:
    cases = (
        when(type_name == name, parse(field).isNull())
        for name, parse in PARSERS.items()
    )
    is_unparseable = coalesce(*cases) & (trim(field) != "")
    is_too_long = (type_name == "string") & (length(field) > MAX_TEXT_LENGTH)
    return when(is_too_long, "too_long").when(is_unparseable, "bad_value")


def _reject_reason(type_names: Column) -> Column:
    fields = split("line_text", ",", size(type_names) + 1)
    # `too_long` sorts after `bad_value`, so `array_max` gives it precedence.
    field_error = array_max(zip_with(fields, type_names, _field_error))
    return when(size(fields) != size(type_names), "field_count").otherwise(field_error)


def _with_reject_reason(lines_df: DataFrame, reason: Column) -> DataFrame:
    """Add `reason` through a generator so that downstream filters do not re-evaluate it."""
    return lines_df.withColumn("reason", reason).withColumn(
        "reason", explode(array("reason"))
    )


def _cast_fields(schema: StructType) -> dict[str, Column]:
    return {
        column.name: empty_to_null(get("_fields", i)).try_cast(column.dataType)
        for i, column in enumerate(schema)
    }


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse `line_text` into typed columns and add a reject `reason`, null for accepted lines.

    In order of precedence, the reasons are `field_count`, `too_long` and `bad_value`. The typed
    columns of a rejected line are undefined.
    """
    validated_df = _with_reject_reason(
        lines_df,
        when(_needs_field_validation(schema), _reject_reason(_type_names(schema))),
    )
    split_df = validated_df.withColumn("_fields", split("line_text", ",", len(schema)))
    return split_df.withColumns(_cast_fields(schema)).drop("_fields")


def _apply_rule_by_feed(
    feed_schemas: Mapping[str, StructType], rule: Callable[[StructType], Column]
) -> Column:
    cases = (
        when(col("feed") == feed, rule(schema)) for feed, schema in feed_schemas.items()
    )
    return coalesce(*cases)


def rejected_lines(
    lines_df: DataFrame, feed_schemas: Mapping[str, StructType] = schemas.BRONZE
) -> DataFrame:
    """Return the invalid lines of the given feeds with their reject `reason`, in a single pass."""
    candidates_df = lines_df.filter(
        _apply_rule_by_feed(feed_schemas, _needs_field_validation)
    )
    with_types_df = candidates_df.withColumn(
        "_types", _apply_rule_by_feed(feed_schemas, _type_names)
    )
    validated_df = _with_reject_reason(with_types_df, _reject_reason(col("_types")))
    return validated_df.dropna(subset="reason").drop("_types")


def get_accepted_lines(
    lines_df: DataFrame, feed_schemas: Mapping[str, StructType] = schemas.BRONZE
) -> DataFrame:
    """Return the given feeds' valid lines, with parsed values as canonical strings in `content`."""

    def normalize_fields(schema: StructType) -> Column:
        return array(*(value.cast("string") for value in _cast_fields(schema).values()))

    with_types_df = lines_df.withColumn(
        "_types", _apply_rule_by_feed(feed_schemas, _type_names)
    ).dropna(subset="_types")
    reason = when(
        _apply_rule_by_feed(feed_schemas, _needs_field_validation),
        _reject_reason(col("_types")),
    )
    return (
        _with_reject_reason(with_types_df, reason)
        .filter(col("reason").isNull())
        .withColumn("_fields", split("line_text", ","))
        .select(
            *lines_df.columns,
            _apply_rule_by_feed(feed_schemas, normalize_fields).alias("content"),
        )
    )


def _read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty, non-header lines along with their source file paths.

    Headers are detected by position, not content. Setting the file open cost to the maximum
    partition size makes every partition exactly one split, so a header is the first row of a
    partition that starts at byte 0. Large files are still split, and no shuffle is needed.
    """
    settings = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
        # Let each task write accepted and rejected lines concurrently to avoid a sort.
        "spark.sql.maxConcurrentOutputFileWriters": "4",
    }
    text_df = with_settings(spark, settings).read.text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    is_header = (position_in_partition() + col("_metadata.file_block_start")) == 0
    num_tasks = math.ceil(FileSystemClient(spark).size(path) / _BYTES_PER_TASK)
    return (
        text_df.select(
            col("_metadata.file_path").alias("file"),
            strip_carriage_return(col("value")).alias("line_text"),
            is_header.alias("is_header"),
        )
        .filter(~col("is_header") & (col("line_text") != ""))
        .drop("is_header")
        .coalesce(max(num_tasks, spark.sparkContext.defaultParallelism))
    )


def _source_file_name(file_path: Column, feed_path: str) -> Column:
    """Return the path segment just below `feed_path`, or the file name for a single-file feed."""
    depth = len([segment for segment in feed_path.split("/") if segment])
    return element_at(F.slice(split(file_path, "/+"), 1, depth + 1), -1)


@dataclass(frozen=True)
class ParsedFeed:
    """A validated feed, staged as typed `rows` and invalid `rejects`."""

    rows: DataFrame
    rows_folder: str
    row_count: int
    rejects: DataFrame
    rejects_folder: str
    reject_count: int

    def file_with_more_rejects_than(self, limit: int) -> str | None:
        """Return the name of a source file with more than `limit` rejected lines, or None."""
        if self.reject_count <= limit:
            return None
        reject_counts_df = self.rejects.groupBy("file").count()
        return (
            reject_counts_df.filter(col("count") > limit).agg(F.min("file")).first()[0]
        )


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    staging_path: str | None = None,
    labels: Mapping[str, str] | None = None,
) -> ParsedFeed:
    """Parse a feed in a single pass, writing accepted and rejected lines under `staging_path`.

    `path` is a single file or a folder of source files. A large source file may itself be a
    folder of part files, each starting with a header line. Rejected records contain the constant
    columns in `labels`, plus `file`, `line_text` and `reason`.
    """
    fs = FileSystemClient(spark)
    staging_path = staging_path or scratch_folder(spark, "feed")
    is_rejected = col("reason").isNotNull()
    reject_columns = {name: lit(label) for name, label in (labels or {}).items()} | {
        "file": _source_file_name(col("file"), fs.qualified(path)),
        "line_text": col("line_text"),
        "reason": col("reason"),
    }
    parsed_df = parse_lines(_read_data_lines(spark, path), schema).select(
        *schema.names,
        *(
            when(is_rejected, value).alias(name)
            for name, value in reject_columns.items()
        ),
        is_rejected.alias("rejected"),
    )
    observation = Observation()
    metrics = count("*").alias("lines"), count("reason").alias("rejects")
    parsed_df.observe(observation, *metrics).write.partitionBy("rejected").parquet(
        staging_path
    )
    line_count = observation.get["lines"]
    reject_count = observation.get["rejects"]

    accepted_path = f"{staging_path}/rejected=false"
    rejected_path = f"{staging_path}/rejected=true"
    fs.make_folder(accepted_path)
    fs.make_folder(rejected_path)
    return ParsedFeed(
        rows=spark.read.schema(schema).parquet(accepted_path),
        rows_folder=accepted_path,
        row_count=line_count - reject_count,
        rejects=spark.read.schema(parsed_df.select(*reject_columns).schema).parquet(
            rejected_path
        ),
        rejects_folder=rejected_path,
        reject_count=reject_count,
    )
