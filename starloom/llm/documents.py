"""Shared operator helpers for identifying documents and adding result columns.

A document table has an integer `doc_id` and a string `text`. Both are nullable and ids need not be
unique, so they form a composite key: rows with the same id and text are one document. Documents
are ordered by id with nulls last, then by a hash of their text.

Other columns are never read. They pass through unless an output column has the same name.
"""

import pickle
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starloom.llm.arrays import lengths_to_offsets, mark_run_starts
from starloom.operators.joins import lookup
from starloom.operators.skew import has_hot_key

# Approximate bytes of text a task processes at a time; its arrays use about 20x as much memory.
SLICE_BYTES = 2 * 1024 * 1024

_MAX_ID = 2**63 - 1


def document_key() -> Column:
    """Return the null-free `doc` struct used as the document join and sort key."""
    doc_id = col("doc_id").cast("long")
    return struct(
        coalesce(doc_id, lit(_MAX_ID)).alias("id"),
        xxhash64(doc_id.isNull(), "text").alias("tag"),
    ).alias("doc")


def unique_column_name(df: DataFrame, prefix: str = "work") -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"_{prefix}_{n}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a column, replacing any column with the same name."""
    temp_col = unique_column_name(df)
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Pack each row of `docs` into a `row` struct and join to `findings` on the document key.

    Only heavily duplicated rows can create a hot key, so checking `doc_id` is enough to detect skew.
    """
    packed = docs.select(struct("*").alias("row"), document_key())
    if has_hot_key(docs, ["doc_id"]):
        return lookup(packed, findings, "doc", how)
    return packed.join(findings, "doc", how)


def apply_findings(
    docs: DataFrame, findings: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Add the fields of `transform(finding)` to each row.

    `findings` has the document key and one value column. Unmatched documents get a null finding.
    """
    finding_col = unique_column_name(docs)
    joined = join_findings(docs, findings.toDF("doc", finding_col), "left").select(
        "row.*", finding_col
    )
    return with_struct_fields(joined, transform(col(finding_col))).drop(finding_col)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a batch at text boundaries into slices of at most `slice_bytes` plus one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(mark_run_starts(starts // slice_bytes))[1:].tolist()
    return [slice(*bounds) for bounds in pairwise([0, *split_points, len(texts)])]


def make_text_udf(
    func: Callable[..., pa.Array | list],
    return_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column and any extra columns.

    Only these columns leave the JVM. The UDF is marked nondeterministic so that Spark does not
    evaluate it once for a filter and again for the output.
    """
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        parts = (
            func(*(column[row_slice] for column in columns))
            for row_slice in text_slices(columns[0], slice_bytes)
        )
        return pa.concat_arrays([pa.array(part, arrow_type) for part in parts])

    return arrow_udf(process_batch, result_type).asNondeterministic()


@dataclass(frozen=True)
class _PickleByValue:
    """Wrapper that unpickles as `value`, even where the value's class cannot be imported."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size, including its methods, once to each Python worker."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def uniform(*values: Column | str) -> Column:
    """Hash the values to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(array(value), lambda bound: body(bound))[0]
