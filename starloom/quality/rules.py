"""Generic data quality rules. Each returns `Findings`; a check passes when they are empty."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from starloom.functions.amounts import total
from starloom.functions.text import is_padded
from starloom.operators.joins import ForeignKey, orphans


@dataclass(frozen=True, eq=False)
class Findings:
    """The rows of `table` that match the `flagged` predicate, or all rows if it is None.

    The table and predicate are stored separately so that rules on the same table share one scan.
    For a pre-aggregated table, `weight` names the column that holds the source row count.
    """

    table: DataFrame
    flagged: Column | None = None
    shown: Sequence[Column | str] = ("*",)
    weight: str | None = None

    @property
    def rows(self) -> DataFrame:
        """The rows that violate the rule."""
        flagged_df = (
            self.table if self.flagged is None else self.table.filter(self.flagged)
        )
        return flagged_df.select(*self.shown)

    @property
    def row_count(self) -> Column:
        """An aggregate expression over `table` that counts the violating rows."""
        condition = lit(True) if self.flagged is None else self.flagged
        return (
            total(when(condition, col(self.weight)))
            if self.weight
            else count_if(condition)
        )

    def showing(self, *columns: Column | str) -> "Findings":
        """Return a copy of these findings with the given output columns."""
        return replace(self, shown=columns)


def find_key_violations(df: DataFrame, key: str) -> Findings:
    """Find null or duplicate key values, with their row counts in `occurences`."""
    counts_df = df.groupBy(key).agg(count("*").alias("occurences"))
    return Findings(counts_df, col(key).isNull() | (col("occurences") > 1))


def find_null_values(df: DataFrame, column: str) -> Findings:
    """Find rows where `column` is null."""
    return Findings(df, col(column).isNull(), [column])


def find_orphan_rows(df: DataFrame, parent_df: DataFrame, key: str) -> Findings:
    """Find rows whose non-null `key` has no match in `parent_df`."""
    non_null_df = df.dropna(subset=key)
    return Findings(
        orphans(non_null_df, col(key), parent_df, col(key), null_aware=False)
    )


def find_foreign_key_violations(
    df: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> tuple[DataFrame, list[Findings]]:
    """Return a DataFrame whose scan other rules can share, and the orphan rows per foreign key.

    Keys small enough to broadcast are checked in that scan. The rest each need their own shuffle.
    """
    flag_columns = {
        i: f"_orphan_{i}"
        for i, fk in enumerate(foreign_keys)
        if fk.known.fits_broadcast
    }
    shared_df = df
    for i, flag_column in flag_columns.items():
        shared_df = foreign_keys[i].flagged(shared_df, flag_column)
    return shared_df, [
        (
            Findings(shared_df, col(flag_columns[i]), df.columns)
            if i in flag_columns
            else Findings(fk.orphans(df))
        )
        for i, fk in enumerate(foreign_keys)
    ]


def find_untrimmed_values(df: DataFrame, column: str) -> Findings:
    """Find values with a leading or trailing space."""
    return Findings(df, is_padded(col(column)), [column])


def out_of_range(
    df: DataFrame,
    column: str,
    low: Any = None,
    high: Any = None,
    flag_null: bool = False,
) -> Findings:
    """Find values below `low` or above `high`. Both bounds are optional and inclusive."""
    value = col(column)
    condition = value.isNull() if flag_null else lit(False)
    if low is not None:
        condition |= value < lit(low)
    if high is not None:
        condition |= value > lit(high)
    return Findings(df, condition, [column])


def find_out_of_order_rows(
    df: DataFrame, earlier_column: str, later_columns: Sequence[str]
) -> Findings:
    """Find rows where `earlier_column` exceeds any of `later_columns`, ignoring nulls."""
    condition = lit(False)
    for column in later_columns:
        condition |= col(earlier_column) > col(column)
    return Findings(df, condition, [earlier_column, *later_columns])


def find_malformed_int_dates(df: DataFrame, column: str) -> Findings:
    """Find yyyymmdd values that are not positive eight-digit integers."""
    return out_of_range(df, column, low=10_000_000, high=99_999_999)


def distinct_values(df: DataFrame, *columns: str) -> Findings:
    """Profile the distinct values or combinations of `columns`, by exact match, including nulls."""
    return Findings(df.select(*columns).distinct())


def preview(df: DataFrame, num_rows: int = 5, order_by: Sequence[str] = ()) -> Findings:
    """Profile the first `num_rows` rows, sorted by `order_by` if given, otherwise in read order."""
    return Findings((df.orderBy(*order_by) if order_by else df).limit(num_rows))
