"""Stateful streaming utilities: cross-batch deduplication and merge-on-read tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, expr, lit

from starloom.operators.totals import aggregate_by
from starloom.sources.tables import Table

_FIRST_BATCH = "first_batch"

# A batch with more distinct periods than this skips pruning and is compared with the full history.
_MAX_LISTED_PERIODS = 10_000


def _prune_to_matching_periods(
    history_df: DataFrame, rows: DataFrame, period_col: str
) -> DataFrame:
    """Filter `history_df` to the periods in `rows`, or return it as is if there are too many."""
    periods_df = rows.select(period_col).distinct().limit(_MAX_LISTED_PERIODS + 1)
    periods = [value for (value,) in periods_df.collect()]
    if len(periods) > _MAX_LISTED_PERIODS:
        return history_df
    periods_sql = (
        ", ".join(str(value) for value in periods if value is not None) or "NULL"
    )
    matches_period = expr(f"`{period_col}` IN ({periods_sql})")
    return history_df.filter(
        matches_period | (col(period_col).isNull() & lit(None in periods))
    )


def deduplicate_batch(
    rows: DataFrame, batch: int, seen: Table, period_col: str
) -> DataFrame:
    """Return a batch's distinct rows not seen in earlier batches; retries return the same rows.

    New rows are appended to `seen`. Full rows are compared with a group-by, which is much faster
    than a state store read and write per row. Rows are clustered by `period_col`, an integer
    column such as a day number, so a batch can skip files that contain none of its periods.
    """
    if batch and not seen.exists():
        raise FileNotFoundError(
            f"{seen.path} lacks the earlier batches; start in a new folder"
        )

    def filter_new_rows(flagged_df: DataFrame) -> DataFrame:
        grouped_df = flagged_df.groupBy(rows.columns).agg(
            bool_and("_is_new").alias("_is_new")
        )
        return grouped_df.filter("_is_new").drop("_is_new")

    if not seen.has_taken(batch):
        flagged_df = rows.withColumn("_is_new", lit(True))
        if seen.exists():
            history_df = _prune_to_matching_periods(
                seen.read().select(rows.columns), rows, period_col
            )
            flagged_df = flagged_df.union(history_df.withColumn("_is_new", lit(False)))
        new_df = aggregate_by(flagged_df, [period_col], filter_new_rows)
        seen.append(new_df.withColumn(_FIRST_BATCH, lit(batch).cast("long")), batch)
    return seen.read().filter(col(_FIRST_BATCH) == batch).drop(_FIRST_BATCH)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table with one current row per key, where each batch writes only its changed rows.

    Each batch is appended as a separate delta, and `combine` merges any number of deltas into one
    row per key. A batch that would exceed `max_parts` compacts all deltas into one.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]
    max_parts: int = 50

    def upsert(self, changes_df: DataFrame, batch: int) -> None:
        """Upsert a batch of changes; an already committed batch leaves the table unchanged."""
        if self.table.has_taken(batch):
            # Force evaluation: the streaming state only advances when the batch is computed.
            changes_df.write.format("noop").mode("append").save()
        elif len(self.table.folders()) < self.max_parts:
            self.table.append(changes_df, batch)
        else:
            self.table.replace(
                self.combine(changes_df.unionByName(self.table.read())), batch
            )

    def read(self) -> DataFrame:
        """Merge the stored deltas and return the current row for each key."""
        return self.combine(self.table.read())
