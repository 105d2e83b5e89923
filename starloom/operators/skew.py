"""Hot key detection from a small sample, and salting of skewed joins.

Sampling only affects how work is distributed across tasks, never which rows are returned.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom.operators.lineage import checkpoint_with_metrics
from starloom.session import rows_per_task, shuffle_partitions

# Hot keys are hashed into this many slots to bound the broadcast size regardless of key count.
SLOTS = 2**20

# Expected number of sampled rows for a key with exactly enough rows to fill one task.
_SAMPLED_PER_TASK = 100

# A few salt buckets per shuffle partition are enough to balance a hot key. More would only
# replicate the matching rows on the other side of the join.
_SLICES_PER_PARTITION = 4


def _sample(df: DataFrame, *columns: str | Column) -> tuple[DataFrame, float]:
    """Return a sample of `columns` and the sampled row count that corresponds to a full task."""
    task_row_limit = rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLED_PER_TASK / task_row_limit)
    return df.select(*columns).sample(fraction, seed=0), fraction * task_row_limit


def _hash(keys: StructType) -> Column:
    """Hash the join key, casting first so that sides with different integer types hash equally."""
    return xxhash64(
        *(col(key.name).try_cast(key.dataType) for key in keys.toNullable())
    )


def _slot(key_hash: Column) -> Column:
    return pmod(key_hash, lit(SLOTS))


def _estimate_hot_keys(df: DataFrame, key_schemas: Sequence[StructType]) -> DataFrame:
    """Estimate, per join, which keys exceed one task's row limit and how many `tasks` each needs.

    A key is flagged `bunched` if it exceeds the limit within a single input partition.
    """
    key_cols = dict.fromkeys(name for keys in key_schemas for name in keys.names)
    sample_df, threshold = _sample(df, *key_cols, spark_partition_id().alias("_origin"))
    max_tasks = _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    task_count = least(ceil(F.sum("_sampled") / threshold), lit(max_tasks))
    has_input_skew = F.max("_sampled") > threshold
    return (
        sample_df.select(
            posexplode(array(*map(_hash, key_schemas))).alias("_join", "_hash"),
            "_origin",
        )
        .groupBy("_join", "_hash", "_origin")
        .agg(count("*").alias("_sampled"))
        .groupBy("_join", "_hash")
        .agg(task_count.cast("int").alias("tasks"), has_input_skew.alias("bunched"))
        .filter(col("tasks") > 1)
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a window partitioned by `keys` would overload a task."""
    sample_df, threshold = _sample(df, *keys)
    counts_df = sample_df.groupBy(*keys).agg(count("*").alias("_sampled"))
    return not counts_df.filter(col("_sampled") > threshold).isEmpty()


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts for a table's hot keys. Keys sharing a hot key's slot are also salted."""

    SALT: ClassVar[str] = "_salt"

    keys: StructType
    slices: DataFrame
    bunched: bool

    def _with_slices(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_slot", _slot(_hash(self.keys)))
        return hashed_df.join(broadcast(self.slices), "_slot", "left").fillna(
            1, "_slices"
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those whose keys need no salting and those with hot keys."""
        annotated_df = self._with_slices(rows)
        is_hot = col("_slices") > 1
        return annotated_df.filter(~is_hot).select(rows.columns), annotated_df.filter(
            is_hot
        ).select(rows.columns)

    def sliced(self, fact_df: DataFrame) -> DataFrame:
        """Add a `SALT` column that assigns each row to one of its key's salt buckets.

        Salts must be stable across task retries, even if the row order changes. They are derived
        from the input partition id or, if `bunched`, from the row's position in the sorted partition.
        """
        columns = fact_df.columns
        salt_source = spark_partition_id()
        if self.bunched:
            # Sort by double columns last: floating-point sums may differ slightly between attempts.
            sorted_dtypes = sorted(
                fact_df.dtypes, key=lambda column: column[1] == "double"
            )
            fact_df = fact_df.sortWithinPartitions(*(name for name, _ in sorted_dtypes))
            salt_source = xxhash64(monotonically_increasing_id())
        annotated_df = self._with_slices(fact_df.withColumn("_deal", salt_source))
        return annotated_df.select(
            *columns, pmod("_deal", "_slices").cast("int").alias(self.SALT)
        )

    def copied(self, dimension_df: DataFrame) -> DataFrame:
        """Replicate each row once per `SALT` value of its key."""
        salts = explode(sequence(lit(0), col("_slices") - 1))
        return self._with_slices(dimension_df).select(
            *dimension_df.columns, salts.alias(self.SALT)
        )


def find_hot_keys(
    df: DataFrame, keys_per_join: Sequence[Sequence[str]]
) -> list[HotKeys | None]:
    """Return the `HotKeys` needed to salt each join of `df`, or None for a join with no hot keys.

    `df` is scanned once, regardless of the number of joins.
    """
    key_schemas = [df.select(*keys).schema for keys in keys_per_join]
    join_filters = [col("_join") == index for index in range(len(keys_per_join))]
    slots_df, metrics = checkpoint_with_metrics(
        _estimate_hot_keys(df, key_schemas)
        .groupBy("_join", _slot(col("_hash")).alias("_slot"))
        .agg(F.max("tasks").alias("_slices"), bool_or("bunched").alias("bunched")),
        # Null for a join without a hot key.
        bunched=array(
            *(
                bool_or(when(join_filter, col("bunched")))
                for join_filter in join_filters
            )
        ),
    )
    salt_count_dfs = (
        slots_df.filter(join_filter).select("_slot", "_slices")
        for join_filter in join_filters
    )
    return [
        None if has_input_skew is None else HotKeys(keys, salt_count_df, has_input_skew)
        for keys, salt_count_df, has_input_skew in zip(
            key_schemas, salt_count_dfs, metrics["bunched"], strict=True
        )
    ]
