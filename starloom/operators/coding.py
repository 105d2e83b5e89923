"""Dictionary encoding for dimensions: string columns are encoded for a join and decoded after."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct, when

from starloom.operators.joins import Measured, lookup, measure


@dataclass(frozen=True)
class CodedDimension:
    """A dictionary-encoded dimension. Left-join `slim` on `key`, then pass the result to `decoded`.

    If the dimension is too large to broadcast, each distinct combination of its string values is
    stored in `texts` and replaced by a `code`. The encoded table may be small enough to broadcast,
    and otherwise shuffles less data.
    """

    key: str
    code: str
    slim: Measured
    texts: Measured | None = None

    @classmethod
    def of(cls, dimension: DataFrame, key: str) -> "CodedDimension":
        """Measure a dimension, encoding it if it cannot be broadcast but its dictionary can."""
        measured = measure(dimension)
        code_col = f"_code_of_{key}"
        string_cols = [
            name
            for name, dtype in dimension.dtypes
            if dtype == "string" and name != key
        ]
        if string_cols and not measured.fits_broadcast:
            packed = measured.rows.withColumn("_texts", struct(*string_cols)).drop(
                *string_cols
            )
            distinct_values = packed.select("_texts").distinct()
            dictionary = measure(
                distinct_values.withColumn(code_col, monotonically_increasing_id())
            )
            if dictionary.fits_broadcast:
                encoded = measure(lookup(packed, dictionary, "_texts").drop("_texts"))
                flat_dictionary = replace(
                    dictionary, rows=dictionary.rows.select(code_col, "_texts.*")
                )
                return cls(key, code_col, encoded, flat_dictionary)
        return cls(
            key,
            code_col,
            replace(measured, rows=measured.rows.withColumn(code_col, lit(0))),
        )

    def decoded(self, joined: DataFrame) -> DataFrame:
        """Decode the strings. Unmatched rows get a null key, like their other dimension columns."""
        if self.texts is not None:
            joined = lookup(joined, self.texts, self.code)
        matched_key = when(col(self.code).isNotNull(), col(self.key))
        return joined.withColumn(self.key, matched_key).drop(self.code)
