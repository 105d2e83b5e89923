"""Exact edit-distance self-join that avoids comparing all pairs within a block.

Two strings form a candidate pair only if they share a signature. Two schemes guarantee that
similar strings do:

* Segments (Li, Deng, Wang and Feng, 2011). When a string is split into k + 1 segments, any k edits
  leave at least one unchanged. This needs few signatures, but a common segment, such as a popular
  first name, produces a large bucket.
* Deletions (Bocek, Hunt and Stiller, 2007). Two strings k edits apart become equal when at most k
  characters are deleted from each. This needs many signatures, but only near matches share one.

Segment signatures are used first. Strings in oversized buckets fall back to deletion signatures.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    xxhash64,
)

from starloom.operators.joins import (
    Dimension,
    lookup,
    measure,
    measure_with_duplicate_keys,
)
from starloom.operators.lineage import checkpoint

# When more strings than this share a segment, matching them by deletion signatures is cheaper.
MAX_BUCKET_SIZE = 200


def find_similar_pairs(
    df: DataFrame,
    id_col: str,
    block_col: str,
    text_col: str,
    max_edits: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find all row pairs with the same `block_col` whose `text_col` is within `max_edits` edits.

    Returns the lower and higher id, suffixed `_a` and `_b`, the blocking key and the edit
    `distance` in code points. Ids must be unique. Rows with a null id, blocking key or text are
    dropped.
    """
    records = measure(
        df.select(block_col, text_col, id_col).dropna().toDF("block", "text", "id")
    )
    text_counts_df = checkpoint(records.rows.groupBy("block", "text").count())
    exact_matches_df = text_counts_df.filter(col("count") > 1).select(
        "block", "text", "text", lit(0)
    )
    pairs_df = checkpoint(
        _find_similar_texts(
            text_counts_df.drop("count"), max_edits, max_bucket_size
        ).union(exact_matches_df)
    )
    id_lookup = measure_with_duplicate_keys(records, ["block", "text"])
    for side in ("a", "b"):
        side_lookup = id_lookup.renamed("block", f"text_{side}", f"id_{side}")
        pairs_df = lookup(pairs_df, side_lookup, ["block", f"text_{side}"], "inner")
    return pairs_df.filter((col("distance") > 0) | (col("id_a") < col("id_b"))).select(
        least("id_a", "id_b").alias(f"{id_col}_a"),
        greatest("id_a", "id_b").alias(f"{id_col}_b"),
        col("block").alias(block_col),
        "distance",
    )


def _find_similar_texts(
    texts_df: DataFrame, max_edits: int, max_bucket_size: int
) -> DataFrame:
    segments = range(max_edits + 1)
    index_specs = [[segment, 0, 0] for segment in segments]
    # Positions where a segment of a string `length_diff` characters shorter can occur in the probe.
    probe_specs = [
        [segment, length_diff, shift]
        for length_diff in segments
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    index = measure(_segment_signatures(texts_df, index_specs, max_edits))
    probes_df = _segment_signatures(texts_df, probe_specs, max_edits)
    bucket_sizes_df = index.rows.groupBy("signature").count()
    oversized_buckets = measure(
        bucket_sizes_df.filter(col("count") > max_bucket_size).select("signature")
    )
    if not oversized_buckets.row_count:
        return _verify_candidate_pairs(probes_df, index, max_edits).distinct()

    fallback_df = (
        lookup(probes_df, oversized_buckets, "signature", "left_semi")
        .drop("signature")
        .distinct()
    )
    deletion_index = measure(_deletion_signatures(fallback_df, max_edits))
    small_bucket_dfs = (
        lookup(side_df, oversized_buckets, "signature", "left_anti")
        for side_df in (probes_df, index.rows)
    )
    return (
        _verify_candidate_pairs(*small_bucket_dfs, max_edits)
        .union(_verify_candidate_pairs(deletion_index.rows, deletion_index, max_edits))
        .distinct()
    )


def _segment_signatures(
    texts_df: DataFrame, segment_specs: list[list[int]], max_edits: int
) -> DataFrame:
    """Generate one signature per string and [segment, length_diff, shift] spec."""
    segment, length_diff, shift = (col("cut")[n] for n in range(3))
    length = F.length("text") - length_diff
    start, end = (
        (length * n / (max_edits + 1)).cast("int") for n in (segment, segment + 1)
    )
    substring = substr("text", start + shift + 1, end - start)
    return texts_df.withColumn("cut", explode(lit(segment_specs))).select(
        "block",
        "text",
        xxhash64("block", length, segment, substring).alias("signature"),
    )


def _deletion_signatures(texts_df: DataFrame, max_edits: int) -> DataFrame:
    variant, position = col("rest"), col("at")
    variants_df = texts_df.withColumns({"rest": col("text"), "at": lit(1)})
    for _ in range(max_edits):
        # Deleting one position past the end is a no-op, which covers variants with fewer edits.
        variants_df = variants_df.withColumn(
            "at", explode(sequence(position, F.length(variant) + 1))
        )
        variants_df = variants_df.withColumn(
            "rest", overlay(variant, lit(""), position, 1)
        )
    return variants_df.select(
        "block", "text", xxhash64("block", variant).alias("signature")
    )


def _verify_candidate_pairs(
    probes_df: DataFrame, index: Dimension, max_edits: int
) -> DataFrame:
    renamed_index = measure(index).renamed("block", "other", "signature")
    candidates_df = lookup(probes_df, renamed_index, ["block", "signature"], "inner")
    return (
        candidates_df.filter(col("text") != col("other"))
        .select(
            "block",
            least("text", "other").alias("text_a"),
            greatest("text", "other").alias("text_b"),
            levenshtein("text", "other").alias("distance"),
        )
        .filter(col("distance") <= max_edits)
    )
