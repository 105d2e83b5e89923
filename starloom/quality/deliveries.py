"""Change and drift detection between consecutive deliveries of CSV files."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    get,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    split,
    sqrt,
    trim,
    try_divide,
    try_element_at,
    upper,
    when,
)

from starloom import schemas
from starloom.functions.text import empty_to_null
from starloom.operators.joins import lookup
from starloom.sources.archive import get_data_lines, list_delivery_dates
from starloom.sources.csv_feeds import (
    MAX_REJECTS_PER_FILE,
    get_accepted_lines,
    rejected_lines,
)


def _compare_line_counts(
    lines: DataFrame, key_col: str, diff_dates: Column
) -> DataFrame:
    """Count each line's occurrences in a delivery and in the baseline it is compared with.

    Every line is counted twice in one aggregation: on the "before" side for the first delivery
    in `diff_dates`, and on the "after" side for the second.
    """
    return (
        lines.select(
            "feed", key_col, posexplode(diff_dates).alias("side", "delivery_date")
        )
        .dropna(subset="delivery_date")
        .groupBy("delivery_date", "feed", key_col)
        .agg(
            count_if(col("side") == 0).alias("copies_before"),
            count_if(col("side") == 1).alias("copies_after"),
        )
    )


def find_changed_lines(archive: DataFrame) -> DataFrame:
    """Find the lines of each feed whose occurrence count differs from the previous delivery."""
    days = list_delivery_dates(archive)
    map_entries = [lit(day) for pair in pairwise(days) for day in pair]
    next_dates = create_map(*map_entries).cast("map<date,date>")
    curr = col("delivery_date")
    diff_dates = array(
        try_element_at(next_dates, curr),
        when(curr > lit(min(days, default=None)), curr),
    )
    line_counts = _compare_line_counts(get_data_lines(archive), "line_text", diff_dates)
    return line_counts.filter(col("copies_before") != col("copies_after"))


def _get_loadable_feeds(archive: DataFrame) -> DataFrame:
    """Return each delivery's feeds that are within the reject limit, with a `compared_in` array.

    The array holds the feed's next loadable delivery date and its own date (null for the first).
    """
    keys = ["delivery_date", "feed"]
    reject_counts = (
        rejected_lines(get_data_lines(archive)).groupBy(*keys, "file_no").count()
    )
    failed_files = reject_counts.filter(col("count") > MAX_REJECTS_PER_FILE)
    loadable = archive.select(keys).distinct().join(failed_files, keys, "left_anti")
    day = col("delivery_date")
    window = Window.partitionBy("feed").orderBy("delivery_date")
    after_date = when(row_number().over(window) > 1, day)
    return loadable.withColumn("compared_in", array(lead(day).over(window), after_date))


def find_changed_keys(archive: DataFrame) -> DataFrame:
    """Find the business keys that each delivery inserts, updates or deletes.

    The sources send full extracts, so this derives the change data for an incremental load. It
    compares what a load would store: the typed values of accepted lines. A feed that is missing
    or exceeds the reject limit produces no changes, and its next delivery is compared with the
    last loadable one.

    A line's key is its first field, ignoring case and surrounding spaces: a customer, version or
    category id, or an order number. Lines without a key are grouped under a null key.
    """
    before = col("copies_before")
    after = col("copies_after")
    business_key = upper(empty_to_null(trim(col("content")[0]))).alias("business_key")
    action = when(F.sum(before) == 0, "inserted").when(F.sum(after) == 0, "deleted")
    keys = ["delivery_date", "feed"]
    lines = get_accepted_lines(
        lookup(get_data_lines(archive), _get_loadable_feeds(archive), keys, "inner")
    )
    return (
        _compare_line_counts(lines, "content", col("compared_in"))
        .groupBy(*keys, business_key)
        .agg(
            action.when(bool_or(before != after), "updated").alias("action"),
            F.sum(before).alias("lines_before"),
            F.sum(after).alias("lines_after"),
            F.sum(least(before, after)).alias("lines_kept"),
        )
        .dropna(subset="action")
    )


def _count_blank_fields(archive: DataFrame) -> DataFrame:
    """Count `lines` and `blanks` per delivery, feed and column.

    Lines with the wrong number of fields are excluded.
    """
    feed = col("feed")
    column_names = coalesce(
        *(
            when(feed == name, lit(schema.names))
            for name, schema in schemas.BRONZE.items()
        )
    )
    max_fields = max(map(len, schemas.BRONZE.values()))
    blanks = array(*(count_if(trim(get("fields", i)) == "") for i in range(max_fields)))
    return (
        get_data_lines(archive)
        .withColumn("fields", split("line_text", ",", max_fields + 1))
        .filter(array_size("fields") == array_size(column_names))
        .groupBy("delivery_date", feed)
        .agg(count("*").alias("lines"), blanks.alias("blanks"))
        .select("*", posexplode(column_names).alias("position", "column_name"))
        .withColumn("blanks", get("blanks", "position"))
        .select("delivery_date", feed, "column_name", "lines", "blanks")
    )


def detect_blank_field_drift(archive: DataFrame, threshold: float) -> DataFrame:
    """Compare each column's blank rate with its rate in the feed's previous delivery.

    A source that stops populating a column still loads without rejects. `z_score` is the
    two-proportion z-test statistic, and a column is flagged as `drifted` if its absolute value
    exceeds `threshold`.
    """
    window = Window.partitionBy("feed", "column_name").orderBy("delivery_date")
    lines, blanks = col("lines"), col("blanks")
    prev_lines = lag(lines).over(window)
    prev_blanks = lag(blanks).over(window)
    share = blanks / lines
    prev_share = prev_blanks / prev_lines
    pooled_share = (blanks + prev_blanks) / (lines + prev_lines)
    standard_error = sqrt(
        pooled_share * (1 - pooled_share) * (1 / lines + 1 / prev_lines)
    )
    drift_stats = _count_blank_fields(archive).withColumns(
        {
            "blank_share": share,
            "previous_share": prev_share,
            "z_score": try_divide(share - prev_share, standard_error),
        }
    )
    return drift_stats.withColumn(
        "drifted", coalesce(F.abs("z_score") > threshold, lit(False))
    )
