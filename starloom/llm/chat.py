"""Format conversations as training text with a loss mask, using only Spark expressions.

The chat template is

    <turn>user<text>Hello<more>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

Adjacent turns with the same role are merged into one block, separated by `<more>`. Any of the four
markers in a text or role is escaped with a backslash after its `<`; an already escaped marker gets
another backslash. This prevents turn injection and keeps the encoding reversible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    flatten,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from starloom.llm.documents import bind
from starloom.operators.joins import lookup, measure
from starloom.operators.ordering import add_surrogate_key

OPEN = "<turn>"
TEXT = "<text>"
MORE = "<more>"
CLOSE = "</turn>\n"

_MARKER_LOOKAHEAD = r"(?=\\*(?:turn|text|more|/turn)>)"
_EMPTY_BLOCKS = "cast(array() as array<struct<role:string,texts:array<string>>>)"
_EMPTY_SPANS = "cast(array() as array<struct<start:long,end:long>>)"
_INITIAL_SPAN_STATE = f"named_struct('at', 0L, 'spans', {_EMPTY_SPANS})"


def escape(text: Column) -> Column:
    """Escape chat template markers in the text."""
    return regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Unescape chat template markers; inverse of `escape`."""
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, `n_turns`, `n_blocks`, the `formatted` text and its `loss_spans`:
    the code point range [`start`, `end`) of each text whose role is in `loss_roles`. Each
    conversation produces one row, part 0, unless it has more than `turns_per_part` turns. Longer
    ones are split so that no task holds more than one part at a time. Concatenating the parts in
    order gives the full conversation. A part that continues an earlier part's block starts with
    `<more>`, has that block's role as `continued_role`, and excludes that block from `n_blocks`.

    Turns are ordered by `turn` with nulls last, and ties are broken by role and text. Duplicate
    rows are kept as separate turns. A null role or text becomes an empty string, and rows with a
    null `conv_id` form one conversation. Texts are never truncated. Other columns are ignored, and
    empty input produces an empty DataFrame.
    """
    content = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    entry = struct(col("turn").isNull().alias("unnumbered"), "turn", *content)
    parts = _split_conversations(
        turns.select("conv_id", entry.alias("entry")), turns_per_part
    )
    is_continuation = col("continued_role").isNotNull()
    blocks = _add_headers_and_footers(col("merged"), is_continuation, col("left_open"))
    return parts.withColumn("merged", _merge_adjacent_turns(col("entries"))).select(
        *("conv_id", "part"),
        size("entries").cast("long").alias("n_turns"),
        (size("merged") - is_continuation.cast("long")).alias("n_blocks"),
        array_join(transform(blocks, _render_block), "").alias("formatted"),
        _compute_loss_spans(blocks, loss_roles).alias("loss_spans"),
        "continued_role",
    )


def _split_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect the sorted `entries` of each part, splitting long conversations with a range sort.

    Boundary turns are replicated to the adjacent part to determine each part's `continued_role`
    and whether its last block is `left_open`.
    """

    def collect_sorted(entry: Column) -> Column:
        return sort_array(collect_list(entry)).alias("entries")

    def group_as_single_part(df: DataFrame) -> DataFrame:
        part_defaults = {
            "part": lit(0).cast("long"),
            "continued_role": lit(None).cast("string"),
            "left_open": lit(False),
        }
        return (
            df.groupBy("conv_id")
            .agg(collect_sorted(col("entry")))
            .withColumns(part_defaults)
        )

    turns = turns.withColumn("key", struct("conv_id"))
    turn_counts = turns.groupBy("key").count()
    long_conv_keys = measure(
        turn_counts.filter(col("count") > turns_per_part).select("key")
    )
    if not long_conv_keys.row_count:
        return group_as_single_part(turns)
    short_conv_turns, long_conv_turns = (
        lookup(turns, long_conv_keys, "key", how) for how in ("left_anti", "left_semi")
    )
    numbered = add_surrogate_key(long_conv_turns, "place", ["conv_id", "entry"])
    start_positions = numbered.groupBy("key").agg(F.min("place").alias("start"))
    prev_turn_part, turn_part, next_turn_part = (
        expr(f"(place - start + {shift}) div {turns_per_part}") for shift in (-1, 0, 1)
    )
    part = col("part")
    role = col("entry.role")
    roles = col("entries.role")
    split_parts = (
        lookup(numbered, start_positions, "key")
        .withColumn("part", explode(sequence(prev_turn_part, next_turn_part)))
        .groupBy("conv_id", "part")
        .agg(
            collect_sorted(when(turn_part == part, col("entry"))),
            F.max(when(turn_part < part, role)).alias("before"),
            F.max(when(turn_part > part, role)).alias("after"),
        )
        .filter(size("entries") > 0)
        .withColumn("continued_role", when(col("before") == roles[0], col("before")))
        .withColumn("left_open", col("after").eqNullSafe(element_at(roles, -1)))
    )
    return group_as_single_part(short_conv_turns).unionByName(
        split_parts.drop("before", "after")
    )


def _merge_adjacent_turns(entries: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of a role and its escaped texts."""

    def append_turn(blocks: Column, entry: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        text = escape(entry["text"])
        extended_block = last_block.withField(
            "texts", array_append(last_block["texts"], text)
        )
        new_block = struct(entry["role"].alias("role"), array(text).alias("texts"))
        return when(
            last_block["role"] == entry["role"],
            array_append(F.slice(blocks, 1, size(blocks) - 1), extended_block),
        ).otherwise(array_append(blocks, new_block))

    return aggregate(entries, expr(_EMPTY_BLOCKS), append_turn)


def _format_header(role: Column) -> Column:
    return concat(lit(OPEN), escape(role), lit(TEXT))


def _add_headers_and_footers(
    blocks: Column, is_continuation: Column, left_open: Column
) -> Column:
    """Add `header` and `footer` fields to each block of a part."""

    def add_delimiters(block: Column, index: Column) -> Column:
        header = when(is_continuation & (index == 0), MORE).otherwise(
            _format_header(block["role"])
        )
        footer = when(left_open & (index == size(blocks) - 1), "").otherwise(CLOSE)
        return block.withField("header", header).withField("footer", footer)

    return transform(blocks, add_delimiters)


def _render_block(block: Column) -> Column:
    return concat(block["header"], array_join(block["texts"], MORE), block["footer"])


def _compute_loss_spans(blocks: Column, loss_roles: Sequence[str]) -> Column:
    def measure_block(block: Column) -> Column:
        def measure_turn(text: Column, index: Column) -> Column:
            is_last = index == size(block["texts"]) - 1
            return struct(
                when(index == 0, F.length(block["header"]))
                .otherwise(0)
                .alias("before"),
                F.length(text).alias("own"),
                when(is_last, F.length(block["footer"]))
                .otherwise(len(MORE))
                .alias("after"),
                block["role"].isin(list(loss_roles)).alias("trained"),
            )

        return transform(block["texts"], measure_turn)

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + turn["before"]
        span = struct(start.alias("start"), (start + turn["own"]).alias("end"))
        spans = when(turn["trained"], array_append(acc["spans"], span))
        next_offset = span["end"] + turn["after"]
        return struct(
            next_offset.alias("at"), spans.otherwise(acc["spans"]).alias("spans")
        )

    turn_lengths = flatten(transform(blocks, measure_block))
    return aggregate(turn_lengths, expr(_INITIAL_SPAN_STATE), accumulate_spans)["spans"]


def parse_turns(formatted: Column, continued_role: Column | None = None) -> Column:
    """Parse formatted text into the `role` and `text` of each turn, including merged turns.

    A part that starts inside a block requires its `continued_role` and raises an error without it.
    """

    def parse_block(role_and_body: Column) -> Column:
        role = unescape(role_and_body[0]).alias("role")
        texts = split(role_and_body[1], MORE)
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    missing_role_error = raise_error(
        "a part that starts inside a block needs its continued_role"
    )
    header = _format_header(
        coalesce(lit(continued_role).cast("string"), missing_role_error)
    )
    with_header = concat(header, substr(formatted, lit(len(MORE) + 1)))
    normalized = when(formatted.startswith(MORE), with_header).otherwise(formatted)
    blocks = regexp_extract_all(normalized, lit(rf"(?s){OPEN}(.*?)(?:{CLOSE}|\z)"), 1)
    return flatten(
        transform(blocks, lambda block: bind(split(block, TEXT), parse_block))
    )


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""

    def extract_span(span: Column) -> Column:
        start = span["start"] + 1
        length = span["end"] - span["start"]
        return unescape(substr(formatted, start.cast("int"), length.cast("int")))

    return transform(loss_spans, extract_span)
