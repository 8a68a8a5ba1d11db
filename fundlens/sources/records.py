"""Split CSV files into records, using the same grammar regardless of file size.

A quote opens a quoted field only at the start of a field; elsewhere it is literal, such as an inch
mark. A quoted field must close immediately before a comma or a line ending (LF, CRLF or CR).

The grammar is applied to *chunks*: spans of text that start and end outside quotes. A small file is
one chunk. A large file is read as lines, in parallel blocks. Each line is a transition between two
states, outside and inside quotes, and composing the transitions gives each block's initial state.
Only the lines of multiline records then need to be reassembled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.sources.scratch import materialise, release

# A quote left open for more lines than this is treated as a stray quote and fails the read.
MAX_LINES_PER_RECORD = 100_000

_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"|(?!")[^,\r\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_RECORD_OR_BAD_LINE = (
    rf"(?:\A\x{{feff}})?+(?:[ \t]*+[\r\n])*+({_RECORD}(?![^\r\n])|[^\r\n]++)"
)
_ENDS_INSIDE_QUOTES = rf"\A(?:{_FIELD}[,\r\n])*+{_OPEN_QUOTED_FIELD}\z"
_WELL_QUOTED = rf"\A\x{{feff}}?+{_FIELD}(?:[,\r\n]{_FIELD})*+\z"
_BLOCK_KEY = ["file", "block"]


def split_records(
    chunks_df: DataFrame, max_lines: int = MAX_LINES_PER_RECORD
) -> DataFrame:
    """Split each chunk's ``text`` into non-blank ``record`` rows with an ``is_header`` flag.

    ``is_first`` marks the first chunk of a file. A stray or unclosed quote fails the read.
    """
    record = F.col("record")
    matches = F.regexp_extract_all("text", F.lit(_RECORD_OR_BAD_LINE), 1)
    exceeds_max_lines = (F.octet_length(record) >= max_lines) & (
        F.regexp_count(record, F.lit(r"\r\n?|\n")) >= max_lines
    )
    is_misquoted = record.contains('"') & (
        ~record.rlike(rf"\A{_RECORD}\z") | exceeds_max_lines
    )
    return (
        chunks_df.select("is_first", F.posexplode(matches).alias("place", "record"))
        .filter(
            F.when(is_misquoted, _quote_error(record)).otherwise(
                record.rlike(r"[^ \t]")
            )
        )
        .select(record, (F.col("is_first") & (F.col("place") == 0)).alias("is_header"))
    )


def check_quotes(chunks_df: DataFrame, max_lines: int = MAX_LINES_PER_RECORD) -> None:
    """Fail now on a stray or unclosed quote. Only chunks that hold one are cut into records."""
    split_records(
        chunks_df.filter(~F.col("text").rlike(_WELL_QUOTED)), max_lines
    ).count()


def has_more_fields_than(record: Column, count: int) -> Column:
    """Return whether a record from ``split_records`` has more than ``count`` fields."""
    return record.rlike(rf"\A(?:{_FIELD},){{{count}}}+")


def chunks_from_lines(text_df: DataFrame, line_sep: str, max_lines: int) -> DataFrame:
    """Build chunks from files that were read as text with the line separator ``line_sep``.

    The lines are materialised once so that their generated IDs are stable across reads. Quote
    states are then resolved without the text column.
    """
    text = F.col("value")
    lines_df = materialise(
        text_df.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            text.alias("text"),
            text.rlike(r"[^ \t\r\n]").alias("filled"),
            text.rlike(_ENDS_INSIDE_QUOTES).alias("from_outside"),
            F.concat(F.lit('"'), text).rlike(_ENDS_INSIDE_QUOTES).alias("from_inside"),
        )
    )
    fragments_df = _record_fragments(lines_df.drop("text"), max_lines)
    record_text = F.array_join(F.sort_array(F.collect_list("piece"))["text"], line_sep)
    reassembled_df = (
        lines_df.select("serial", F.struct("block", "serial", "text").alias("piece"))
        .join(fragments_df, "serial")
        .groupBy("start")
        .agg(record_text.alias("text"), F.bool_or("is_first").alias("is_first"))
    )
    single_line_df = lines_df.join(fragments_df, "serial", "anti").select(
        "text", F.lit(False).alias("is_first")
    )
    return single_line_df.unionByName(reassembled_df.drop("start"))


def _accumulate_quote_states(
    transitions_df: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    """Replace ``from_outside`` and ``from_inside`` with the cumulative transition up to each row.

    A transition preserves, toggles or resets the quote state, so the result depends only on the
    last reset and the number of toggles since.
    """
    running_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    )
    states = {
        name: F.coalesce("set_to", F.lit(initial_state)) != flipped
        for name, initial_state in (("from_outside", False), ("from_inside", True))
    }
    return (
        transitions_df.withColumn(
            "flipped",
            F.count_if(from_outside & ~from_inside).over(running_window) % 2 == 1,
        )
        .withColumn("set_to", last_reset.over(running_window))
        .withColumns(states)
        .drop("flipped", "set_to")
    )


def _record_fragments(lines_df: DataFrame, max_lines: int) -> DataFrame:
    """Return the lines of headers and multiline records, each with its record's ``start`` ID."""
    line_states_df = _accumulate_quote_states(lines_df, _BLOCK_KEY, "serial")
    file_window = Window.partitionBy("file").orderBy("block")
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("serial")
    blocks_df = line_states_df.groupBy(*_BLOCK_KEY).agg(
        *(
            F.max_by(name, "serial").alias(name)
            for name in ("from_outside", "from_inside")
        ),
        F.min(F.when(F.col("filled"), F.col("serial"))).alias("header"),
    )
    initial_states_df = _accumulate_quote_states(blocks_df, ["file"], "block").select(
        *_BLOCK_KEY,
        F.lag("from_outside", default=False).over(file_window).alias("entry"),
        F.first("header", ignorenulls=True).over(file_window).alias("header"),
    )
    ends_in_quotes = F.when(F.col("entry"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    block_fragments_df = materialise(
        line_states_df.join(initial_states_df, _BLOCK_KEY)
        .withColumn(
            "before", F.coalesce(F.lag(ends_in_quotes).over(block_window), "entry")
        )
        .withColumn("is_first", F.col("serial").eqNullSafe(F.col("header")))
        .filter(F.col("before") | ends_in_quotes | F.col("is_first"))
        .withColumn(
            "start", F.max(F.when(~F.col("before"), F.col("serial"))).over(block_window)
        )
        .select(*_BLOCK_KEY, "serial", "start", "is_first")
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_starts_df = (
        block_fragments_df.groupBy(*_BLOCK_KEY)
        .agg(F.max("start").alias("start"))
        .select(
            *_BLOCK_KEY,
            F.last("start", ignorenulls=True).over(preceding_window).alias("carried"),
        )
    )
    start = F.coalesce("start", "carried").alias("start")
    fragments_df = materialise(
        block_fragments_df.join(previous_starts_df, _BLOCK_KEY).select(
            "file", "serial", start, "is_first"
        )
    )
    release(block_fragments_df)
    oversized_df = (
        fragments_df.groupBy("file", "start").count().filter(F.col("count") > max_lines)
    )
    oversized_df.select(_quote_error(F.col("file"))).head()
    return fragments_df.drop("file")


def _quote_error(context: Column) -> Column:
    excerpt = F.left(context, F.lit(500))
    return F.raise_error(F.concat(F.lit("A stray or unclosed quote in: "), excerpt))
