"""Parse provider deliveries: sets of CSV files that each have their own header.

``files_df`` has one row per file (``file_id``, ``header_line``) and ``lines_df`` one per data line
(``file_id``, ``line_no``, ``line_text``). Each header is parsed once into field positions and lines
are parsed in parallel, so a very large file is never collected into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.columns import prevent_filter_pushdown
from fundlens.functions.csv_fields import split_record, unquote
from fundlens.functions.text import NULL_MARKERS, null_if_empty, null_if_missing_word
from fundlens.operators.joins import skew_join
from fundlens.schema import DEAL_FIELDS, REQUIRED_COLUMNS
from fundlens.sources.scratch import materialise
from fundlens.sources.store import Store

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"


def read_headers(files_df: DataFrame) -> DataFrame:
    """Return each file's ordered column ``names``, ``missing`` required columns and ``schema_ok``.

    A null, empty or incorrectly quoted header yields no names.
    """
    header = null_if_empty(F.regexp_replace("header_line", r"^\x{FEFF}", ""))
    names = F.transform(split_record(F.col("header")), unquote)
    return (
        files_df.withColumn("header", header)
        .select("file_id", F.coalesce(names, F.array()).alias("names"))
        .withColumn("missing", F.array_except(F.lit(list(REQUIRED_COLUMNS)), "names"))
        .withColumn("schema_ok", F.size("missing") == 0)
    )


def check_headers(files_df: DataFrame) -> DataFrame:
    """Validate each file's header, listing missing required columns and counting unknown ones."""
    return read_headers(files_df).select(
        "file_id",
        "schema_ok",
        F.array_join("missing", ",").alias("missing_columns"),
        F.size(F.array_except("names", F.lit(list(DEAL_FIELDS)))).alias(
            "extra_columns"
        ),
    )


def _column_positions(files_df: DataFrame) -> DataFrame:
    """Return the zero-based positions of the deal fields and extra columns in each file."""
    names = F.col("names")
    positions = [F.array_position(names, name).cast("int") - 1 for name in DEAL_FIELDS]
    indexed_cols = F.transform(
        names, lambda name, index: F.struct(name.alias("name"), index.alias("at"))
    )
    extra_cols = F.filter(
        indexed_cols, lambda entry: ~F.array_contains("positions", entry["at"])
    )
    return (
        read_headers(files_df)
        .withColumns({"n_columns": F.size(names), "positions": F.array(*positions)})
        .select(
            "file_id", "schema_ok", "n_columns", "positions", extra_cols.alias("others")
        )
    )


def parse_lines(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Parse each line, adding its file's ``schema_ok``, an ``outcome`` and any reject ``reason``.

    Accepted lines also have the eight deal fields, any additional columns in ``extra_fields``, and
    ``is_short``, which is true if the line has fewer fields than its header. Empty fields and null
    markers become null. Whitespace is not trimmed.
    """
    text = F.col("line_text")
    fields = F.col("fields")
    n_columns = F.col("n_columns")
    is_blank = text.isNull() | text.rlike(r"^[ \t]*+\z")
    reject_reason = (
        F.when(n_columns.isNull(), "unknown_file")
        .when(n_columns == 0, "unreadable_header")
        .when(fields.isNull(), "bad_quoting")
        .when(F.size(fields) > n_columns, "too_many_fields")
    )

    def parse_extra_field(extra_col: Column) -> Column:
        value = unquote(F.get(fields, extra_col["at"]))
        return F.struct(
            extra_col["name"].alias("name"), _null_if_missing(value).alias("value")
        )

    unquoted_df = (
        skew_join(
            lines_df,
            _column_positions(files_df),
            ["file_id"],
            spread_by=["line_no"],
            how="left",
        )
        .withColumn("fields", prevent_filter_pushdown(split_record(text)))
        .select(
            "file_id",
            "line_no",
            "line_text",
            "schema_ok",
            F.when(is_blank, SKIPPED)
            .when(reject_reason.isNull(), ACCEPTED)
            .otherwise(REJECTED)
            .alias("outcome"),
            F.when(~is_blank, reject_reason).alias("reason"),
            (F.size(fields) < n_columns).alias("is_short"),
            *(
                unquote(F.get(fields, F.col("positions")[index])).alias(name)
                for index, name in enumerate(DEAL_FIELDS)
            ),
            F.transform("others", parse_extra_field).alias("extra_fields"),
        )
    )
    return unquoted_df.withColumns(
        {name: _null_if_missing(F.col(name)) for name in DEAL_FIELDS}
    )


def _null_if_missing(value: Column) -> Column:
    return null_if_missing_word(value, ("", *NULL_MARKERS))


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as raw deals."""
    accepted_df = parsed_df.filter(F.col("outcome") == ACCEPTED)
    return accepted_df.select("file_id", "line_no", *DEAL_FIELDS, "extra_fields")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text and reject reason."""
    rejected_df = parsed_df.filter(F.col("outcome") == REJECTED)
    return rejected_df.select("file_id", "line_no", "line_text", "reason")


def extract_deliveries(
    files_df: DataFrame, lines_df: DataFrame, store: Store
) -> DataFrame:
    """Commit the accepted rows and quarantined lines atomically, and return the accepted rows."""
    parsed_df = parse_lines(files_df, lines_df)
    with store.update() as version:
        version.replace_all(
            accepted_rows=accepted_rows(parsed_df),
            rejected_lines=rejected_lines(parsed_df),
        )
    return version.read("accepted_rows")


def count_lines(parsed_df: DataFrame) -> DataFrame:
    """Count the accepted, rejected, skipped and accepted-but-short lines of each non-empty file."""
    outcome = F.col("outcome")
    return parsed_df.groupBy("file_id").agg(
        F.count_if(outcome == ACCEPTED).alias("accepted_lines"),
        F.count_if(outcome == REJECTED).alias("rejected_lines"),
        F.count_if(outcome == SKIPPED).alias("skipped_lines"),
        F.count_if((outcome == ACCEPTED) & F.col("is_short")).alias("short_lines"),
    )


def profile_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each delivered file's columns and line counts by outcome, including empty files."""
    names = F.col("names")
    headers_df = read_headers(files_df).select(
        "file_id",
        F.size(names).alias("n_columns"),
        F.when(F.size(names) > 0, F.array_join(names, "|")).alias("column_names"),
    )
    return headers_df.join(
        count_lines(parse_lines(files_df, lines_df)), "file_id", "left"
    ).fillna(0)


def find_duplicate_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Find files with the same header and lines as an earlier file, given in ``first_file_id``.

    Files are compared by a 128-bit digest aggregated from per-line hashes in any order, so no file
    has to be reassembled. Files without data lines are never considered duplicates.
    """
    digests = (
        F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line_text")) for seed in (0, 1)
    )
    fingerprints_df = materialise(
        lines_df.groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.array(*digests).alias("digest"))
        .join(files_df.select("file_id", "header_line"), "file_id")
    )
    join_keys = ["header_line", "lines", "digest"]
    originals_df = fingerprints_df.groupBy(*join_keys).agg(
        F.min("file_id").alias("first_file_id")
    )
    return (
        skew_join(fingerprints_df, originals_df, join_keys, spread_by=["file_id"])
        .filter(F.col("file_id") != F.col("first_file_id"))
        .select("file_id", "first_file_id", "lines")
    )
