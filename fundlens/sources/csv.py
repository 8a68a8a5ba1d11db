"""Read and write UTF-8 CSV files with headers, in the dialect of spreadsheets and most tools."""

import csv
import io
import re
from collections.abc import Sequence
from itertools import chain, count
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlens.functions.amounts import format_two_decimals
from fundlens.functions.columns import column, prevent_filter_pushdown
from fundlens.session import estimated_bytes
from fundlens.sources import records
from fundlens.sources.files import Location

WHOLE_FILE_BYTES = 64 * 1024**2

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_EXPORT_FOLDER = "csv"
_SENTINEL_CHAR = chr(0xFFFF)
_RECORDS_PER_FILE = 400_000
_HEAD_BYTES = 256 * 1024
_COMPRESSION_RATIO = 8


def write_csv(df: DataFrame, location: str) -> str:
    """Write ``df`` as CSV to ``<location>/csv`` and return that path.

    Every file has a header, whitespace is preserved, and nulls become empty fields. The output is
    staged and renamed into place once complete. A previous export is archived in ``_replaced``.
    """
    spark = df.sparkSession
    export_path = f"{location}/{_EXPORT_FOLDER}"
    run_id = uuid4().hex
    staging_path = f"{location}/_drafts/{run_id}"
    target = Location(spark, export_path)
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE)
    writer.csv(staging_path, header=True, emptyValue="")
    if target.exists():
        target.rename_to(Location(spark, f"{location}/_replaced/{run_id}"))
    Location(spark, staging_path).rename_to(target)
    return export_path


def read_csv(
    spark: SparkSession,
    source: str,
    *,
    line_breaks: bool = True,
    split_above: int = WHOLE_FILE_BYTES,
    most_lines: int = records.MAX_LINES_PER_RECORD,
    quotes_first: bool = False,
) -> DataFrame:
    """Read a CSV file, a directory of CSV files or a ``write_csv`` export as string columns.

    Column names come from the header. Empty names become e.g. ``Unnamed: 0`` and duplicates e.g.
    ``a.1``. Only empty fields become null, blank lines are skipped, and short records are padded
    with nulls. To avoid silent data loss, the read fails on a stray or unclosed quote, a record
    with too many fields or more than ``most_lines`` lines, or a header mismatch between files.
    Use ``fundlens.sources.deliveries`` for such files.

    Files larger than ``split_above`` bytes are read in parallel blocks, which requires an
    intermediate copy but yields the same rows and errors. Pass ``line_breaks=False`` if no field
    contains a line break, so the source can be split without that overhead.

    Errors are raised lazily, when a job reaches the malformed data, which for a split source is at
    the very end. ``quotes_first`` validates quoting eagerly in this call, using one extra pass.
    """
    if not Location(spark, source).exists():
        raise FileNotFoundError(f"There is no CSV source at {source}")
    if Location(spark, f"{source}/{_EXPORT_FOLDER}").exists():
        source = f"{source}/{_EXPORT_FOLDER}"
    files_df = spark.read.text(source, wholetext=True)
    heads = (_read_head(spark, unquote(uri)) for uri in sorted(files_df.inputFiles()))
    head = next(filter(None, heads), "")
    if not head:
        raise ValueError(f"The CSV source at {source} has no header")
    if line_breaks:
        chunks_df = _chunks(files_df, source, split_above, most_lines)
    else:
        chunks_df = _read_data_lines(spark, source, re.split("[\r\n]", head)[0])
    if quotes_first:
        records.check_quotes(chunks_df, most_lines)
    header = next(csv.reader(io.StringIO(head, newline="")))
    return _parse_records(records.split_records(chunks_df, most_lines), header)


def export_deals(deals_df: DataFrame, location: str) -> str:
    """Export typed deals as CSV, with ISO dates and fixed-point amounts to two decimal places."""
    formatted_df = deals_df.withColumn(
        "funding_amount", format_two_decimals(F.col("funding_amount"))
    )
    string_cols = (
        column(name).cast("string").alias(name) for name in formatted_df.columns
    )
    return write_csv(formatted_df.select(*string_cols), location)


def _read_head(spark: SparkSession, path: str) -> str:
    """Read the start of a file, skipping leading blank lines."""
    text = Location(spark, path).head(_HEAD_BYTES).decode("utf-8-sig", "replace")
    return re.sub(r"\A(?:[ \t]*(?:[\r\n]|\Z))*", "", text)


def _chunks(
    files_df: DataFrame, source: str, split_above: int, most_lines: int
) -> DataFrame:
    def exceeds_split_size(path_col: str, size_col: str) -> Column:
        is_compressed = F.col(path_col).rlike(r"\.(bz2|deflate|gz|lz4|snappy|zst)$")
        return (
            F.col(size_col) * F.when(is_compressed, _COMPRESSION_RATIO).otherwise(1)
            > split_above
        )

    spark = files_df.sparkSession
    chunk_cols = [F.col("value").alias("text"), F.lit(True).alias("is_first")]
    if estimated_bytes(files_df) * _COMPRESSION_RATIO <= split_above:
        return files_df.select(*chunk_cols)
    listing_df = spark.read.format("binaryFile").load(source)
    sample_file = (
        listing_df.filter(exceeds_split_size("path", "length")).select("path").first()
    )
    if sample_file is None:
        return files_df.select(*chunk_cols)
    line_sep = (
        "\r"
        if re.match(r"[^\r\n]*\r[^\n]", _read_head(spark, sample_file.path))
        else "\n"
    )
    is_large = exceeds_split_size("_metadata.file_path", "_metadata.file_size")
    lines_df = spark.read.text(source, lineSep=line_sep).filter(is_large)
    return (
        files_df.filter(~is_large)
        .select(*chunk_cols)
        .union(records.chunks_from_lines(lines_df, line_sep, most_lines))
    )


def _read_data_lines(spark: SparkSession, source: str, header: str) -> DataFrame:
    """Read whole lines using a sentinel delimiter, letting Spark validate and drop the headers."""
    schema = StructType().add(header, "string")
    reader = spark.read.options(
        sep=_SENTINEL_CHAR, quote="", header=True, enforceSchema=False
    )
    return reader.csv(source, schema).toDF("text").withColumn("is_first", F.lit(False))


def _parse_records(records_df: DataFrame, header: Sequence[str]) -> DataFrame:
    def raise_parse_error(reason: str) -> Column:
        return F.raise_error(F.concat(F.lit(reason), record))

    record = F.col("record")
    field_names = [f"field{index}" for index in range(len(header))]
    schema = ", ".join(f"{name} string" for name in (*field_names, "uneven"))
    parsed = F.from_csv(
        record, schema, {**_CSV_OPTIONS, "columnNameOfCorruptRecord": "uneven"}
    )
    values = [F.col("fields")[name] for name in field_names]
    has_extra_fields = F.col(
        "fields.uneven"
    ).isNotNull() & records.has_more_fields_than(record, len(header))
    expected_header = F.lit([name or None for name in header]).cast("array<string>")
    is_data = (
        F.when(~F.col("is_header") & ~has_extra_fields, True)
        .when(
            ~F.col("is_header"),
            raise_parse_error("More fields than the header has in: "),
        )
        .when((F.array(*values) == expected_header) & ~has_extra_fields, False)
        .otherwise(raise_parse_error("A header differs from the others: "))
    )
    data_df = records_df.withColumn("fields", prevent_filter_pushdown(parsed)).filter(
        is_data
    )
    return data_df.select(*values).toDF(*_resolve_column_names(header))


def _resolve_column_names(header: Sequence[str]) -> list[str]:
    """Return unique column names, comparing them case-insensitively as Spark does."""
    used_names = {}
    for index, raw_name in enumerate(header):
        name = raw_name or f"Unnamed: {index}"
        candidates = chain([name], (f"{name}.{suffix}" for suffix in count(1)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names[unique_name.lower()] = unique_name
    return list(used_names.values())
