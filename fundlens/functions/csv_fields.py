"""Strict parsing of a single CSV record stored in a string column.

``from_csv`` needs a fixed schema and silently repairs malformed quoting. Each delivered file has
its own header, and malformed quoting must be reported rather than repaired.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted with inner quotes doubled, or has no quotes. Possessive quantifiers
# keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_record(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z"), fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_record``."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
