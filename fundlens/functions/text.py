"""Text normalisation: null markers, whitespace and case."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and data tools use to represent a missing value.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace (highest code point U+3000), plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Capitalised words with an ASCII initial, separated by spaces, digits or common punctuation.
_SIMPLE_TITLE_CASE_PATTERN = r"\A[ -@]*+(?:[A-Z]\p{Ll}*+(?:[ -@]++|\z))*+\z"
_WORD_BREAK = "| "


def null_if_missing_word(
    text: Column, words: Sequence[Column | str] = NULL_MARKERS
) -> Column:
    """Replace exact matches of ``words`` with null. Padded markers such as ``' NA '`` are kept."""
    return F.when(~text.isin(*words), text)


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace. ``trim`` would leave tabs and no-break spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def title_case(text: Column) -> Column:
    """Title-case each run of cased letters: ``o'neil-AI`` becomes ``O'Neil-Ai``.

    ``initcap`` only starts words after a space, so a temporary delimiter is inserted after any
    other run of non-letters. A literal pipe also gets a delimiter, so it is never mistaken for
    one. Most values are already title-cased and skip the rewrite.
    """
    delimited = F.regexp_replace(text, r"[^\p{LC} ]+", f"$0{_WORD_BREAK}")
    recased = F.replace(F.initcap(delimited), F.lit(_WORD_BREAK))
    return F.when(text.rlike(_SIMPLE_TITLE_CASE_PATTERN), text).otherwise(recased)


def name_match_key(name: Column) -> Column:
    """Normalise a name to a lowercase alphanumeric key for matching spelling variants."""
    # Most removed characters are spaces, and a literal replace is much cheaper than a regex.
    return F.regexp_replace(F.replace(F.lower(name), F.lit(" ")), r"[^\p{L}\p{N}]+", "")
