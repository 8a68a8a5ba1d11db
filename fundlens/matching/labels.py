"""Detect spelling variants of investors and funding rounds.

Cleaning preserves investor case and round punctuation, so one fund or round can be split over
several rows of a report. Variants must have equal match keys: unlike company names, labels one
edit apart, such as Fund II and Fund III or Series A and Series B, are usually different entities.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.columns import most_frequent, present
from fundlens.functions.text import name_match_key, null_if_empty
from fundlens.operators.frequencies import value_counts
from fundlens.operators.joins import skew_join
from fundlens.sources.scratch import materialise

# The columns to match, each with an optional suffix to ignore, such as "round" in "Seed Round".
LABELS = {"investor": None, "round": "round"}


def find_spelling_variants(
    deals: DataFrame, labels: Mapping[str, str | None] = LABELS
) -> DataFrame:
    """Map each variant ``spelling`` in a ``column_name`` to the most frequent, ``usual_spelling``.

    The ``deals`` column counts the rows with the variant. Ties go to the spelling that sorts first.
    """
    match_key = name_match_key(F.col("value"))
    for name, suffix in labels.items():
        if suffix:
            stripped_key = F.regexp_replace(match_key, rf"(?<=.){suffix}\z", "")
            match_key = F.when(F.col("column_name") == name, stripped_key).otherwise(
                match_key
            )
    counts = value_counts(deals, list(labels)).withColumn(
        "core", null_if_empty(match_key)
    )
    spellings = materialise(counts).filter(present("core"))

    keys = ["column_name", "core"]
    canonical = most_frequent(F.col("value"), F.col("rows")).alias("usual_spelling")
    return (
        skew_join(
            spellings,
            spellings.groupBy(*keys).agg(canonical),
            keys,
            spread_by=["value"],
        )
        .filter(F.col("value") != F.col("usual_spelling"))
        .withColumnsRenamed({"value": "spelling", "rows": "deals"})
        .select("column_name", "spelling", "usual_spelling", "deals")
    )
