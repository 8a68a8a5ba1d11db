"""Fuzzy matching and clustering of company names.

Names are compared by match key (the ``core`` column): their letters and numbers in lower case. Two
keys are one edit apart if and only if deleting the same position from both makes them equal, or
deleting any position from one gives the other. Joining on hashes of those deletions finds all such
pairs with almost no false positives, at a cost proportional to the total length of the names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.analytics.insights import aggregate_funding
from fundlens.functions import money
from fundlens.functions.columns import most_frequent, present
from fundlens.functions.text import name_match_key
from fundlens.operators.components import connected_components
from fundlens.operators.joins import skew_join, tiled_join
from fundlens.sources.scratch import materialise

# Shorter names are too often one edit from an unrelated one.
MIN_CORE_LENGTH = 6


def find_similar_cores(names: DataFrame) -> DataFrame:
    """Return the pairs (``core_a``, ``core_b``) of ``core`` values at edit distance 1.

    Values shorter than ``MIN_CORE_LENGTH`` are ignored.
    """
    key, pos = F.col("core"), F.col("gap")
    match_keys = names.filter(F.length(key) >= MIN_CORE_LENGTH).select(key).distinct()
    match_keys = materialise(match_keys.withColumn("id", F.xxhash64(key)))
    deletion_hash = F.xxhash64(F.overlay(key, F.lit(""), pos, F.lit(1)))
    deletions = match_keys.withColumn(
        "gap", F.explode(F.sequence(F.lit(1), F.length(key)))
    )
    # Deleting any character in a run of repeats gives the same variant, so delete only the last.
    deletions = deletions.filter(
        key.substr(pos, F.lit(1)) != key.substr(pos + 1, F.lit(1))
    )
    variants = deletions.select("id", pos, deletion_hash.alias("variant")).unionByName(
        match_keys.select("id", F.lit(0).alias("gap"), F.col("id").alias("variant"))
    )

    # Keys that share a variant add only one character to it, which bounds the join fan-out.
    other_variants = variants.toDF("other_id", "other_gap", "variant")
    is_substitution = (
        (pos > 0) & (F.col("other_gap") > 0) & (F.col("id") < F.col("other_id"))
    )
    is_insertion = (pos == 0) & (F.col("other_gap") > 0)
    matches = variants.join(other_variants, "variant").filter(
        is_substitution | is_insertion
    )
    return (
        matches.select("id", "other_id")
        .distinct()
        .join(match_keys.toDF("core_a", "id"), "id")
        .join(match_keys.toDF("core_b", "other_id"), "other_id")
        .filter(F.levenshtein("core_a", "core_b", 1) == 1)
        .select("core_a", "core_b")
    )


def find_similar_names(deals: DataFrame) -> DataFrame:
    """Return company name pairs whose match keys are at most one edit apart, with the ``edits``."""
    names = materialise(_aggregate_spellings(deals).select("company_name", "core"))
    key_counts = (
        names.filter(F.length("core") >= MIN_CORE_LENGTH).groupBy("core").count()
    )
    exact_matches = key_counts.filter(F.col("count") > 1).select("core", "core")
    pairs = materialise(find_similar_cores(names).union(exact_matches))
    for side in "ab":
        pairs = tiled_join(pairs, names.toDF(side, f"core_{side}"), [f"core_{side}"])
    keys_differ = F.col("core_a") != F.col("core_b")
    return pairs.filter(keys_differ | (F.col("a") < F.col("b"))).select(
        F.least("a", "b").alias("name_a"),
        F.greatest("a", "b").alias("name_b"),
        keys_differ.cast("int").alias("edits"),
    )


def cluster_names(deals: DataFrame) -> DataFrame:
    """Cluster similar company names, returning each with its cluster's most used name and totals.

    Names with equal match keys share one graph node, so they are never paired with each other.
    """
    names = materialise(_aggregate_spellings(deals))
    labels = connected_components(find_similar_cores(names)).toDF("core", "label")
    is_short = F.length("core") < MIN_CORE_LENGTH
    cluster_key = F.struct(
        F.coalesce("label", "core"), F.when(is_short, F.col("company_name"))
    )
    members = materialise(
        names.join(labels, "core", "left")
        .withColumn("cluster", cluster_key)
        .drop("core", "label")
    )
    clusters = members.groupBy("cluster").agg(
        most_frequent(F.col("company_name"), F.col("deals")).alias("canonical_name"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("deals").alias("cluster_deals"),
        *money.merge_partial_sums(),
    )
    joined = skew_join(
        members.select("company_name", "cluster"),
        clusters,
        ["cluster"],
        spread_by=["company_name"],
    )
    return joined.withColumn("cluster_raised", money.total()).drop(
        "cluster", *money.PARTIAL_SUM_COLUMNS
    )


def _aggregate_spellings(deals: DataFrame) -> DataFrame:
    names = aggregate_funding(deals.filter(present("company_name")), "company_name")
    return names.withColumn("core", name_match_key(F.col("company_name")))
