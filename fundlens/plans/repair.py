"""The repair job: fix errors in stored deals that cleaning does not catch.

Cleaning is row-level. These repairs depend on other rows: the canonical spelling of a name, a
company's most frequent sector, the median amount of a round. They are heuristics, so the result
goes to a separate table that records which fields changed in each deal.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.cleaning.steps import add_year
from fundlens.functions.dates import null_if_placeholder
from fundlens.matching.labels import LABELS, find_spelling_variants
from fundlens.matching.names import cluster_names
from fundlens.operators.joins import skew_join
from fundlens.quality.anomalies import find_unit_errors
from fundlens.quality.attributes import impute_attributes
from fundlens.schema import DEAL_FIELDS
from fundlens.session import run_concurrently
from fundlens.sources.scratch import materialise


def repair(deals: DataFrame) -> DataFrame:
    """Return all deals with repairs applied and a comma-separated ``repaired_fields`` column.

    Spellings are standardised first, so that imputation uses all of a company's deals and outlier
    detection uses all of a round's deals.
    """
    company_variants, label_variants = run_concurrently(
        deals.sparkSession,
        lambda: materialise(_find_company_name_variants(deals)),
        lambda: materialise(find_spelling_variants(deals)),
    )
    df = deals.withColumn("original", F.struct(*DEAL_FIELDS))
    df = _standardise_spellings(df, "company_name", company_variants)
    for name in LABELS:
        df = _standardise_spellings(
            df, name, label_variants.filter(F.col("column_name") == name)
        )
    df = materialise(
        add_year(df.withColumn("date", null_if_placeholder(F.col("date"))))
    )

    rescaled = (
        impute_attributes(df)
        .join(
            materialise(find_unit_errors(df).select("id", "repaired_amount")),
            "id",
            "left",
        )
        .withColumn("funding_amount", F.coalesce("repaired_amount", "funding_amount"))
    )
    original = F.col("original")
    changed = (
        F.when(~F.col(name).eqNullSafe(original[name]), name) for name in DEAL_FIELDS
    )
    return rescaled.select(
        *deals.columns, F.concat_ws(",", *changed).alias("repaired_fields")
    )


def _find_company_name_variants(deals: DataFrame) -> DataFrame:
    variants = cluster_names(deals).filter(
        F.col("company_name") != F.col("canonical_name")
    )
    return variants.select("company_name", "canonical_name").toDF(
        "spelling", "usual_spelling"
    )


def _standardise_spellings(
    deals: DataFrame, name: str, spellings: DataFrame
) -> DataFrame:
    lookup = spellings.select(F.col("spelling").alias(name), "usual_spelling")
    joined = skew_join(deals, lookup, [name], spread_by=["id"], how="left")
    return joined.withColumn(name, F.coalesce("usual_spelling", name)).drop(
        "usual_spelling"
    )
