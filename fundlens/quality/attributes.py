"""Conflict detection and imputation for company attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import money
from fundlens.functions.columns import most_frequent, present, sum_if
from fundlens.operators.joins import skew_join

COMPANY_ATTRIBUTES = ("sector", "city", "country")


def find_sector_conflicts(deals: DataFrame) -> DataFrame:
    """Return companies in multiple sectors, with deals and funding outside their main sector."""
    # The window runs after aggregation, so each partition holds only a company's few sectors.
    by_deal_count = Window.partitionBy("company_name").orderBy(
        F.desc("deals"), "sector"
    )
    sector_totals = (
        deals.filter(present("company_name", "sector"))
        .groupBy("company_name", "sector")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            *money.partial_sums(F.col("funding_amount")),
        )
        .withColumn("main_sector", F.first("sector").over(by_deal_count))
    )
    is_conflict = F.col("sector") != F.col("main_sector")
    companies = sector_totals.groupBy("company_name", "main_sector").agg(
        F.count(F.lit(1)).alias("sectors"),
        F.sum("deals").alias("deals"),
        sum_if(is_conflict, F.col("deals")).alias("stray_deals"),
        *money.merge_partial_sums(where=is_conflict),
    )
    return companies.filter(F.col("sectors") > 1).select(
        "company_name",
        "sectors",
        "deals",
        "main_sector",
        "stray_deals",
        money.total().alias("stray_funding"),
    )


def most_frequent_attributes(
    deals: DataFrame, columns: Sequence[str] = COMPANY_ATTRIBUTES
) -> DataFrame:
    """Return the mode of each given string column per company, as ``usual_<name>``."""
    counts = (
        deals.unpivot("company_name", list(columns), "attribute", "value")
        .filter(present("company_name", "value"))
        .groupBy("company_name", "attribute", "value")
        .count()
    )
    candidates = {
        name: F.when(F.col("attribute") == name, F.col("value")) for name in columns
    }
    return counts.groupBy("company_name").agg(
        *(
            most_frequent(v, F.col("count")).alias(f"usual_{name}")
            for name, v in candidates.items()
        )
    )


def impute_attributes(
    deals: DataFrame, columns: Sequence[str] = COMPANY_ATTRIBUTES
) -> DataFrame:
    """Fill each deal's null attributes with its company's most frequent values.

    ``filled`` counts the imputed values. Only deals with a null attribute go through the join.
    """
    needs_fill = present("company_name") & ~present(*columns)
    modes = most_frequent_attributes(deals, columns)
    filled_count = sum(
        (~present(name) & present(f"usual_{name}")).cast("int") for name in columns
    )
    imputed = (
        skew_join(
            deals.filter(needs_fill),
            modes,
            ["company_name"],
            spread_by=["id"],
            how="left",
        )
        .withColumn("filled", filled_count)
        .withColumns({name: F.coalesce(name, f"usual_{name}") for name in columns})
        .select(*deals.columns, "filled")
    )
    return deals.filter(~needs_fill).withColumn("filled", F.lit(0)).unionByName(imputed)
