"""Co-investor pairs derived from shared funding events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.columns import present
from fundlens.operators.joins import tiled_join
from fundlens.schema import EVENT_COLUMNS
from fundlens.sources.scratch import materialise


def participations(deals: DataFrame) -> DataFrame:
    """Return the distinct investors in each funding event."""
    columns = (*EVENT_COLUMNS, "investor")
    return deals.filter(present(*columns)).select(*columns).distinct()


def holdings(deals: DataFrame) -> DataFrame:
    """Return the distinct (investor, funded company) pairs."""
    columns = ("investor", "company_name")
    return deals.filter(present(*columns)).select(*columns).distinct()


def co_investor_pairs(deals: DataFrame) -> DataFrame:
    """Return each co-investor pair with its shared round and company counts and latest date.

    Every pair is required in the output, so very large events are expanded too, using a tiled join.
    """
    participants = materialise(participations(deals))
    left, right = (
        participants.withColumnRenamed("investor", f"investor_{suffix}")
        for suffix in "ab"
    )
    return (
        tiled_join(left, right, EVENT_COLUMNS)
        .filter(F.col("investor_a") < F.col("investor_b"))
        .groupBy("investor_a", "investor_b")
        .agg(
            F.count(F.lit(1)).alias("shared_rounds"),
            F.count_distinct("company_name").alias("shared_companies"),
            F.max("date").alias("last_date"),
        )
    )
