"""Company progression through funding rounds.

Deals are aggregated into funding events before any sorting. A company has at most one event per
date and round regardless of its deal count, which bounds the size of window partitions and arrays.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundlens.functions import money
from fundlens.functions.columns import present
from fundlens.operators.joins import null_safe_join
from fundlens.operators.medians import exact_medians
from fundlens.schema import EVENT_COLUMNS
from fundlens.sources.scratch import materialise

_FUNDING_STAGES = {"seed": "Seed", "a": "Series A", "b": "Series B", "c": "Series C"}


def _company_window() -> WindowSpec:
    return Window.partitionBy("company_name").orderBy("date", "round")


def funding_timeline(deals: DataFrame) -> DataFrame:
    """Return each company's ordered funding events with running totals and step-up ratios."""
    events = (
        deals.filter(present(*EVENT_COLUMNS))
        .groupBy(*EVENT_COLUMNS)
        .agg(
            F.count_distinct("investor").alias("investors"),
            *money.partial_sums(F.col("funding_amount")),
        )
    )
    window = _company_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.select(
        "company_name",
        F.row_number().over(window).alias("event_no"),
        "date",
        "round",
        "investors",
        money.total().alias("raised"),
        money.total(cumulative_window).alias("raised_to_date"),
        F.datediff("date", F.lag("date").over(window)).alias("days_since_previous"),
        F.try_divide(money.total(), F.lag(money.total()).over(window)).alias("step_up"),
    )


def round_transitions(deals: DataFrame) -> DataFrame:
    """Compute round transition frequencies and median days. Final rounds have null ``to_round``."""
    window = _company_window()
    keys = ["from_round", "to_round"]
    transitions = (
        deals.filter(present(*EVENT_COLUMNS))
        .select(*EVENT_COLUMNS)
        .distinct()
        .select(
            F.col("round").alias("from_round"),
            F.lead("round").over(window).alias("to_round"),
            F.datediff(F.lead("date").over(window), "date").alias("days"),
        )
    )
    counts = transitions.groupBy(*keys).agg(F.count(F.lit(1)).alias("transitions"))
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_round")
    )
    medians = exact_medians(
        transitions, keys, F.col("days"), "median_days", few_values=True
    )
    return null_safe_join(counts.withColumn("share", share), medians, keys, "left")


def seed_cohorts(deals: DataFrame) -> DataFrame:
    """Count companies that reached Series A, B and C in order, by year of first seed round."""
    companies = (
        deals.filter(
            present("company_name", "date")
            & F.col("round").isin(*_FUNDING_STAGES.values())
        )
        .groupBy("company_name")
        .agg(
            *(
                F.collect_set(F.when(F.col("round") == label, F.col("date"))).alias(
                    stage
                )
                for stage, label in _FUNDING_STAGES.items()
            )
        )
        .withColumn("seed", F.array_min("seed"))
        .withColumn("a", _first_date_after("a", "seed"))
        .withColumn("b", _first_date_after("b", "a"))
        .withColumn("c", _first_date_after("c", "b"))
        .filter(present("seed"))
    )
    stage_counts = materialise(
        companies.groupBy(
            F.year("seed").alias("cohort_year"), F.datediff("a", "seed").alias("days")
        ).agg(*(F.count(stage).alias(stage) for stage in _FUNDING_STAGES))
    )
    cohorts = stage_counts.groupBy("cohort_year").agg(
        F.sum("seed").alias("seeded"),
        *(F.sum(stage).alias(f"reached_{stage}") for stage in "abc"),
    )
    medians = exact_medians(
        stage_counts,
        ["cohort_year"],
        F.col("days"),
        "median_days_to_a",
        weight=F.col("a"),
        few_values=True,
    )
    return cohorts.join(medians, "cohort_year", "left")


def _first_date_after(dates_col: str, start_col: str) -> Column:
    return F.array_min(F.filter(dates_col, lambda date: date > F.col(start_col)))
