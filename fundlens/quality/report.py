"""Build the scored data quality report for a table of deals, and save and load it as JSON."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.columns import present
from fundlens.operators.frequencies import value_counts
from fundlens.operators.joins import cross_join_single_rows
from fundlens.quality import checks
from fundlens.sources.files import Location

REPORT_FILE = "quality_report.json"
REPORT_FIELDS = {
    "run_timestamp": "timestamp",
    "total_records": "bigint",
    "missing_values": "map<string, bigint>",
    "duplicates": "bigint",
    "invalid_funding": "bigint",
    "negative_funding": "bigint",
    "zero_funding": "bigint",
    "date_nulls": "bigint",
    "schema_ok": "boolean",
    "funding_stats": "struct<min: double, max: double, mean: double, median: double>",
    "records_per_sector": "map<string, bigint>",
    "records_per_round": "map<string, bigint>",
    "quality_score": "bigint",
    "status": "string",
}
_STATISTICS = ("min", "max", "mean", "median")
_COUNTED_LABELS = ("sector", "round")


def build_report(
    deals: DataFrame, run_at: datetime | None = None, *, known_distinct: bool = False
) -> DataFrame:
    """Audit typed deals and return one nested row with the ``REPORT_FIELDS``.

    ``deals`` should be materialised: one scan reads all its columns, and a few more read only
    amounts or labels. Pass ``known_distinct`` for rows that are already deduplicated to skip the
    duplicate check.
    """
    nulls = checks.nulls_by_column(deals.columns).alias("nulls")
    counts = deals.agg(
        *checks.issue_count_aggregates(deals.columns), nulls, *checks.amount_summary()
    )
    summaries = [
        checks.with_mean(counts),
        checks.median_amount(deals),
        _count_label_frequencies(deals),
    ]
    statistics = (F.col(f"{name}_amount").alias(name) for name in _STATISTICS)
    derived_columns = {
        "run_timestamp": F.current_timestamp() if run_at is None else F.lit(run_at),
        "missing_values": F.col("nulls"),
        "schema_ok": F.lit(not checks.missing_columns(deals)),
        "funding_stats": F.struct(*statistics),
    }
    if known_distinct:
        derived_columns["duplicates"] = F.lit(0).cast("long")
    else:
        summaries.append(
            checks.count_duplicates(checks.find_duplicate_candidates(deals))
        )
    metrics = cross_join_single_rows(*summaries).withColumns(derived_columns)
    return metrics.withColumns(checks.score(report_issue_count())).select(
        *REPORT_FIELDS
    )


def report_issue_count() -> Column:
    """Return an expression for the total issue count of a report row."""
    missing = F.aggregate(
        F.map_values("missing_values"), F.lit(0).cast("long"), lambda a, b: a + b
    )
    return (
        F.col("duplicates") + F.col("invalid_funding") + F.col("date_nulls") + missing
    )


def render_report(report: DataFrame) -> str:
    """Compute the one-row report and serialise it as pretty-printed JSON."""
    report_json = F.to_json(
        F.struct("*"), {"pretty": "true", "ignoreNullFields": "false"}
    )
    return report.select(report_json).first()[0] + "\n"


def save_report(report: DataFrame, path: str) -> None:
    """Write the report as JSON, overwriting any existing file."""
    Location(report.sparkSession, path).write_text(render_report(report))


def load_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved report back as one nested row."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in REPORT_FIELDS.items()
    )
    return spark.read.json(path, schema=schema, multiLine=True)


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten a report to rows of ``metric``, ``item`` and ``value`` for charts and comparisons.

    ``item`` is empty for scalar metrics. The ``status`` row holds the issue count.
    """
    statistics = [F.col("funding_stats")[name] for name in _STATISTICS]
    map_columns = {
        name: (
            F.col(name)
            if data_type.startswith("map")
            else F.create_map(F.lit(""), name)
        )
        for name, data_type in REPORT_FIELDS.items()
        if name != "run_timestamp"
    } | {
        "funding_stats": F.map_from_arrays(
            F.lit(list(_STATISTICS)), F.array(*statistics)
        ),
        "status": F.create_map("status", report_issue_count()),
    }
    maps = report.select(
        *(m.cast("map<string, double>").alias(n) for n, m in map_columns.items())
    )
    metrics = maps.unpivot([], list(map_columns), "metric", "items")
    return metrics.select("metric", F.explode("items").alias("item", "value"))


def _count_label_frequencies(deals: DataFrame) -> DataFrame:
    """Return one row of count maps for sector and round (both low-cardinality), largest first."""
    entry = F.struct(
        (-F.col("rows")).alias("rank"), F.struct("value", "rows").alias("entry")
    )

    def build_count_map(name: str) -> Column:
        entries = F.collect_list(F.when(F.col("column_name") == name, entry))
        return F.map_from_entries(F.sort_array(entries)["entry"]).alias(
            f"records_per_{name}"
        )

    counts = value_counts(deals, _COUNTED_LABELS).filter(present("value"))
    return counts.agg(*map(build_count_map, _COUNTED_LABELS))
