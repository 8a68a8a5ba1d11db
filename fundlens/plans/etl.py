"""Batch ETL job: read a CSV export, clean it, audit it, load it and run the standard queries.

The source is parsed and shuffled once, then written directly to the new snapshot's files. The audit
and the queries read those files, and only then are the snapshot, its history row, the report and
the query results published together. A run that fails before that leaves the warehouse unchanged
and is safe to retry.
"""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession

from fundlens.analytics.insights import ROW_COUNTS_KEY, write_answers
from fundlens.cleaning import recipe
from fundlens.cleaning.spellings import infer_date_formats
from fundlens.cleaning.steps import keep_positive_amounts
from fundlens.quality.checks import missing_columns
from fundlens.quality.report import (
    REPORT_FILE,
    build_report,
    load_report,
    render_report,
)
from fundlens.session import run_concurrently
from fundlens.sources.csv import read_csv
from fundlens.sources.files import Location
from fundlens.sources.scratch import materialise
from fundlens.sources.tables import spread
from fundlens.warehouse import declared, layout
from fundlens.warehouse.snapshots import Warehouse

SUCCESS, ERROR = "success", "error"
REPORTS_TABLE = "quality_reports"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Configuration for an ETL run.

    Attributes:
        rules: Parsing rules for text, amounts and dates.
        infer_date_format: Parse dates with the single format that matches the most rows, overriding
            the rules. This costs an extra pass over the source.
        run_at: Timestamp for the report and the history; defaults to the start of the run.
        line_breaks: Whether quoted fields may span lines, as for ``read_csv``.
        clustered: Cluster the snapshot for lookups by year, sector and round.
        declared: Load the declared table, whose ``id`` the merge and feed jobs require. Source ids
            are preserved, other extra columns are dropped, and deals that violate the table's
            constraints go to ``refused_deals``.
        before_load: Hook that validates or enriches the cleaned deals before they are loaded.
    """

    rules: recipe.CleaningRules = recipe.STANDARD_RULES
    infer_date_format: bool = False
    run_at: datetime | None = None
    line_breaks: bool = True
    clustered: bool = False
    declared: bool = False
    before_load: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class RunResult:
    """Result of an ETL run. On error, only ``status`` and ``message`` are set."""

    status: str
    message: str | None = None
    run_id: int | None = None
    funnel: Mapping[str, int] = field(default_factory=dict)
    report: DataFrame | None = None
    answers: Mapping[str, DataFrame] = field(default_factory=dict)
    answer_rows: Mapping[str, int] = field(default_factory=dict)


def run_etl(
    spark: SparkSession, source: str, output: str, options: RunOptions | None = None
) -> RunResult:
    """Load the CSV at ``source`` into the warehouse at ``output`` and write a quality report there.

    A report with status WARN does not stop the load. Any failure is logged and returned as a result
    with status ``error``.
    """
    start_time = time.monotonic()
    try:
        result = _run(source, Warehouse(spark, output), options or RunOptions())
    except Exception as exc:
        logger.exception("The load of %s failed", source)
        return RunResult(ERROR, f"{type(exc).__name__}: {exc}")
    logger.info(
        "Load %d finished in %.1f s", result.run_id, time.monotonic() - start_time
    )
    return result


def _run(source: str, warehouse: Warehouse, options: RunOptions) -> RunResult:
    spark = warehouse.spark
    run_at = options.run_at or datetime.now(timezone.utc)
    funnel = Observation()
    deals = _transform(_extract(spark, source, options), funnel, options)
    deals, rejected = (
        declared.validate_deals(deals) if options.declared else (deals, None)
    )
    output_df = layout.clustered(deals) if options.clustered else deals
    partition_by = layout.PARTITION_COLUMN if options.clustered else None

    with warehouse.loading(output_df, run_at, partition_by) as load:

        def audit() -> str:
            audit_df = load.snapshot.drop("id") if options.declared else load.snapshot
            known_distinct = not (options.before_load or options.declared)
            return render_report(
                build_report(audit_df, run_at, known_distinct=known_distinct)
            )

        logger.info("Cleaned: %s", funnel.get)
        report, query_results = run_concurrently(
            spark, audit, lambda: write_answers(load.snapshot, load.version)
        )
        logger.info("Answered: %s", load.version.notes[ROW_COUNTS_KEY])
        load.version.forget(declared.REJECTED_TABLE)
        if options.declared:
            declared.mark_declared(load, rejected)
        report_path = f"{load.version.new_folder(REPORTS_TABLE)}/{REPORT_FILE}"
        Location(spark, report_path).write_text(report)
    _copy_report_to_root(warehouse, report)
    return RunResult(
        SUCCESS,
        run_id=load.run_id,
        funnel=funnel.get,
        report=load_report(spark, report_path),
        answers=query_results,
        answer_rows=load.version.notes[ROW_COUNTS_KEY],
    )


def _copy_report_to_root(warehouse: Warehouse, report: str) -> None:
    """Copy a published report to the warehouse root. A failure here does not fail the load."""
    try:
        Location(warehouse.spark, f"{warehouse.path}/{REPORT_FILE}").write_text(report)
    except Exception:
        logger.exception(
            "%s is out of date; the current one is in %s", REPORT_FILE, REPORTS_TABLE
        )


def _extract(spark: SparkSession, source: str, options: RunOptions) -> DataFrame:
    raw = read_csv(spark, source, line_breaks=options.line_breaks)
    logger.info("Reading %s with the columns %s", source, raw.columns)
    if missing := missing_columns(raw):
        raise ValueError(f"The source lacks the required columns {', '.join(missing)}")
    return spread(raw) if options.line_breaks else raw


def _transform(raw: DataFrame, funnel: Observation, options: RunOptions) -> DataFrame:
    """Return the cleaned deals, recording in ``funnel`` how many rows each step drops."""
    rules = options.rules
    if options.infer_date_format:
        rules = replace(
            rules, date_formats=infer_date_formats(raw) or rules.date_formats
        )
        logger.info("Reading dates as %s", ", ".join(rules.date_formats))
    deduplicated = recipe.count_row_occurrences(recipe.normalise(raw, rules)).observe(
        funnel, *recipe.funnel_counts()
    )
    deals = keep_positive_amounts(deduplicated).drop(recipe.ROW_COUNT_COLUMN)
    if options.before_load or options.clustered:
        # Metrics observed before another shuffle would be double-counted if an executor were lost.
        deals = materialise(deals)
    return options.before_load(deals) if options.before_load else deals
