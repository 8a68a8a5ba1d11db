"""The command line: run the batch job or a stream, make test data, and ask questions."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens import catalogue
from fundlens.cleaning.recipe import STANDARD_RULES, CleaningRules
from fundlens.functions.columns import column
from fundlens.functions.dates import DATE_FORMATS
from fundlens.plans.etl import SUCCESS, RunOptions, run_etl
from fundlens.schema import DELIVERED_LINE_SCHEMA, FEED_SCHEMA
from fundlens.session import build_session
from fundlens.sources.csv import read_csv
from fundlens.sources.store import Store
from fundlens.streaming import deals, ingest, market, providers
from fundlens.streaming.job import read_inbox
from fundlens.synthetic.defects import generate_dirty_csv
from fundlens.warehouse.snapshots import SNAPSHOT_TABLE, Warehouse

# Streaming jobs by name. Feed jobs read only the feed; snapshot jobs also read stored deals.
FEED_JOBS = {
    "clean-deals": deals.CleanDealsJob,
    "latest-deals": deals.UpsertDealsJob,
    "hourly-quality": providers.HourlyQualityJob,
    "timeliness": providers.TimelinessJob,
    "delivery-sessions": providers.DeliverySessionsJob,
    "top-investors": market.TopInvestorsJob,
}
SNAPSHOT_JOBS = {
    "sector-funding": deals.SectorFundingJob,
    "amount-alerts": market.AmountAlertsJob,
}
CSV_INGEST = "csv-ingest"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", filename=arguments.log_file
    )
    logging.getLogger("fundlens").setLevel(logging.INFO)
    return arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fundlens", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, as set by spark-submit"
    )
    parser.add_argument("--log-file", help="append the log here instead of printing it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", help="write all rows to this new Parquet folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --save"
    )

    run = subparsers.add_parser(
        "run", help="clean, audit, load and analyse a CSV export"
    )
    _add_run_arguments(run)
    run.set_defaults(command=_cmd_run)

    stream = subparsers.add_parser("stream", help="start or resume a streaming job")
    stream.add_argument("job", choices=[*FEED_JOBS, *SNAPSHOT_JOBS, CSV_INGEST])
    stream.add_argument(
        "inbox", help="folder in which Parquet files of messages or lines arrive"
    )
    stream.add_argument("output", help="folder for the job's tables and its checkpoint")
    stream.add_argument(
        "--table", help="Parquet table of stored deals, or of delivered files"
    )
    stream.add_argument(
        "--every", type=int, help="seconds between batches; else catch up and stop"
    )
    stream.set_defaults(command=_cmd_stream)

    generate = subparsers.add_parser(
        "generate", help="make a dirty CSV export for load tests"
    )
    generate.add_argument(
        "roster", help="CSV or *.parquet table of company_name and sector"
    )
    generate.add_argument("location", help="folder for the export")
    generate.add_argument("--seed", type=int, default=42)
    generate.set_defaults(command=_cmd_generate)

    sql = subparsers.add_parser(
        "sql", parents=[output_parser], help="ask the warehouse in SQL"
    )
    sql.add_argument("warehouse")
    sql.add_argument(
        "question", help="SQL over companies, load_runs and the other stored tables"
    )
    sql.set_defaults(command=_cmd_sql)

    query = subparsers.add_parser(
        "query", parents=[output_parser], help="run a ready-made query"
    )
    query.add_argument("name", choices=catalogue.all_queries(), metavar="name")
    query.add_argument("data_dir", help="folder of the input tables")
    query.add_argument(
        "--output", help="folder for the tables that the query stores on its way"
    )
    query.set_defaults(command=_cmd_query)

    tidy = subparsers.add_parser(
        "tidy", help="list the folders of a store that may be expired"
    )
    tidy.add_argument(
        "store", help="a warehouse, or the output folder of a stopped job"
    )
    tidy.add_argument(
        "--compact", nargs="+", default=[], help="tables to merge into large files"
    )
    tidy.set_defaults(command=_cmd_tidy)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_cmd_list
    )
    return parser


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="CSV file or folder")
    parser.add_argument("warehouse", help="folder of the warehouse, created if absent")
    date_group = parser.add_mutually_exclusive_group()
    date_group.add_argument(
        "--date-formats",
        nargs="+",
        choices=DATE_FORMATS,
        default=STANDARD_RULES.date_formats,
    )
    date_group.add_argument(
        "--infer-date-format",
        action="store_true",
        help="use the format that fits most rows",
    )
    parser.add_argument(
        "--no-line-breaks",
        action="store_true",
        help="no field spans lines, so splitting is free",
    )
    parser.add_argument(
        "--clustered",
        action="store_true",
        help="lay out for lookups by year, sector and round",
    )
    parser.add_argument(
        "--declared",
        action="store_true",
        help="give deals the ids that merges and the feed need",
    )
    parser.add_argument("--view", help="point this catalog view at the new snapshot")


def _report_error(message: str) -> int:
    print(message, file=sys.stderr)
    return 1


def _cmd_run(arguments: argparse.Namespace) -> int:
    options = RunOptions(
        rules=CleaningRules(date_formats=arguments.date_formats),
        infer_date_format=arguments.infer_date_format,
        line_breaks=not arguments.no_line_breaks,
        clustered=arguments.clustered,
        declared=arguments.declared,
    )
    spark = build_session(arguments.master)
    result = run_etl(spark, arguments.source, arguments.warehouse, options)
    if result.status != SUCCESS:
        return _report_error(result.message)
    if arguments.view:
        Warehouse(spark, arguments.warehouse).publish_as(
            {SNAPSHOT_TABLE: arguments.view}
        )
    summary_df = result.report.select("total_records", "quality_score", "status")
    for title, df in {"quality_report": summary_df, **result.answers}.items():
        print(title)
        _show(df, result.answer_rows.get(title, 1))
    return 0


def _cmd_stream(arguments: argparse.Namespace) -> int:
    name = arguments.job
    output_dir = arguments.output
    table_path = arguments.table
    if name not in FEED_JOBS and not table_path:
        return _report_error(f"The job {name} needs --table")
    spark = build_session(arguments.master)
    if name == CSV_INGEST:
        job = ingest.CsvIngestJob(
            spark, output_dir, lambda: spark.read.parquet(table_path)
        )
    elif name in SNAPSHOT_JOBS:
        job = SNAPSHOT_JOBS[name](spark, output_dir, spark.read.parquet(table_path))
    else:
        job = FEED_JOBS[name](spark, output_dir)

    schema = DELIVERED_LINE_SCHEMA if name == CSV_INGEST else FEED_SCHEMA
    stream_df = read_inbox(spark, arguments.inbox, schema)
    if arguments.every:
        job.start(
            stream_df, processingTime=f"{arguments.every} seconds"
        ).awaitTermination()
    else:
        job.catch_up(stream_df)
    return 0


def _cmd_generate(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)
    path = arguments.roster
    companies_df = (
        spark.read.parquet(path) if path.endswith(".parquet") else read_csv(spark, path)
    )
    print(generate_dirty_csv(companies_df, arguments.seed, arguments.location))
    return 0


def _cmd_sql(arguments: argparse.Namespace) -> int:
    warehouse = Warehouse(build_session(arguments.master), arguments.warehouse)
    return _output_result(warehouse.sql(arguments.question), arguments)


def _cmd_query(arguments: argparse.Namespace) -> int:
    query = catalogue.all_queries()[arguments.name]
    options = {"output": arguments.output} if arguments.output else {}
    if options and "output" not in inspect.signature(query).parameters:
        return _report_error(
            f"{arguments.name} stores nothing; use --save to keep its rows"
        )
    return _output_result(
        query(build_session(arguments.master), arguments.data_dir, **options), arguments
    )


def _cmd_tidy(arguments: argparse.Namespace) -> int:
    store = Store(build_session(arguments.master), arguments.store)
    for table_name in arguments.compact:
        store.compact(table_name)
    for folder in store.unused_folders():
        print(folder)
    return 0


def _cmd_list(_: argparse.Namespace) -> int:
    for topic in catalogue.TOPICS:
        print(topic)
        for name, query in catalogue.get_topic_queries(topic).items():
            print(f"  {name:<31}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> int:
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        _show(df, arguments.rows)
    return 0


def _show(df: DataFrame, num_rows: int) -> None:
    """Print rows, formatting doubles with thousands separators instead of scientific notation."""
    double_cols = (name for name, dtype in df.dtypes if dtype == "double")
    pattern = F.lit("#,##0.00######")
    formatted = {
        name: F.call_function("format_number", column(name), pattern)
        for name in double_cols
    }
    df.withColumns(formatted).show(num_rows, truncate=60)
