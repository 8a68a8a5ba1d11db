"""A quality gate for deliveries: publish files that pass and raise alerts for those that fail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.cleaning.recipe import ROW_COUNT_COLUMN, normalise, count_row_occurrences
from fundlens.functions.amounts import is_valid_amount
from fundlens.functions.columns import sum_if
from fundlens.operators.joins import skew_join
from fundlens.quality import checks
from fundlens.schema import CLEAN_COLUMNS, DEAL_FIELDS
from fundlens.sources.deliveries import accepted_rows, check_headers, parse_lines
from fundlens.sources.scratch import materialise
from fundlens.sources.store import Store


def gate_deliveries(
    files: DataFrame, lines: DataFrame, store: Store, threshold: int = 80
) -> DataFrame:
    """Clean and score each file independently, and return the scores.

    A file passes if its header has the required columns and its score reaches ``threshold``. Writes
    the tables ``scores``, ``deals`` (clean rows from passing files) and ``alerts`` to the store.
    """
    raw = accepted_rows(parse_lines(files, lines)).select("file_id", *DEAL_FIELDS)
    distinct_rows = materialise(count_row_occurrences(normalise(raw)))
    is_clean = is_valid_amount(F.col("funding_amount"))
    issues = checks.row_issues(CLEAN_COLUMNS)
    counts = distinct_rows.groupBy("file_id").agg(
        F.sum(ROW_COUNT_COLUMN).alias("rows_read"),
        F.count_if(is_clean).alias("rows_clean"),
        sum_if(is_clean, issues["missing_values"] + issues["date_nulls"]).alias(
            "issues"
        ),
    )
    scored = (
        check_headers(files)
        .join(counts, "file_id", "left")
        .fillna(0)
        .withColumns(checks.score(F.col("issues")))
        .select(*counts.columns, "quality_score", "status", "schema_ok")
        .withColumn(
            "published", F.col("schema_ok") & (F.col("quality_score") >= threshold)
        )
    )
    reason = F.when(F.col("schema_ok"), "score_below_threshold").otherwise(
        "missing_columns"
    )
    with store.update() as version:
        scores = version.replace("scores", scored)
        passed = scores.filter("published").select("file_id")
        deals = distinct_rows.filter(is_clean).drop(ROW_COUNT_COLUMN)
        failed = scores.filter(~F.col("published"))
        version.replace_all(
            deals=skew_join(deals, passed, ["file_id"], spread_by=DEAL_FIELDS),
            alerts=failed.select("file_id", "quality_score", reason.alias("reason")),
        )
    return scores
