"""Raw CSV ingestion into a landing table, for inspection before cleaning."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.cleaning.steps import null_missing_words
from fundlens.plans.etl import ERROR, SUCCESS
from fundlens.quality.profiles import profile_columns
from fundlens.sources.csv import read_csv
from fundlens.sources.store import Store
from fundlens.sources.tables import empty_table, labels

_OUTCOME_SCHEMA = (
    "position int, column_name string, status string, n_rows bigint, nulls bigint, "
    "distinct_values bigint, max_length int, message string"
)

logger = logging.getLogger(__name__)


def land_csv(source: str, store: Store, table_name: str) -> DataFrame:
    """Publish the CSV at ``source`` as ``table_name`` and profile each of its columns.

    All columns are untrimmed strings under the names that ``read_csv`` resolves, with missing-value
    markers converted to null. If the source can't be fully read, the table is left unchanged and
    the result is one row with ``status`` set to ``error`` and a ``message``. A source truncated
    inside a quoted field is rejected before anything is written.
    """
    spark = store.spark
    try:
        landed = store.replace(
            table_name, null_missing_words(read_csv(spark, source, quotes_first=True))
        )
    except Exception as exc:
        message = f"{type(exc).__name__}: {exc}"
        logger.error("%s was not stored. %s", source, message)
        outcome = labels(spark, "status", [ERROR]).withColumn("message", F.lit(message))
    else:
        position = F.array_position(F.lit(landed.columns), F.col("column_name")) - 1
        extra_cols = {"position": position.cast("int"), "status": F.lit(SUCCESS)}
        outcome = profile_columns(landed).withColumns(extra_cols)
    template_df = empty_table(spark, _OUTCOME_SCHEMA)
    return template_df.unionByName(outcome, allowMissingColumns=True).select(
        *template_df.columns
    )
