"""Persist evaluation metrics alongside a model."""

import logging

from pyspark.sql import DataFrame

from fundlens.sources.store import Version

METRICS_TABLE = "metrics"

logger = logging.getLogger(__name__)


def report_metrics(version: Version, metrics: DataFrame) -> None:
    """Log a single-row DataFrame of evaluation metrics and write it to the ``metrics`` table."""
    logger.info(
        "Test results: %s", version.replace(METRICS_TABLE, metrics).first().asDict()
    )
