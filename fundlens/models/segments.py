"""K-means segmentation of investors by deal count, deal size and share of seed rounds."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.cleaning.steps import keep_positive_amounts
from fundlens.functions.columns import present
from fundlens.session import cached, run_concurrently
from fundlens.sources.scratch import materialise_with_metrics
from fundlens.sources.store import Store

FEATURE_COLUMNS = ("log_deals", "mean_log_amount", "seed_share")

_INVESTORS_PER_TASK = 250_000
_MIN_TASKS = 4
_NUM_STARTS = 4
# Features with a standard deviation below this are constant apart from rounding error.
_MIN_STDDEV = 1e-9


def build_investor_features(deals: DataFrame) -> DataFrame:
    """Compute the ``FEATURE_COLUMNS`` for each investor. Logarithms are base 10."""
    valid_deals = keep_positive_amounts(deals).filter(present("investor"))
    return valid_deals.groupBy("investor").agg(
        F.log10(F.count(F.lit(1))).alias("log_deals"),
        F.avg(F.log10("funding_amount")).alias("mean_log_amount"),
        F.avg(F.col("round").eqNullSafe("Seed").cast("int")).alias("seed_share"),
    )


def segment_investors(
    deals: DataFrame, store: Store, count: int = 5, seed: int = 42
) -> DataFrame:
    """Return each investor's features and ``segment``, numbered from least to most active.

    Scales features to unit variance and selects the best of several k-means initialisations. Writes
    the ``investors`` and ``segments`` tables to the store; the latter holds centroids and sizes.
    """
    stddev_exprs = {name: F.stddev_pop(name) for name in FEATURE_COLUMNS}
    features, metrics = materialise_with_metrics(
        build_investor_features(deals), rows=F.count(F.lit(1)), **stddev_exprs
    )
    scaled_columns = [
        F.col(name) / metrics[name]
        for name in FEATURE_COLUMNS
        if (metrics[name] or 0) > _MIN_STDDEV
    ]
    if scaled_columns:
        training_df = features.withColumn(
            "features", array_to_vector(F.array(*scaled_columns))
        )
        model = _fit_best_model(training_df, metrics["rows"], count, seed)
        centroids = [tuple(centroid) for centroid in model.clusterCenters()]
        segment_ids = F.lit(
            [sorted(centroids).index(centroid) for centroid in centroids]
        )
        segmented_df = model.transform(training_df).withColumn(
            "segment", segment_ids[F.col("prediction")]
        )
    else:
        segmented_df = features.withColumn("segment", F.lit(0))

    with store.update() as version:
        investors = version.replace(
            "investors", segmented_df.select(*features.columns, "segment")
        )
        centroid_exprs = (F.avg(name).alias(name) for name in FEATURE_COLUMNS)
        segment_size = F.count(F.lit(1)).alias("investors")
        version.replace(
            "segments", investors.groupBy("segment").agg(segment_size, *centroid_exprs)
        )
    return investors


def _fit_best_model(
    training_df: DataFrame, num_rows: int, count: int, seed: int
) -> KMeansModel:
    # Initial centroids are sampled per partition, so make partitioning and row order deterministic.
    num_partitions = max(_MIN_TASKS, math.ceil(num_rows / _INVESTORS_PER_TASK))
    with cached(
        training_df.repartition(num_partitions, "investor").sortWithinPartitions(
            "investor"
        )
    ) as partitioned_df:

        def fit(seed_offset: int) -> KMeansModel:
            return KMeans(k=count, seed=seed + seed_offset, maxIter=100, tol=5e-3).fit(
                partitioned_df
            )

        fit_jobs = (partial(fit, seed_offset) for seed_offset in range(_NUM_STARTS))
        models = run_concurrently(training_df.sparkSession, *fit_jobs)
    return min(
        models, key=lambda model: round(model.summary.trainingCost / num_rows, 9)
    )
