"""Naive Bayes classifier that predicts a deal's sector from its company name and investor.

The features (column ``clue``) are the full name, each of its tokens, and the investor. The model is
a table with one row per observed feature and sector pair. It is fitted by counting and applied with
a join, so the vocabulary can grow with the data without feature hashing or truncation.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.columns import most_frequent, present
from fundlens.models.evaluation import report_metrics
from fundlens.operators.joins import skew_join
from fundlens.session import partitions_for_count
from fundlens.sources.scratch import (
    materialise,
    materialise_with_count,
    materialise_with_metrics,
)
from fundlens.sources.store import Store, Version
from fundlens.sources.tables import spread

_INPUT_COLUMNS = ("company_name", "investor")
_WEIGHTS_TABLE = "clue_weights"
# Feature present in every deal. Its weights are the sectors' log priors.
_BIAS_FEATURE = "any"
# Pseudo-count per feature, distributed across sectors in proportion to their priors.
_SMOOTHING = 2.0


def _explode_features() -> Column:
    tokens = F.regexp_extract_all(F.lower("company_name"), F.lit(r"[\p{L}\p{N}]+"), 0)
    base_features = F.array(
        F.lit(_BIAS_FEATURE),
        F.concat(F.lit("name:"), "company_name"),
        F.concat(F.lit("investor:"), F.lower("investor")),
    )
    token_features = F.transform(
        F.coalesce(tokens, F.array()), lambda token: F.concat(F.lit("word:"), token)
    )
    return F.explode(
        F.array_compact(F.array_union(token_features, base_features))
    ).alias("clue")


@dataclass(frozen=True)
class SectorModel:
    """Sector classifier persisted in a store version. Load with ``SectorModel(store.current())``."""

    version: Version

    @classmethod
    def fit(cls, deals: DataFrame, version: Version) -> "SectorModel":
        """Fit the model on deals labelled with a sector."""
        is_prior = F.col("clue") == _BIAS_FEATURE
        feature_counts, metrics = materialise_with_metrics(
            spread(deals)
            .select("sector", _explode_features())
            .groupBy("clue", "sector")
            .count(),
            deals=F.sum(F.when(is_prior, F.col("count"))),
        )
        prior = (F.col("count") / (metrics["deals"] or 1)).alias("prior")
        priors = materialise(feature_counts.filter(is_prior).select("sector", prior))
        # Weights are relative to a sector with a zero count, so unobserved pairs need no row.
        log_ratio = F.log1p(F.col("count") / (_SMOOTHING * F.col("prior")))
        weights = skew_join(
            feature_counts, priors, ["sector"], spread_by=["clue"]
        ).select(
            "clue",
            "sector",
            F.when(is_prior, F.log("prior")).otherwise(log_ratio).alias("weight"),
        )
        # Quantise to multiples of 2**-20 so that sums are exact and ties break deterministically.
        quantised_weight = F.rint(F.col("weight") * 2**20) / 2**20
        version.replace(_WEIGHTS_TABLE, weights.withColumn("weight", quantised_weight))
        return cls(version)

    def commonest_sector(self) -> str | None:
        """Return the sector with the most training deals."""
        priors = self.version.read(_WEIGHTS_TABLE).filter(
            F.col("clue") == _BIAS_FEATURE
        )
        return priors.agg(most_frequent(F.col("sector"), F.col("weight"))).first()[0]

    def predict(self, deals: DataFrame) -> DataFrame:
        """Add the most likely ``predicted_sector`` and its ``confidence``. Requires ``id``."""
        # Deduplicate inputs so that each is scored once, using their hash as the join key.
        input_hash = F.xxhash64(*_INPUT_COLUMNS, present("company_name"))
        deals = deals.withColumn("case", input_hash)
        inputs, num_inputs = materialise_with_count(
            deals.select("case", *_INPUT_COLUMNS).distinct()
        )
        weights = self.version.read(_WEIGHTS_TABLE)
        num_sectors = weights.filter(F.col("clue") == _BIAS_FEATURE).count()
        # Shuffle each feature's weights as one array, and only then explode to a row per sector.
        weights_by_feature = weights.groupBy("clue").agg(
            F.collect_list(F.struct("sector", "weight")).alias("weights")
        )
        scores = (
            skew_join(
                inputs.select("case", _explode_features()),
                weights_by_feature,
                ["clue"],
                spread_by=["case"],
            )
            .repartition(
                partitions_for_count(deals.sparkSession, num_inputs * num_sectors),
                "case",
            )
            .select("case", F.inline("weights"))
            .groupBy("case", "sector")
            .agg(F.sum("weight").alias("score"))
        )
        score_gap = F.max("score").over(Window.partitionBy("case")) - F.col("score")
        predictions = (
            scores.withColumn("behind", score_gap)
            .groupBy("case")
            .agg(
                F.min(F.when(F.col("behind") == 0, F.col("sector"))).alias(
                    "predicted_sector"
                ),
                F.round(1 / F.sum(F.exp(-F.col("behind"))), 6).alias("confidence"),
            )
        )
        return skew_join(
            deals, predictions, ["case"], spread_by=["id"], how="left"
        ).drop("case")


def train_and_test(deals: DataFrame, store: Store, test_from: date) -> DataFrame:
    """Fit on labelled deals dated before ``test_from`` and predict sectors for all other deals.

    Writes the model, ``predictions`` and ``metrics`` to the store. The metrics hold the accuracy of
    the model and of a majority-class baseline.
    """
    is_training = present("sector", "date") & (F.col("date") < test_from)

    def compute_accuracy(prediction: Column) -> Column:
        return F.avg((prediction == F.col("sector")).cast("int"))

    with store.update() as version:
        model = SectorModel.fit(deals.filter(is_training), version)
        predictions = version.replace(
            "predictions", model.predict(deals.filter(~is_training))
        )
        metrics = predictions.agg(
            F.count("sector").alias("tested"),
            compute_accuracy(F.col("predicted_sector")).alias("model_accuracy"),
            compute_accuracy(F.lit(model.commonest_sector())).alias(
                "baseline_accuracy"
            ),
        )
        report_metrics(version, metrics)
    return predictions
