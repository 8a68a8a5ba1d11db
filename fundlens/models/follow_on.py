"""Predict from a company's first funding day whether it will raise again within two years.

A logistic regression uses three features: the size of the first investments relative to their
round, sector and year, the number of investors, and the follow-on rate of the starting round.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.columns import present
from fundlens.models.deal_size import SHRINKAGE, DealSizeModel
from fundlens.models.evaluation import report_metrics
from fundlens.operators.joins import skew_join
from fundlens.sources.scratch import materialise, materialise_with_count
from fundlens.sources.store import Store, Version

# Deals before the start of this window count as part of the first funding.
FOLLOW_ON_DAYS = (31, 730)

_REGRESSION = "regression"
_ROUND_RATES_TABLE = "round_follow_on_rates"
_RATE_SHRINKAGE = 20.0
_PROBABILITY_DIGITS = 5


def first_day_deals(deals: DataFrame) -> DataFrame:
    """Return the deals on each company's earliest date, labelled with ``followed_on``."""
    valid_deals = deals.filter(present("company_name", "date"))
    # The collected set is bounded by the number of calendar days, however many deals a company has.
    company_dates = valid_deals.groupBy("company_name").agg(
        F.collect_set("date").alias("days")
    )
    has_follow_on = F.exists(
        "days", lambda day: F.datediff(day, "date").between(*FOLLOW_ON_DAYS)
    )
    first_dates = company_dates.withColumn("date", F.array_min("days")).select(
        "company_name", "date", has_follow_on.alias("followed_on")
    )
    return skew_join(
        valid_deals, first_dates, ["company_name", "date"], spread_by=["id"]
    )


@dataclass(frozen=True)
class FollowOnModel:
    """Model persisted in a store version. ``regression`` is None if there was no training data."""

    version: Version
    regression: LogisticRegressionModel | None = None

    @classmethod
    def fit(
        cls, first_deals: DataFrame, origin: date, version: Version
    ) -> "FollowOnModel":
        """Fit the model on ``first_day_deals`` from the years up to ``origin``."""
        DealSizeModel.fit(first_deals, origin, version, {"sector": SHRINKAGE["sector"]})
        centred_label = F.col("followed_on").cast("int") - 0.5
        lift = F.sum(centred_label) / (F.count(centred_label) + _RATE_SHRINKAGE)
        first_rounds = first_deals.select(
            "company_name", "round", "followed_on"
        ).distinct()
        version.replace(
            _ROUND_RATES_TABLE, first_rounds.groupBy("round").agg(lift.alias("lift"))
        )

        examples, count = materialise_with_count(cls(version)._companies(first_deals))
        if count == 0:
            version.forget(_REGRESSION)
            return cls(version)
        labelled = examples.withColumn("label", F.col("followed_on").cast("double"))
        LogisticRegression(regParam=1e-3).fit(labelled).save(
            version.new_folder(_REGRESSION)
        )
        # Reload: a newly fitted model references the session, which can't be serialised for executors.
        return cls.load(version)

    @classmethod
    def load(cls, version: Version) -> "FollowOnModel":
        """Load a saved model."""
        if _REGRESSION not in version.tables:
            return cls(version)
        return cls(
            version, LogisticRegressionModel.load(version.folders(_REGRESSION)[0])
        )

    def predict(self, first_deals: DataFrame) -> DataFrame:
        """Score each company in the output of ``first_day_deals``.

        Returns one row per company with ``first_date``, ``followed_on`` and ``probability``.
        """
        companies = self._companies(first_deals)
        probability = F.lit(None).cast("double")
        if self.regression is not None:
            companies = self.regression.transform(companies)
            probability = F.round(
                vector_to_array("probability")[1], _PROBABILITY_DIGITS
            )
        predictions = companies.withColumn("probability", probability)
        return predictions.select(
            "company_name", "first_date", "followed_on", "probability"
        )

    def _companies(self, first_deals: DataFrame) -> DataFrame:
        scored = DealSizeModel(self.version).with_expected_size(first_deals)
        rates = self.version.read(_ROUND_RATES_TABLE)
        with_rates = skew_join(
            scored, rates, ["round"], spread_by=["company_name"], how="left"
        )
        features = {
            "relative_size": F.avg(
                F.tanh(F.log("funding_amount") - F.col("expected_size"))
            ),
            "backers": F.log(F.greatest(F.count_distinct("investor"), F.lit(1))),
            "round_lift": F.avg("lift"),
        }
        companies = with_rates.groupBy("company_name").agg(
            F.min("date").alias("first_date"),
            F.bool_or("followed_on").alias("followed_on"),
            *(
                F.coalesce(value, F.lit(0.0)).alias(name)
                for name, value in features.items()
            ),
        )
        return VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(companies)


def compute_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC ``auc`` and the number of companies ``tested``.

    Ties count half. The unpartitioned window has one row per rounded probability, 100,001 at most.
    """
    positives, negatives = F.col("yes"), F.col("no")
    class_counts = predictions.groupBy("probability").agg(
        F.count_if("followed_on").cast("double").alias("yes"),
        F.count_if(~F.col("followed_on")).cast("double").alias("no"),
    )
    negatives_below = (
        F.sum(negatives).over(Window.orderBy("probability")) - negatives / 2
    )
    return class_counts.withColumn("outranked", negatives_below).agg(
        F.coalesce(F.sum(positives + negatives), F.lit(0)).cast("long").alias("tested"),
        F.try_divide(
            F.sum(positives * F.col("outranked")), F.sum(positives) * F.sum(negatives)
        ).alias("auc"),
    )


def train_and_test(
    deals: DataFrame, store: Store, test_from: date, evaluate_before: date
) -> DataFrame:
    """Fit on the companies first funded before ``test_from``, and predict for all later ones.

    Writes the model, ``predictions`` and ``metrics`` to the store. Only companies first funded
    before ``evaluate_before`` are evaluated, as the others lack a full two-year observation window.
    """
    first_deals = materialise(first_day_deals(deals))
    is_test = F.col("date") >= test_from
    with store.update() as version:
        model = FollowOnModel.fit(first_deals.filter(~is_test), test_from, version)
        predictions = version.replace(
            "predictions", model.predict(first_deals.filter(is_test))
        )
        evaluation_set = predictions.filter(F.col("first_date") < evaluate_before)
        report_metrics(version, compute_auc(evaluation_set))
    return predictions
