"""Deal size model for estimating undisclosed amounts.

The log amount is modelled as a per-round intercept, plus a linear yearly trend, plus sector and
company effects. Effects are shrunk towards 0 when estimated from few deals. The model is a set of
small tables, fitted by aggregation and applied by joins, so the number of companies it covers is
not limited by a single machine's memory.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.cleaning.steps import keep_positive_amounts
from fundlens.functions.columns import present
from fundlens.models.evaluation import report_metrics
from fundlens.operators.joins import skew_join
from fundlens.sources.store import Store, Version

# Per effect column: the number of deals at which the observed effect is shrunk by half.
SHRINKAGE = {"sector": 10.0, "company_name": 3.0}

# Clipping bounds that stop placeholder dates and unit errors from distorting the fit.
_MAX_YEARS = 8.0
_MAX_RESIDUAL = 1.5
# Bound on log values that keeps their exponential a finite, positive double.
_MAX_LOG = 700.0
_MODEL_NOTE_KEY = "deal_size_model"


def _clip(value: Column, limit: float) -> Column:
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def _years_since(origin: date) -> Column:
    years = F.datediff("date", F.lit(origin)) / 365.25
    return F.coalesce(_clip(years, _MAX_YEARS), F.lit(0.0))


@dataclass(frozen=True)
class DealSizeModel:
    """Model persisted in a store version. Load it with ``DealSizeModel(store.current())``."""

    version: Version

    @classmethod
    def fit(
        cls,
        deals: DataFrame,
        origin: date,
        version: Version,
        shrinkage: Mapping[str, float] = SHRINKAGE,
    ) -> "DealSizeModel":
        """Fit the model on dated deals with positive amounts from the years up to ``origin``."""
        log_amount = F.log("funding_amount")
        years = _years_since(origin)
        count = F.col("deals")
        round_stats = deals.groupBy("round").agg(
            F.count(F.lit(1)).alias("deals"),
            F.avg(log_amount).alias("mean_size"),
            F.avg(years).alias("mean_years"),
            F.covar_pop(log_amount, years).alias("covariance"),
            F.var_pop(years).alias("variance"),
        )
        global_stats = version.replace("round_levels", round_stats).agg(
            (
                F.sum(count * F.col("covariance"))
                / (F.sum(count * F.col("variance")) + 1)
            ),
            *(
                F.sum(count * F.col(name)) / F.sum(count)
                for name in ("mean_size", "mean_years")
            ),
        )
        params = global_stats.toDF("growth", "mean_size", "mean_years").first().asDict()
        version.notes[_MODEL_NOTE_KEY] = {
            **params,
            "origin": origin.isoformat(),
            "effects": [],
        }

        model = cls(version)
        for name, prior_count in shrinkage.items():
            residual = _clip(log_amount - F.col("expected_size"), _MAX_RESIDUAL)
            effect = (F.sum(residual) / (F.count(residual) + prior_count)).alias(
                "effect"
            )
            scored = model.with_expected_size(deals).filter(F.col(name).isNotNull())
            version.replace(f"{name}_effects", scored.groupBy(name).agg(effect))
            version.notes[_MODEL_NOTE_KEY]["effects"].append(name)
        return model

    def with_expected_size(self, deals: DataFrame) -> DataFrame:
        """Add the model's ``expected_size`` and the round's mean ``round_size``, on a log scale.

        Unseen and null values add no effect. Both columns are null only without training data.
        """
        params = self.version.notes[_MODEL_NOTE_KEY]
        salt_cols = ["id"] if "id" in deals.columns else deals.columns
        round_means = self.version.read("round_levels").select(
            "round", "mean_size", "mean_years"
        )
        intercept, centre = (
            F.coalesce(c, F.lit(params[c])) for c in ("mean_size", "mean_years")
        )
        trend = F.lit(params["growth"]) * (
            _years_since(date.fromisoformat(params["origin"])) - centre
        )
        scored = (
            skew_join(deals, round_means, ["round"], spread_by=salt_cols, how="left")
            .withColumns({"round_size": intercept, "expected_size": intercept + trend})
            .drop("mean_size", "mean_years")
        )
        adjusted_size = F.col("expected_size") + F.coalesce("effect", F.lit(0.0))
        for name in params["effects"]:
            effects = self.version.read(f"{name}_effects")
            scored = skew_join(
                scored,
                effects,
                [name],
                spread_by=salt_cols,
                how="left",
                keys_from=deals,
            )
            scored = scored.withColumn("expected_size", adjusted_size).drop("effect")
        return scored

    def predict(self, deals: DataFrame) -> DataFrame:
        """Add ``predicted_amount`` and, for comparison, the round's ``baseline_amount``."""
        # Round off floating-point noise so results are reproducible regardless of summation order.
        amounts = {
            "predicted_amount": F.exp(
                F.round(_clip(F.col("expected_size"), _MAX_LOG), 6)
            ),
            "baseline_amount": F.exp("round_size"),
        }
        scored = self.with_expected_size(deals)
        return scored.withColumns(amounts).drop("expected_size", "round_size")


def estimate_undisclosed(deals: DataFrame, store: Store, origin: date) -> DataFrame:
    """Fit on disclosed amounts and return the deals without one, adding ``estimated_amount``.

    Writes the model and these ``estimates`` to the store.
    """
    disclosed = keep_positive_amounts(deals).filter(present("date"))
    with store.update() as version:
        model = DealSizeModel.fit(disclosed, origin, version)
        predicted = model.predict(deals.filter(~present("funding_amount")))
        columns = (name for name in deals.columns if name != "funding_amount")
        estimates = predicted.select(
            *columns, F.col("predicted_amount").alias("estimated_amount")
        )
        return version.replace("estimates", estimates)


def train_and_test(deals: DataFrame, store: Store, test_from: date) -> DataFrame:
    """Fit on the deals before ``test_from`` and return the test deals with their predictions.

    Writes the model, ``predictions`` and ``metrics`` to the store. The metrics are the RMSE of log
    amounts for the model and for the baseline, the round's geometric mean.
    """
    valid_deals = keep_positive_amounts(deals)
    is_test = F.col("date") >= test_from

    def log_rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.log(prediction_col) - F.log("funding_amount")) ** 2))

    with store.update() as version:
        model = DealSizeModel.fit(valid_deals.filter(~is_test), test_from, version)
        predictions = version.replace(
            "predictions", model.predict(valid_deals.filter(is_test))
        )
        metrics = predictions.agg(
            F.count(F.lit(1)).alias("tested"),
            log_rmse("predicted_amount").alias("model_error"),
            log_rmse("baseline_amount").alias("baseline_error"),
        )
        report_metrics(version, metrics)
    return predictions
