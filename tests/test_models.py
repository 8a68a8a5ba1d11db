"""Tests for model performance against baselines, determinism and absence of data leakage."""

import math
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundlens.models import (
    deal_size,
    follow_on,
    forecasts,
    queries,
    recommendations,
    sectors,
)
from fundlens.models.evaluation import METRICS_TABLE
from fundlens.models.queries import TEST_FROM
from fundlens.models.segments import FEATURE_COLUMNS, segment_investors
from fundlens.sources.store import Store
from fundlens.sources.tables import read_table
from tests.brute_force import count_shared_events
from tests.comparison import assert_rows, collect_rows
from tests.samples import read_rows, make_stored_deals, table


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def read_dated_deals(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/companies.parquet").dropna(subset="date")


def perturb_test_period(deals, column, value):
    """Set ``column`` to ``value`` for deals on or after ``TEST_FROM``, then repartition."""
    perturbed = F.when(F.col("date") >= TEST_FROM, value).otherwise(F.col(column))
    return deals.withColumn(column, perturbed).repartition(3)


def test_deal_size_model_beats_round_mean_baseline(spark, medium_dir, store):
    deals = read_dated_deals(medium_dir).fillna({"round": "none"})
    training = deals[deals.date < TEST_FROM]
    result = queries.predict_deal_amount(spark, medium_dir, store.path).toPandas()
    log_amounts = np.log(training.funding_amount)
    baseline = (
        result["round"]
        .fillna("none")
        .map(log_amounts.groupby(training["round"]).mean())
    )
    rmses = [
        math.sqrt(((estimate - np.log(result.funding_amount)) ** 2).mean())
        for estimate in (
            np.log(result.predicted_amount),
            baseline.fillna(log_amounts.mean()),
        )
    ]
    assert sorted(result.id) == sorted(deals.id[deals.date >= TEST_FROM])
    assert rmses[0] <= 0.97 * rmses[1]
    assert tuple(store.read(METRICS_TABLE).first()) == pytest.approx(
        (len(result), *rmses)
    )


def test_saved_deal_size_model_handles_nulls_and_unseen_categories(spark, store):
    training = make_stored_deals(
        spark, {"funding_amount": 10.0}, {"funding_amount": 1000.0}
    )
    deal_size.train_and_test(training, store, TEST_FROM)
    unseen = {"round": "Mezzanine", "sector": None, "company_name": None, "date": None}
    new_deals = make_stored_deals(spark, {"funding_amount": None}, unseen)
    scored = deal_size.DealSizeModel(store.current()).predict(new_deals).collect()
    assert [row.predicted_amount for row in scored] == pytest.approx(
        [100, 100], rel=1e-5
    )


def test_imputed_amounts_beat_round_mean_baseline(spark, medium_dir, store):
    deals = read_table(spark, medium_dir, "companies")
    disclosed = F.when(F.xxhash64("id") % 5 != 0, F.col("funding_amount"))
    masked = deals.withColumns(
        {"truth": F.col("funding_amount"), "funding_amount": disclosed}
    )
    result = deal_size.estimate_undisclosed(masked, store, TEST_FROM).toPandas()
    y_true = np.log(result.truth)
    means = y_true.groupby(result["round"].fillna("none")).transform("mean")
    assert len(result) == masked.where("funding_amount IS NULL").count()
    assert ((np.log(result.estimated_amount) - y_true) ** 2).mean() < (
        (means - y_true) ** 2
    ).mean()


@pytest.mark.parametrize(
    ("model", "target", "other_value", "outputs"),
    [
        (deal_size, "funding_amount", 1.0, ["predicted_amount"]),
        (sectors, "sector", "Toys", ["predicted_sector", "confidence"]),
    ],
)
def test_predictions_are_independent_of_test_labels_and_partitioning(
    spark, small_dir, store, model, target, other_value, outputs
):
    deals = read_table(spark, small_dir, "companies")
    original, perturbed = (
        sorted(
            model.train_and_test(df, store, TEST_FROM).select("id", *outputs).collect()
        )
        for df in (deals, perturb_test_period(deals, target, other_value))
    )
    assert original == perturbed


def test_sector_model_beats_majority_class_baseline(spark, medium_dir, store):
    result = queries.predict_missing_sector(spark, medium_dir, store.path).toPandas()
    labelled = result.dropna(subset="sector")
    accuracy = (labelled.sector == labelled.predicted_sector).mean()
    assert (
        result.predicted_sector.notna().all() and result.confidence.between(0, 1).all()
    )
    assert accuracy >= labelled.sector.value_counts(normalize=True).max() + 0.2
    assert store.read(METRICS_TABLE).first().model_accuracy == pytest.approx(accuracy)


def test_saved_sector_model_uses_company_name_and_falls_back_to_prior(spark, store):
    toys = [{"company_name": f"{name} Toys", "sector": "Toys"} for name in "ABC"]
    sectors.train_and_test(make_stored_deals(spark, *toys, *[{}] * 7), store, TEST_FROM)
    null_features = {"company_name": None, "investor": None}
    new_deals = make_stored_deals(spark, {"company_name": "New TOYS"}, null_features)
    scored = (
        sectors.SectorModel(store.current()).predict(new_deals).orderBy("id").collect()
    )
    assert [row.predicted_sector for row in scored] == ["Toys", "Retail"]
    assert scored[1].confidence == pytest.approx(0.7)


def test_sector_scoring_does_not_shuffle_by_sector(
    spark, store, no_broadcast, written_plans
):
    deals = make_stored_deals(
        spark, {}, {"company_name": "Toy Box", "sector": "Toys"}, {"sector": None}
    )
    predictions = sectors.train_and_test(deals, store, TEST_FROM)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((case#.*)", "\n".join(written_plans)
    )
    assert shuffle_keys and not any("sector#" in key for key in shuffle_keys)
    assert_rows(predictions.select("id", "predicted_sector"), [(3, "Retail")])


def test_follow_on_model_meets_auc_threshold_and_reloads(spark, large_dir, store):
    deals = read_dated_deals(large_dir).dropna(subset="company_name")
    dates = pd.to_datetime(deals.date)
    days_since_first = (
        dates - dates.groupby(deals.company_name).transform("min")
    ).dt.days
    labels = deals.assign(again=days_since_first.between(31, 730)).groupby(
        "company_name"
    )
    labels = labels.agg({"date": "min", "again": "any"}).query(
        "date >= @queries.FOLLOW_ON_TEST_FROM"
    )

    predictions = queries.predict_follow_on(spark, large_dir, store.path)
    assert_rows(predictions.drop("probability"), labels.itertuples(name=None))
    eval_df = predictions.where(F.year("first_date") < 2023).toPandas()
    pos = eval_df.followed_on.sum()
    neg = (~eval_df.followed_on).sum()
    auc = (
        eval_df.probability.rank()[eval_df.followed_on].sum() - pos * (pos + 1) / 2
    ) / (pos * neg)
    assert auc >= 0.62
    assert store.read(METRICS_TABLE).first().auc == pytest.approx(auc)

    first_deals = follow_on.first_day_deals(read_table(spark, large_dir, "companies"))
    unlabelled = first_deals.where(F.year("date") >= 2021).withColumn(
        "followed_on", F.lit(False)
    )
    rescored = follow_on.FollowOnModel.load(store.current()).predict(unlabelled)
    assert_rows(
        rescored.drop("followed_on"), collect_rows(predictions.drop("followed_on"))
    )


def test_investor_segments_are_compact_and_deterministic(spark, medium_dir, store):
    deals = read_table(spark, medium_dir, "companies")
    investors = segment_investors(deals, store)
    result = investors.toPandas()
    features = result[list(FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(result.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.97
    assert (
        distances[result.index, result.segment].sum()
        <= 0.45 * (scaled.to_numpy() ** 2).sum()
    )
    segment_sizes = store.read("segments").select("segment", "investors")
    assert_rows(segment_sizes, Counter(result.segment).items())
    assert_rows(segment_investors(deals.repartition(5), store), collect_rows(investors))


def test_recommendations_match_brute_force(spark, small_dir, store, no_broadcast):
    deals = [
        d
        for d in read_rows(small_dir, "companies")
        if d["date"] and d["date"] < TEST_FROM
    ]
    partners = count_shared_events(deals)
    investors_by_company = defaultdict(set)
    expected = []
    for deal in deals:
        if None not in (deal["company_name"], deal["investor"]):
            investors_by_company[deal["company_name"]].add(deal["investor"])
    holdings = Counter(
        inv for current in investors_by_company.values() for inv in current
    )
    for company, current in investors_by_company.items():
        sources = [(holdings, holdings.total())]
        sources += [
            (partners[inv], partners[inv].total() + 20)
            for inv in current & partners.keys()
        ]
        scores = {
            inv: max(n[inv] / total for n, total in sources)
            for inv in holdings.keys() - current
        }
        top_scores = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:5]
        expected += [
            (company, rank, *entry) for rank, entry in enumerate(top_scores, start=1)
        ]
    assert_rows(queries.recommend_investors(spark, small_dir, store.path), expected)


def test_recommends_only_remaining_investor_for_widely_backed_company(spark, store):
    acme_deals = ({"investor": f"Fund {i}"} for i in range(100))
    deals = make_stored_deals(
        spark, *acme_deals, {"company_name": "Other", "investor": "Zenith"}
    )
    recommended = recommendations.train_and_test(deals, store, TEST_FROM)
    for_acme = recommended.where("company_name = 'Acme'")
    assert_rows(for_acme.select("rank", "investor"), [(1, "Zenith")])


def test_generate_candidates_keeps_top_k_per_company(spark):
    acme_deals = [{"investor": f"Fund {i}"} for i in range(6)]
    others = [
        {"company_name": f"Firm {i}", "investor": f"{prefix} {i}"}
        for i in range(6)
        for prefix in ("Fund", "Partner")
    ]
    result = recommendations.generate_candidates(
        make_stored_deals(spark, *acme_deals, *others), 2
    )
    for_acme = result.where("company_name = 'Acme'").select(
        "investor", "score", "popularity"
    )
    assert_rows(for_acme, [(f"Partner {i}", 1 / 18, 1 / 18) for i in range(2)])


def test_recommendations_beat_popularity_baseline(spark, medium_dir, store):
    recommended = queries.recommend_investors(spark, medium_dir, store.path).toPandas()
    hits = recommended.merge(
        read_dated_deals(medium_dir), on=["company_name", "investor"]
    )
    metrics = store.read(METRICS_TABLE).first()
    assert (hits.date >= TEST_FROM).all()
    assert (
        hits.company_name.nunique() == metrics.model_hits >= 1.1 * metrics.baseline_hits
    )


def test_forecast_beats_prior_year_baseline_without_leakage(spark, large_dir, store):
    forecast = queries.forecast_monthly_deals(spark, large_dir, store.path)
    result = forecast.toPandas()
    model_error, baseline_error = (
        (estimate - result.actual_deals).abs().sum()
        for estimate in (result.forecast_deals, result.baseline_deals)
    )
    assert model_error <= 0.9 * baseline_error

    deals = perturb_test_period(
        read_table(spark, large_dir, "companies"), "sector", "Toys"
    )
    perturbed_forecast = forecasts.forecast_year(deals, 2018, 2024).drop("actual_deals")
    assert_rows(perturbed_forecast, collect_rows(forecast.drop("actual_deals")))


def test_forecast_extrapolates_linear_trend_and_keeps_inactive_sector_at_zero(spark):
    months = [
        date(year, month, 1) for year in (2021, 2022, 2023) for month in range(1, 13)
    ]
    rising = [
        ("Rising", month) for count, month in enumerate(months, 1) for _ in range(count)
    ]
    deals = table(spark, "sector string, date date", [*rising, ("Dead", months[0])])
    result = (
        forecasts.forecast_year(deals, 2021, 2024)
        .orderBy("sector", "month_start")
        .collect()
    )
    assert [row.baseline_deals for row in result] == [0] * 12 + list(range(25, 37))
    expected = pytest.approx([0] * 12 + list(range(37, 49)), rel=0.01)
    assert [row.forecast_deals for row in result] == expected


def test_predictions_are_null_without_training_data(spark, store):
    deals = make_stored_deals(spark, {"date": date(2024, 6, 1)})
    predictions = {
        "predicted_amount": deal_size.train_and_test(deals, store, TEST_FROM),
        "confidence": sectors.train_and_test(deals, store, TEST_FROM),
        "probability": follow_on.train_and_test(deals, store, TEST_FROM, TEST_FROM),
    }
    for column, df in predictions.items():
        assert_rows(df.select(column), [(None,)])


def test_models_handle_edge_cases_and_tiny_datasets(
    spark, awkward_dir, store, no_broadcast
):
    split = date(2022, 1, 1)
    outlier = {
        "id": 1000,
        "company_name": "New",
        "date": split,
        "funding_amount": 1e300,
    }
    tiny_df = make_stored_deals(spark, {"id": 1001, "investor": "Other"}, outlier)
    for deals in (
        tiny_df,
        tiny_df.unionByName(read_table(spark, awkward_dir, "companies")),
    ):
        size_preds = deal_size.train_and_test(deals, store, split).collect()
        assert size_preds and all(
            0 < row.predicted_amount < math.inf for row in size_preds
        )
        sector_preds = sectors.train_and_test(deals, store, split).collect()
        assert sector_preds and all(0 <= row.confidence <= 1 for row in sector_preds)
        follow_on_preds = follow_on.train_and_test(deals, store, split, split).collect()
        assert follow_on_preds and all(
            0 <= row.probability <= 1 for row in follow_on_preds
        )
        assert {
            row.segment for row in segment_investors(deals, store).collect()
        } <= set(range(5))
