"""Evaluate the models against holdout outcomes and simple baselines, and test them on sparse histories."""

from __future__ import annotations

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest

from tallyhouse.errors import MissingModel
from tallyhouse.models import customers, queries, recommendations, segments
from tallyhouse.models.regression import BINOMIAL, Regression
from tallyhouse.plans.calendar import stored_sales
from tallyhouse.plans.sales import purchases
from tallyhouse.plans.sql import DATED_SALES, PURCHASES
from tallyhouse.reports.customers import purchase_profiles
from tallyhouse.reports.sql import CUSTOMER_RFM
from tallyhouse.sources.dataset import Dataset
from tallyhouse.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    sale,
    sample_folder,
    collect_sorted_tuples,
    write_tables,
)

CUTOFF_RELATIVE_PURCHASES_SQL = (
    f"(SELECT *, sale_day - DATE '2024-12-01' AS days FROM {PURCHASES})"
)

# Reference SQL for the non-prediction columns of each model's output.
REFERENCE_SQL = {
    queries.churn_prediction: f"""
        SELECT customer_id, NOT bool_or(days BETWEEN 1 AND 90) AS churned
        FROM {CUTOFF_RELATIVE_PURCHASES_SQL} GROUP BY ALL HAVING min(days) <= 0""",
    queries.customer_value_forecast: f"""
        SELECT customer_id, coalesce(sum(revenue) FILTER (days BETWEEN -89 AND 0), 0) AS past_spend,
            coalesce(sum(revenue) FILTER (days BETWEEN 1 AND 90), 0) AS actual_spend
        FROM {CUTOFF_RELATIVE_PURCHASES_SQL} GROUP BY ALL HAVING min(days) <= 0""",
    queries.customer_segments: f"SELECT customer_id, recency_days, purchase_days, spend FROM ({CUSTOMER_RFM})",
    queries.item_recommendations: f"""
        WITH bought AS (SELECT DISTINCT customer_id, item_id FROM {CUTOFF_RELATIVE_PURCHASES_SQL} WHERE days <= 0)
        SELECT customer_id,
            unnest(generate_series(1, least(10, (SELECT count(DISTINCT item_id) FROM bought) - count(*)))) AS "position"
        FROM bought GROUP BY customer_id""",
    queries.demand_forecast: f"""
        SELECT item_id, week_start, coalesce(sum(quantity), 0) AS actual_units
        FROM (
            SELECT item_id, DATE '2025-02-03' + unnest([0, 7, 14, 21]) AS week_start
            FROM {PURCHASES} WHERE sale_day <= '2025-02-02' GROUP BY item_id
        ) LEFT JOIN {PURCHASES} USING (item_id, week_start) GROUP BY ALL""",
    queries.refund_risk: f"""
        SELECT id, EXISTS (
            FROM {DATED_SALES} AS back
            WHERE back.payment_amount < 0 AND back.customer_id = bought.customer_id AND back.item_id = bought.item_id
                AND back.sale_day - bought.sale_day BETWEEN 0 AND 30
        ) AS refunded
        FROM {PURCHASES} AS bought WHERE month_start = '2025-01-01'""",
}
PREDICTION_COLUMNS = {
    queries.churn_prediction: ["churn_probability"],
    queries.customer_value_forecast: ["predicted_spend"],
    queries.customer_segments: ["segment"],
    queries.item_recommendations: ["item_id", "score"],
    queries.demand_forecast: ["forecast_units"],
    queries.refund_risk: ["refund_probability"],
}
SPARSE_HISTORIES = {
    "empty": [],
    "one sale": [sale(20241130)],
    "odd sales": [
        sale(20240601, 1, 1, "99999999.99", quantity=10**12),
        sale(20240902, 2, 1, quantity=None),
        sale(20240903, 3, 1, quantity=-4),
        sale(20241201, 2, 2, quantity=0),
        sale(20241202, 1, 2),
        sale(20241120, 4, 3, None),
        sale(20241120, 4, 4, "0.00"),
        sale(20241121, 3, -5, "0.01", quantity=-1),
        sale(19990101, 5, 6),
        sale(20250101, 1, 1, quantity=None),
        sale(20250131, 1, 1, "-10.00", city_id=2),
        sale(20250131, 1, 1),
        sale(20250102, 2, 2),
        sale(20250202, 2, 2, "-10.00"),
        sale(20250301, 3, -5),
        sale(20250302, 3, 1),
    ],
}


@pytest.fixture(scope="module")
def history() -> str:
    return sample_folder("sf0.1")


def read_sample_purchases(spark, scale: str):
    return purchases(stored_sales(Dataset(spark, sample_folder(scale)).read))


def run_and_validate_query(spark, query, data_dir: str) -> pd.DataFrame:
    """Return the query result after checking it against the reference SQL and for finite, non-negative predictions."""
    df = query(spark, data_dir)
    assert_matches_sql(
        df.drop(*PREDICTION_COLUMNS[query]), data_dir, REFERENCE_SQL[query]
    )
    result = df.toArrow().to_pandas()
    predictions = result[PREDICTION_COLUMNS[query]].to_numpy(float)
    assert np.isfinite(predictions).all() and (predictions >= 0).all()
    return result


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_model_outperforms_recency_and_constant_baselines(spark, history):
    recency_sql = f"SELECT customer_id, -max(days) AS recency FROM {CUTOFF_RELATIVE_PURCHASES_SQL} WHERE days <= 0 GROUP BY ALL"
    result = run_and_validate_query(spark, queries.churn_prediction, history).merge(
        connect(history).execute(recency_sql).df()
    )
    assert area_under_roc(result.churn_probability, result.churned) > area_under_roc(
        result.recency, result.churned
    )
    assert (
        (result.churn_probability - result.churned) ** 2
    ).mean() < 0.9 * result.churned.var()


def test_value_forecast_ranks_better_than_past_spend_and_approximates_total(
    spark, history
):
    result = run_and_validate_query(
        spark, queries.customer_value_forecast, history
    ).astype(float)
    rank_correlation = result.rank().corr().actual_spend
    assert rank_correlation.predicted_spend > rank_correlation.past_spend
    inliers = result[result.past_spend < result.past_spend.max()]
    assert inliers.predicted_spend.sum() == pytest.approx(
        inliers.actual_spend.sum(), rel=0.25
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_are_ordered_by_spend(spark, scale):
    result = run_and_validate_query(
        spark, queries.customer_segments, sample_folder(scale)
    )
    log_features = np.log1p(result[list(segments.FEATURES)].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.spend.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == result.segment).mean() > 0.98
    assert (
        squared_distances[result.index, result.segment].sum()
        < 0.3 * (scaled_features**2).to_numpy().sum()
    )


def compute_lift_over_best_sellers(spark, data_dir: str) -> float:
    """Return the ratio of recommendation hits to hits for the top ten best sellers each customer has not yet bought."""
    result = run_and_validate_query(
        spark, queries.item_recommendations, data_dir
    ).sort_values(["customer_id", "position"])
    assert (result.groupby("customer_id").score.diff().dropna() <= 0).all()
    purchases_df = (
        connect(data_dir)
        .execute(
            f"SELECT customer_id, item_id, days FROM {CUTOFF_RELATIVE_PURCHASES_SQL}"
        )
        .df()
    )
    train_df = purchases_df[purchases_df.days <= 0].drop_duplicates(
        ["customer_id", "item_id"]
    )
    train_pairs, holdout_pairs, recommended_pairs = (
        set(zip(df.customer_id, df.item_id, strict=True))
        for df in (train_df, purchases_df[purchases_df.days.between(1, 90)], result)
    )
    assert len(recommended_pairs) == len(result) and recommended_pairs.isdisjoint(
        train_pairs
    )
    assert set(result.item_id) <= set(train_df.item_id)

    best_sellers = list(
        train_df.item_id.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_pairs = set()
    for customer in set(train_df.customer_id):
        eligible_pairs = (
            (customer, item)
            for item in best_sellers
            if (customer, item) not in train_pairs
        )
        baseline_pairs.update(
            pair for _, pair in zip(range(10), eligible_pairs, strict=False)
        )
    return len(recommended_pairs & holdout_pairs) / len(baseline_pairs & holdout_pairs)


def test_recommendations_exclude_purchased_items_and_outperform_best_sellers(
    spark, history
):
    assert compute_lift_over_best_sellers(spark, history) > 1.5


def test_recommendations_meet_baseline_with_far_more_niches_than_segments(
    spark, tmp_path
):
    rng = Random(6)
    sales = [
        sale(
            day,
            rng.choice([rng.randrange(6), 6 + customer % 300 * 8 + rng.randrange(8)]),
            customer,
        )
        for customer in range(3_000)
        for day in (*range(20241101, 20241107), 20250101, 20250102)
    ]
    assert (
        compute_lift_over_best_sellers(spark, write_tables(tmp_path, f_sales=sales))
        >= 1
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_demand_forecast_outperforms_naive_last_week_baseline(spark, scale):
    data_dir = sample_folder(scale)
    last_week_sql = f"SELECT item_id, sum(quantity) AS repeated FROM {PURCHASES} WHERE week_start = '2025-01-27' GROUP BY 1"
    result = run_and_validate_query(spark, queries.demand_forecast, data_dir)
    result = result.merge(connect(data_dir).execute(last_week_sql).df(), how="left")
    errors = (
        result[["forecast_units", "repeated"]]
        .fillna(0)
        .sub(result.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units < errors.repeated
    assert result.forecast_units.sum() == pytest.approx(
        result.actual_units.sum(), rel=0.15
    )


def test_refund_risk_meets_auc_and_calibration_thresholds(spark, history):
    result = run_and_validate_query(spark, queries.refund_risk, history)
    assert area_under_roc(result.refund_probability, result.refunded) > 0.65
    assert result.refund_probability.mean() == pytest.approx(
        result.refunded.mean(), rel=0.25
    )


@pytest.mark.parametrize("sales", SPARSE_HISTORIES)
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_sparse_histories_produce_valid_predictions(spark, tmp_path, query, sales):
    run_and_validate_query(
        spark, query, write_tables(tmp_path, f_sales=SPARSE_HISTORIES[sales])
    )


@pytest.mark.parametrize(
    ("query", "kept", "outcome"),
    [
        (queries.churn_prediction, "date_id <= 20241201", ["churned"]),
        (queries.customer_value_forecast, "date_id <= 20241201", ["actual_spend"]),
        (queries.item_recommendations, "date_id <= 20241201", []),
        (queries.demand_forecast, "date_id <= 20250202", ["actual_units"]),
        (
            queries.refund_risk,
            "date_id <= 20241231 OR (date_id <= 20250131 AND payment_amount > 0)",
            ["refunded"],
        ),
    ],
    ids=["churn", "value", "recommendations", "demand", "refunds"],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, tmp_path, query, kept, outcome
):
    full_dir = sample_folder("sf0.01")
    truncated_dir = write_tables(tmp_path)
    connect(full_dir).execute(
        f"COPY (FROM f_sales WHERE {kept} ORDER BY hash(id)) TO '{truncated_dir}/f_sales.parquet'"
    )
    assert_same_rows(
        *(
            query(spark, data_dir).drop(*outcome).collect()
            for data_dir in (truncated_dir, full_dir)
        )
    )


def test_recommendations_are_top_unpurchased_items_from_saved_ranking(
    spark, warehouse, as_if_large
):
    purchase_counts_df = recommendations.count_item_purchases(
        read_sample_purchases(spark, "sf0.001"), queries.CUTOFF
    )
    recommendations.fit_segments(warehouse, purchase_counts_df, tastes=4)
    purchased_pairs = set(
        collect_sorted_tuples(purchase_counts_df, "customer_id", "item_id")
    )
    ranking = collect_sorted_tuples(
        warehouse.read(recommendations.SEGMENT_RANKINGS), "taste", "-score", "item_id"
    )
    expected = []
    for customer, segment in collect_sorted_tuples(
        warehouse.read(recommendations.CUSTOMER_SEGMENTS)
    ):
        candidates = [
            item
            for item_segment, _, item in ranking
            if item_segment == segment and (customer, item) not in purchased_pairs
        ]
        expected += [
            (customer, position, item)
            for position, item in enumerate(candidates[:10], start=1)
        ]
    assert (
        collect_sorted_tuples(
            recommendations.recommend_items(warehouse, purchase_counts_df).drop("score")
        )
        == expected
    )


def test_segment_sizes_are_saved_with_centroids(spark, warehouse):
    profiles_df = purchase_profiles(
        read_sample_purchases(spark, "sf0.01"), date(2025, 3, 16)
    )
    segments.fit_segments(warehouse, profiles_df)
    assignments_df = segments.assign_segments(
        Warehouse(spark, warehouse.root), profiles_df
    )
    sizes = collect_sorted_tuples(
        warehouse.read(segments.SEGMENTS), "segment", "customers"
    )
    assert sizes == collect_sorted_tuples(assignments_df.groupBy("segment").count())


def test_regression_handles_constant_collinear_and_perfectly_separating_features(spark):
    train_df = spark.range(400).selectExpr(
        "1D AS constant", "id / 100 AS size", "id / 100 AS same", "id >= 200 AS big"
    )
    probability = Regression.fit(
        "trial", BINOMIAL, ["constant", "size", "same"], train_df, train_df.big
    ).prediction()
    assert train_df.where((probability > 0.5) == train_df.big).count() == 400


@pytest.mark.parametrize("count", [2, 36])
def test_regression_learns_weights_from_small_training_sets(spark, count):
    train_df = spark.range(count).selectExpr(
        "double(id) AS size", f"id >= {count} / 2 AS big"
    )
    labels = train_df.big, ~train_df.big, train_df.big.isNotNull()
    increasing_model, decreasing_model, constant_model = (
        Regression.fit("trial", BINOMIAL, ["size"], train_df, label) for label in labels
    )
    assert increasing_model.weights["size"] > 0 > decreasing_model.weights["size"]
    assert constant_model.weights == {"size": 0} and constant_model.intercept > 0


def test_regression_save_and_load_round_trip(spark, warehouse):
    model = Regression("trial", BINOMIAL, -1 / 3, {"height": 1e-9, "width": -2.5})
    Regression("trial", BINOMIAL, 0.0, {"depth": 1.0}).save(warehouse)
    model.save(warehouse)
    assert Regression.load(Warehouse(spark, warehouse.root), "trial") == model
    with pytest.raises(MissingModel):
        Regression.load(warehouse, customers.CHURN)
