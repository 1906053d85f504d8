"""Test models against simple baselines on held-out data, for data leakage, and on edge cases."""

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from starmart.functions.duckdb_sql import DENORMALIZED_FACTS
from starmart.models import jobs as models
from starmart.models.forecast import backtest_forecast
from starmart.models.repeat_purchase import predict_returns
from starmart.reports.duckdb_sql import CUSTOMER_RFM
from starmart.reports.sales import daily_category_sales
from starmart.sources.datasets import read_star
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    run_duckdb_sql,
    make_staged_row,
    collect_tuples,
    write_tables,
)


def build_sales_sql(*non_null_columns):
    """Build a `sales` CTE of the dated facts where the given columns are not null.

    The added `days_ago` column is the number of days before the latest of those sales.
    """
    return f"""WITH {DENORMALIZED_FACTS}, sales AS (
        SELECT *, (max(full_date) OVER () - full_date)::INT AS days_ago FROM facts
        WHERE full_date IS NOT NULL AND COLUMNS({list(non_null_columns)}) IS NOT NULL)"""


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def best_clustering_cost(points, num_clusters):
    """Return the lowest k-means cost over 20 random restarts of Lloyd's algorithm."""
    costs = []
    for seed in range(20):
        centroids = np.random.default_rng(seed).choice(
            points, num_clusters, replace=False
        )
        for _ in range(60):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def area_under_curve(scores, labels):
    positive = scores[labels][:, None]
    negative = scores[~labels][None]
    return ((positive > negative) + 0.5 * (positive == negative)).mean()


def column(rows, name, dtype=float):
    return np.array([row[name] for row in rows], dtype)


def test_segment_clustering_cost_is_near_reference_kmeans(run, data_dir):
    rfm_sql = f"SELECT * EXCLUDE (r_score, f_score, m_score) FROM ({CUSTOMER_RFM})"
    segments_df = run(models.customer_segments)
    rows = assert_matches_sql(segments_df, data_dir, rfm_sql, ["segment"])
    if not rows:
        return
    features = [
        column(rows, name) for name in ("recency_days", "purchase_days", "revenue")
    ]
    log_rfm = np.log1p(np.column_stack(features).clip(0))
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = column(rows, "segment", int)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        squared_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 1.25 * best_clustering_cost(
        points, 5
    )


def test_repeat_purchase_model_meets_baseline_auc_and_is_calibrated(
    run, data_dir, sample_dir
):
    labels_sql = f"""{build_sales_sql("customer_id")}
        SELECT customer_id, min(days_ago - 90) FILTER (days_ago >= 90) AS recency_days,
            bool_or(days_ago < 90) AS returned
        FROM sales GROUP BY 1 HAVING recency_days IS NOT NULL"""
    predictions_df = run(models.repeat_purchase_model)
    rows = assert_matches_sql(predictions_df, data_dir, labels_sql, ["probability"])
    probability = column(rows, "probability")
    returned = column(rows, "returned", bool)
    assert ((probability >= 0) & (probability <= 1)).all()
    if data_dir == sample_dir:
        recency_auc = area_under_curve(-column(rows, "recency_days"), returned)
        assert area_under_curve(probability, returned) >= recency_auc
        assert probability.mean() == pytest.approx(returned.mean(), abs=0.05)


def test_forecasts_cover_every_category_and_test_day(run, data_dir):
    actuals_sql = f"""{build_sales_sql("product_category")}
        SELECT product_category, full_date, coalesce(sum(amount), 0) AS actual_revenue
        FROM (SELECT DISTINCT product_category,
                full_date + days_ago - unnest(range(28))::INT AS full_date
            FROM sales WHERE days_ago >= 28)
        LEFT JOIN sales USING (product_category, full_date) GROUP BY ALL"""
    forecast_df = run(models.revenue_forecast)
    forecasts = column(
        assert_matches_sql(forecast_df, data_dir, actuals_sql, ["forecast"]), "forecast"
    )
    assert (np.isfinite(forecasts) & (forecasts >= 0)).all()


def test_forecasts_beat_daily_mean_baseline(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    daily_means_sql = f"""{build_sales_sql("product_category")}
        SELECT product_category, sum(amount)::DOUBLE / (max(max(days_ago)) OVER () - 27)
        FROM sales WHERE days_ago >= 28 GROUP BY 1"""
    daily_means = dict(collect_tuples(run_duckdb_sql(data_dir, daily_means_sql)))
    rows = collect_tuples(models.revenue_forecast(spark, data_dir))
    model_sse = sum((float(actual) - forecast) ** 2 for _, _, actual, forecast in rows)
    baseline_sse = sum(
        (float(actual) - daily_means[category]) ** 2 for category, _, actual, _ in rows
    )
    assert model_sse < 0.8 * baseline_sse


def filter_star_by_date_range(spark, sample_data, start_date, end_date):
    star = read_star(spark, str(sample_data / "sf0.1"))
    return replace(
        star,
        dates=star.dates.filter(f"full_date BETWEEN '{start_date}' AND '{end_date}'"),
    )


@pytest.mark.parametrize(
    ("first", "last"),
    [
        ("2022-07-01", "2023-03-31"),
        ("2023-08-01", "2023-12-31"),
        ("2023-03-01", "2023-07-31"),
        ("2023-01-01", "2023-05-31"),
        ("2021-02-10", "2021-07-20"),
        ("2021-05-15", "2022-03-15"),
    ],
)
def test_repeat_purchase_model_generalizes_to_other_periods(
    spark, sample_data, first, last
):
    rows = predict_returns(
        filter_star_by_date_range(spark, sample_data, first, last)
    ).collect()
    probability = column(rows, "probability")
    returned = column(rows, "returned", bool)
    recency_auc = area_under_curve(-column(rows, "recency_days"), returned)
    assert area_under_curve(probability, returned) >= recency_auc
    assert probability.mean() == pytest.approx(returned.mean(), abs=0.1)


@pytest.mark.parametrize(
    ("first", "last"),
    [
        ("2021-01-02", "2023-10-31"),
        ("2023-02-01", "2023-06-12"),
        ("2021-06-01", "2022-12-09"),
    ],
)
def test_forecasts_beat_daily_mean_baseline_on_other_periods(
    spark, sample_data, first, last
):
    star = filter_star_by_date_range(spark, sample_data, first, last)
    train_df = daily_category_sales(star).filter(f"full_date <= date'{last}' - 28")
    totals = dict(collect_tuples(train_df.groupBy("product_category").sum("revenue")))
    train_days = (date.fromisoformat(last) - date.fromisoformat(first)).days - 27
    rows = collect_tuples(backtest_forecast(star))
    model_sse = sum((float(actual) - forecast) ** 2 for _, _, actual, forecast in rows)
    assert model_sse < sum(
        (actual - totals[category] / train_days) ** 2 for category, _, actual, _ in rows
    )


def test_forecast_is_robust_to_outlier_total_and_extreme_quantities(spark, tmp_path):
    facts = [
        (key, None, None, 0, key // 2, 2**62, None, Decimal(5)) for key in range(200)
    ]
    data_dir = write_tables(
        tmp_path,
        stored_dim_date=[
            (key, date(2024, 1, 1) + timedelta(key)) for key in range(100)
        ],
        stored_dim_product=[(0, "Toys")],
        stored_fact_sales=[*facts[1:], (*facts[0][:-1], Decimal(10**9))],
    )
    forecasts = column(models.revenue_forecast(spark, data_dir).collect(), "forecast")
    assert forecasts == pytest.approx([10] * 28, rel=0.03)


def test_recommendations_exclude_past_purchases_and_beat_popularity(
    run, data_dir, sample_dir
):
    history_sql = f"""{build_sales_sql("customer_id", "product_category")}
        SELECT customer_id, list(DISTINCT product_category) FILTER (days_ago >= 90) AS owned,
            list(DISTINCT product_category)
        FROM sales GROUP BY 1 HAVING owned IS NOT NULL"""
    customers = collect_tuples(run_duckdb_sql(data_dir, history_sql))
    buyer_counts = Counter(
        name for _, train_purchases, _ in customers for name in train_purchases
    )
    by_popularity = sorted(buyer_counts, key=lambda name: (-buyer_counts[name], name))
    recommendations = {customer: [] for customer, _, _ in customers}
    for customer, *row in sorted(collect_tuples(run(models.category_recommendations))):
        recommendations[customer].append(row)

    hits = baseline_hits = 0
    for customer, train_purchases, all_purchases in customers:
        candidates = [name for name in by_popularity if name not in train_purchases]
        names = [name for _, name, _ in recommendations[customer]]
        assert (
            len(set(names) & set(candidates)) == len(names) == min(3, len(candidates))
        )
        assert recommendations[customer] == [
            [rank, name, name in all_purchases] for rank, name in enumerate(names, 1)
        ]
        hits += len(set(names) & set(all_purchases))
        baseline_hits += len(set(candidates[:3]) & set(all_purchases))
    if data_dir == sample_dir:
        assert hits >= 1.5 * baseline_hits


def test_category_imputation_beats_majority_class_baseline(run, data_dir, sample_dir):
    split_sql = """SELECT transaction_id, received_at, price_per_unit, product_category,
        received_at > max(received_at) OVER () - INTERVAL 30 DAYS AS held_out
        FROM staged_transactions"""
    expected_sql = f"FROM ({split_sql}) WHERE held_out OR product_category IS NULL"
    predictions_df = run(models.impute_category)
    rows = assert_matches_sql(
        predictions_df, data_dir, expected_sql, ["predicted_category"]
    )
    train_counts = to_multiset(
        [
            row[3]
            for row in collect_tuples(run_duckdb_sql(data_dir, split_sql))
            if not row[4]
        ]
    )
    del train_counts[None]
    assert {row["predicted_category"] for row in rows} <= set(train_counts)
    if data_dir == sample_dir:
        ((majority_class, _),) = train_counts.most_common(1)
        num_correct = sum(
            row["product_category"] == row["predicted_category"] for row in rows
        )
        assert num_correct >= 5 * sum(
            row["product_category"] == majority_class for row in rows
        )


def test_imputation_returns_null_without_training_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        staged_transactions=[make_staged_row(), make_staged_row(product_category=None)],
    )
    predictions_df = models.impute_category(spark, data_dir).select(
        "predicted_category"
    )
    assert collect_tuples(predictions_df) == [(None,), (None,)]


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (models.revenue_forecast, "actual_revenue"),
        (models.repeat_purchase_model, "returned"),
        (models.category_recommendations, "bought_later"),
    ],
)
def test_last_day_sales_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, outcome
):
    tables = generate_edge_case_tables()
    tables["stored_fact_sales"] += [
        (
            10_000 + key,
            "more",
            key,
            2 + key % 9,
            20240229,
            1,
            Decimal(500),
            Decimal(500),
        )
        for key, *_ in tables["stored_dim_customer"]
    ]
    before, after = (
        collect_tuples(job(spark, data_dir).drop(outcome))
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert_same_rows(after, before)


def test_models_handle_short_history_and_few_customers(spark, tmp_path):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in (0, 3, 100)]
    data_dir = write_tables(
        tmp_path,
        stored_dim_date=[
            (key, day, None, None, None, None) for key, day in enumerate(days)
        ],
        stored_dim_customer=[(0, "A", None, None), (1, "B", None, None)],
        stored_dim_product=[(0, "Toys")],
        stored_fact_sales=[
            (key, None, key % 2, 0, key, 1, None, Decimal(7)) for key in range(3)
        ],
    )
    assert {
        row.segment for row in models.customer_segments(spark, data_dir).collect()
    } == {0, 1}
    predictions = models.repeat_purchase_model(spark, data_dir).collect()
    assert [0 < row.probability < 1 for row in predictions] == [True, True]
    assert (
        models.revenue_forecast(spark, data_dir).filter("forecast >= 0").count() == 28
    )
    assert models.category_recommendations(spark, data_dir).count() == 0
