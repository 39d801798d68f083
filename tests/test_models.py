"""Tests that models beat simple baselines on held-out data, avoid target leakage, and handle small inputs."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallyloom.operators.propensity import evaluate_predictions
from tallyloom.plans.delivery import prep_time_model
from tallyloom.plans.restaurant import customer_value_clusters
from tallyloom.plans.subscriptions import subscriber_churn_risk
from tallyloom.plans.subscriptions.churn import build_subscriber_snapshots
from tallyloom.plans.web import visit_purchase_propensity
from tallyloom.plans.weekly_sales import sales_counterfactual_forecast
from tallyloom.sources.schemas import SCHEMAS
from tests.support import make_df, run_sql, collect_sorted_tuples, write_tables


def to_indexed_pandas(df):
    return df.toArrow().to_pandas().set_index(df.columns[0]).sort_index()


def compute_roc_auc(scores, labels):
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_clusters_are_compact_converged_and_ordered_by_spend(spark, tables, request):
    clusters = to_indexed_pandas(
        customer_value_clusters(spark, request.getfixturevalue(tables))
    ).astype({"monetary": float})
    features = pd.concat(
        [
            clusters.recency_days,
            np.log1p(clusters.frequency),
            np.log1p(clusters.monetary.clip(0)),
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(clusters.cluster).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == [1, 2, 3, 4]
    assert clusters.monetary.groupby(clusters.cluster).mean().is_monotonic_increasing
    assert np.mean(sq_distances.argmin(axis=1) + 1 == clusters.cluster) >= 0.98
    assert (
        sq_distances[np.arange(len(clusters)), clusters.cluster - 1].sum()
        <= 0.5 * (features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("quantities", [[1] * 9, [1, 2], [3, 1, 2, 3, 1]])
def test_one_cluster_per_distinct_customer_profile_when_fewer_than_k(
    spark, tmp_path, quantities
):
    data_dir = write_tables(
        tmp_path,
        lookups=[{"id": 1, "kind": "dish", "price": "2.10"}],
        restaurant_customers=[
            (n, "Twin", "2024-01-01", None, None, None) for n in range(len(quantities))
        ],
        restaurant_lines=[
            (n, n, n, 1, None, "2024-01-01", "12:00:00", 1, qty)
            for n, qty in enumerate(quantities)
        ],
    )
    assert (
        list(to_indexed_pandas(customer_value_clusters(spark, data_dir)).cluster)
        == quantities
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_churn_risk_beats_constant_baseline(spark, tables, request):
    predictions = to_indexed_pandas(
        subscriber_churn_risk(spark, request.getfixturevalue(tables))
    )
    assert (
        (predictions.churn_probability - predictions.churned) ** 2
    ).mean() < predictions.churned.var(ddof=0)


def test_churn_risk_scores_paying_subscribers_as_of_cutoff(spark, awkward_dir):
    rows = collect_sorted_tuples(subscriber_churn_risk(spark, awkward_dir))
    assert [row[:4] for row in rows] == [
        (1, 3, 245, 0),
        (2, 2, 208, 0),
        (4, 3, 32, 0),
        (5, 2, 31, 1),
        (9, 1, 0, 0),
    ]
    assert all(0 < row[4] < 1 for row in rows)


def test_churn_snapshots_cover_full_history(spark):
    changes_df = make_df(
        spark,
        SCHEMAS["subscriptions"],
        [(1, 1, "2010-01-04"), (1, 4, "2010-01-25"), (2, 2, "2020-12-22")],
    )
    snapshots_df = build_subscriber_snapshots(
        changes_df, date(2020, 12, 28), horizon_days=14, every_days=7
    )
    assert collect_sorted_tuples(
        snapshots_df.selectExpr("string(day)", "days_on_plan", "churned")
    ) == [
        ("2010-01-04", 0, 0),
        ("2010-01-11", 7, 1),
        ("2010-01-18", 14, 1),
        ("2020-12-28", 6, 0),
    ]


def test_churn_risk_has_no_future_data_leakage(spark, sample_dir, tmp_path):
    history = run_sql(
        sample_dir, "FROM subscriptions WHERE start_date <= DATE '2020-12-31'"
    )
    pq.write_table(history, tmp_path / "subscriptions.parquet")
    full, truncated = (
        to_indexed_pandas(subscriber_churn_risk(spark, data_dir))
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert full.churned.any() and not truncated.churned.any()
    pd.testing.assert_series_equal(
        full.churn_probability, truncated.churn_probability, rtol=1e-9
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_purchase_propensity_is_calibrated_and_beats_cart_adds_baseline(
    spark, tables, request
):
    predictions = to_indexed_pandas(
        visit_purchase_propensity(spark, request.getfixturevalue(tables))
    )
    assert compute_roc_auc(
        predictions.purchase_probability, predictions.purchased
    ) > compute_roc_auc(predictions.cart_adds, predictions.purchased)
    assert predictions.purchase_probability.mean() == pytest.approx(
        predictions.purchased.mean(), abs=0.03
    )


def test_purchase_propensity_has_no_target_leakage(spark, sample_dir, tmp_path):
    events = run_sql(sample_dir, "FROM web_events").to_pandas()
    is_holdout = events.groupby("visit_id").event_time.transform("min") >= datetime(
        2020, 5, 1
    )
    events[~is_holdout | (events.event_type != 3)].to_parquet(
        tmp_path / "web_events.parquet", index=False
    )
    full, masked = (
        to_indexed_pandas(visit_purchase_propensity(spark, data_dir))
        for data_dir in (sample_dir, str(tmp_path))
    )

    assert list(full.index) == sorted(events[is_holdout].visit_id.unique())
    assert full.cart_adds.sum() == (is_holdout & (events.event_type == 2)).sum()
    assert set(full.index[full.purchased == 1]) == set(
        events[is_holdout & (events.event_type == 3)].visit_id
    )
    pd.testing.assert_series_equal(
        full.purchase_probability[masked.index], masked.purchase_probability, rtol=1e-9
    )


def test_purchase_propensity_handles_few_visits(spark, awkward_dir):
    rows = collect_sorted_tuples(visit_purchase_propensity(spark, awkward_dir))
    assert [row[:3] for row in rows] == [("", 0, 0), ("v4", 0, 1)]
    assert all(0 < row[3] < 1 for row in rows)


@pytest.mark.parametrize(
    ("sizes_and_minutes", "expected"),
    [
        ([(1, 12), (2, 19), (3, 26), (3, -5)], (3, 5, 7, 1)),
        ([(2, 10), (2, 30)], (2, None, None, None)),
        ([(1, 10), (3, 10)], (2, 10, 0, None)),
    ],
)
def test_prep_time_regression_requires_variance_in_size_and_time(
    spark, tmp_path, sizes_and_minutes, expected
):
    order_time = datetime(2021, 1, 1, 12)
    pizzas, runs = [], []
    for order_id, (size, minutes) in enumerate(sizes_and_minutes):
        pizzas += [{"order_id": order_id, "order_time": order_time}] * size
        runs.append(
            {
                "order_id": order_id,
                "pickup_time": str(order_time + timedelta(minutes=minutes)),
            }
        )
    data_dir = write_tables(tmp_path, pizza_orders=pizzas, delivery_runs=runs)
    assert collect_sorted_tuples(prep_time_model(spark, data_dir)) == [
        pytest.approx(expected)
    ]


def test_evaluate_predictions_gives_ties_half_credit_in_auc(spark):
    scored_df = make_df(
        spark, "p double, y int", [(0.2, 0), (0.5, 0), (0.5, 1), (0.8, 1)]
    )
    assert tuple(evaluate_predictions(scored_df, "p", "y").first()) == pytest.approx(
        (4, 0.5, 0.5, 0.145, 0.25, 0.875)
    )


def test_forecast_recovers_known_sales_drop(spark, tmp_path):
    def make_sales_row(region, week_offset, sales):
        week_start = date(2020, 6, 15) + timedelta(weeks=week_offset)
        return (
            f"{week_start:%d/%m/%y}",
            region,
            "Retail",
            "C1",
            "New",
            1,
            f"{sales:.2f}",
        )

    def compute_baseline(week_offset):
        return (
            10_000
            + 20 * week_offset
            + 900 * math.sin(week_offset * 7 * math.tau / 365.25)
        )

    sales_rows = [
        make_sales_row("Long", n, compute_baseline(n) * (0.9 if n >= 0 else 1))
        for n in range(-120, 20)
        if n % 17
    ]
    sales_rows += [
        make_sales_row("Short", -2, 90),
        make_sales_row("Short", -1, 110),
        make_sales_row("Short", 0, 150),
    ]
    sales_rows += [make_sales_row("New", 3, 5), make_sales_row("Shut", -9, 5)]
    forecasts = to_indexed_pandas(
        sales_counterfactual_forecast(
            spark, write_tables(tmp_path, weekly_sales=sales_rows)
        )
    )

    assert list(forecasts.loc["Long"].sort_values("week_date").gap_pct) == [
        -10 if n % 17 else None for n in range(20)
    ]
    assert (
        forecasts.cumulative_gap["Long"].dropna().min()
        == forecasts.gap["Long"].dropna().sum()
    )
    assert all(
        abs(forecast - 100) < 5 for forecast in forecasts.forecast_sales["Short"]
    )
    assert list(forecasts.forecast_sales["New"]) == [None] * 20
    assert (
        list(
            zip(
                forecasts.forecast_sales["Shut"],
                forecasts.actual_sales["Shut"],
                strict=True,
            )
        )
        == [(5, None)] * 20
    )


def test_forecast_finds_no_gap_for_placebo_event_date(spark, large_dir):
    def compute_gap_pct(event_date):
        forecast_df = sales_counterfactual_forecast(
            spark, large_dir, event_date=event_date
        )
        first_12_weeks_df = forecast_df.where(
            forecast_df.week_date < event_date + timedelta(weeks=12)
        )
        return first_12_weeks_df.selectExpr(
            "100 * sum(gap) / sum(forecast_sales)"
        ).first()[0]

    assert abs(compute_gap_pct(date(2020, 2, 3))) < 2
    assert compute_gap_pct(date(2020, 6, 15)) < -8


@pytest.mark.parametrize(
    "model",
    [
        customer_value_clusters,
        subscriber_churn_risk,
        visit_purchase_propensity,
        sales_counterfactual_forecast,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, model, empty_dir):
    assert collect_sorted_tuples(model(spark, empty_dir)) == []
