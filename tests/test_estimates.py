"""Test that sketch-based approximations stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from tallyloom.catalog import get_reference_sql
from tallyloom.plans import restaurant, retail, web
from tests.support import run_sql, collect_sorted_tuples


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_unique_visitors_are_close_to_exact_counts(spark, data_dir):
    events = run_sql(data_dir, "FROM web_events").to_pandas()
    periods = pd.concat(
        [
            events.assign(period=events.event_time.dt.strftime("%Y-%m")),
            events.assign(period="all"),
        ]
    )
    exact_counts = {
        key: (len(group), group.cookie_id.nunique(), group.visit_id.nunique())
        for key, group in periods.groupby(["page_id", "period"])
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(web.approx_unique_visitors(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    for key, (count, *distinct_counts) in exact_counts.items():
        assert estimates[key] == (
            count,
            *(pytest.approx(value, rel=0.05, abs=1) for value in distinct_counts),
        )


def test_basket_quartiles_are_within_rank_error(spark, data_dir):
    lines = run_sql(data_dir, "FROM basket_lines").to_pandas()
    lines["cents"] = lines.qty.astype("int64") * lines.price * (100 - lines.discount)
    baskets = lines.groupby("txn_id").agg(
        cents=("cents", "sum"), began=("start_txn_time", "min")
    )
    cents_by_month = baskets.groupby(baskets.began.dt.strftime("%Y-%m-01")).cents

    result = collect_sorted_tuples(retail.approx_basket_percentiles(spark, data_dir))
    assert [(str(month), count) for month, count, *_ in result] == list(
        cents_by_month.size().items()
    )
    for month, count, *quartiles in result:
        cents = cents_by_month.get_group(str(month))
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (cents < int(estimate * 100)).sum() <= (quantile + 0.005) * count + 1
            assert (cents <= int(estimate * 100)).sum() >= (
                quantile - 0.005
            ) * count - 1


def test_rfm_scores_are_monotonic_and_within_rank_error(spark, data_dir):
    columns = ["customer_id", "recency_days", "frequency", "monetary"]
    result = restaurant.approx_rfm_scores(spark, data_dir).toArrow()
    exact = run_sql(data_dir, get_reference_sql(restaurant.rfm_segments))
    assert collect_sorted_tuples(result.select(columns)) == collect_sorted_tuples(
        exact.select(columns)
    )

    pdf = result.to_pandas()
    metrics = {
        "recency": -pdf.recency_days,
        "frequency": pdf.frequency,
        "monetary": pdf.monetary.astype(float),
    }
    for name, metric in metrics.items():
        score = pdf[f"{name}_score"]
        assert score.between(1, 4).all()
        assert (score.groupby(metric).nunique() == 1).all()
        assert np.all(np.diff(score.groupby(metric).first()) >= 0)
        assert (
            metric.rank(method="min") - 1 <= (score / 4 + 0.01) * len(pdf) + 1
        ).all()
        assert (
            metric.rank(method="max") >= ((score - 1) / 4 - 0.01) * len(pdf) - 1
        ).all()
