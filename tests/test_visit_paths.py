"""Tests for the web log bucketed by visit, page transitions and purchase attribution."""

import random
import re
from datetime import datetime, timedelta

import pytest

from tallyloom.catalog import get_reference_sql
from tallyloom.operators import skew
from tallyloom.plans import web
from tallyloom.plans.web.flow import page_flow
from tallyloom.plans.web.visit_log import store_visit_log, get_visit_log_table
from tallyloom.sources.tables import read_table
from tests.support import (
    assert_same_result,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

REPORTS = {
    web.page_flow_job: lambda spark, _, layers_dir: page_flow(spark, layers_dir),
    web.visit_funnel_dropoff: web.visit_funnel_dropoff,
    web.visit_conversion_by_month: web.visit_conversion_by_month,
}
LOOKUPS = [
    {"id": 1, "kind": "page", "name": "Salmon", "item_no": 1},
    {"id": 2, "kind": "page", "name": "Checkout"},
    {"id": 7, "kind": "campaign", "start_date": "2020-01-01", "end_date": "2020-01-10"},
    {
        "id": 8,
        "kind": "campaign",
        "name": "Winter",
        "start_date": "2020-01-10",
        "end_date": "2020-01-20",
    },
    {
        "id": 9,
        "kind": "campaign",
        "name": "For good",
        "start_date": "2020-03-01",
        "end_date": "9999-12-31",
    },
]


@pytest.fixture
def busy_dir(tmp_path, monkeypatch):
    """Write a skewed web log where one visit and one cookie are hot keys, each with a third of the rows."""
    for name, value in {
        "SAMPLE_FRACTION": 1.0,
        "MIN_SAMPLED_BYTES": 0,
        "MIN_HOT_ROWS": 0,
    }.items():
        monkeypatch.setattr(skew, name, value)
    rng, events = random.Random(1), []
    for n in range(3000):
        visit_id = "robot" if n % 3 == 0 else f"v{n % 400}"
        cookie_id = "kiosk" if n % 3 == 1 else f"c{n % 50}"
        page_id = (
            1 if 900 < n < 2100 and visit_id == "robot" else rng.choice([1, 1, 2, 3])
        )
        event_time = datetime(2020, 1, 1) + timedelta(hours=rng.randrange(2400))
        events += [
            (visit_id, cookie_id, page_id, rng.randint(1, 5), n // 20, event_time)
        ] * rng.choice([1, 1, 2])
    return write_tables(tmp_path / "in", web_events=events, lookups=LOOKUPS)


def test_reports_on_bucketed_log_avoid_visit_shuffle_and_match_reference(
    spark, tiny_dir, tmp_path
):
    assert_same_result(
        store_visit_log(spark, tiny_dir, output_dir=str(tmp_path), buckets=3).drop(
            "slice"
        ),
        run_sql(tiny_dir, "FROM web_events"),
    )
    for query, report in REPORTS.items():
        df = report(
            spark,
            {"lookups": read_table(spark, tiny_dir, "lookups")},
            layers_dir=str(tmp_path),
        )
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in plan and not re.search(
            r"Exchange \w+\([^\n]*visit_id", plan
        )
        assert_same_result(df, run_sql(tiny_dir, get_reference_sql(query)))


def test_hot_visit_is_stored_in_slices_without_changing_reports(
    spark, busy_dir, tmp_path
):
    store_visit_log(spark, busy_dir, output_dir=str(tmp_path))
    slices = collect_sorted_tuples(
        get_visit_log_table(spark, str(tmp_path))
        .hot()
        .groupBy("visit_id", "slice")
        .count()
    )
    assert [row[:2] for row in slices] == [
        ("robot", slice_id) for slice_id in range(1, 9)
    ]
    for query, report in REPORTS.items():
        assert_same_result(
            report(spark, busy_dir, layers_dir=str(tmp_path)),
            run_sql(busy_dir, get_reference_sql(query)),
        )


def test_transitions_follow_sequence_number_and_dwell_time_starts_at_first_event(
    spark, tmp_path
):
    steps = [
        ("a", 1, 1, "10"),
        ("a", 1, 2, "00"),
        ("a", 2, 3, "05"),
        ("a", 1, 4, "30"),
        ("a", 1, 4, "30"),
    ]
    steps += [
        ("b", 2, 1, "00"),
        ("b", 1, 1, "00"),
        ("b", 1, 2, "00.25"),
        ("c", 1, 1, "00"),
    ]
    events = [
        (visit_id, "cookie", page_id, 1, seq, f"2020-01-01 00:00:{second}")
        for visit_id, page_id, seq, second in steps
    ]
    rows = collect_sorted_tuples(
        web.page_flow_job(spark, write_tables(tmp_path, web_events=events))
    )
    assert [" ".join(map(str, row)) for row in rows] == [
        "-1 1 3 3 100.00 None",
        "1 -1 3 3 60.00 None",
        "1 2 2 2 40.00 -2.5",
        "2 1 2 2 100.00 12.6",
    ]


def test_attribution_credits_same_cookie_clicks_within_inclusive_window(
    spark, tmp_path
):
    click_times = [
        "2020-01-09 23:59:59",
        "2020-01-10",
        "2020-01-15",
        "2020-01-15",
        "2020-02-09",
        "2020-02-09 00:00:01",
    ]
    events = [("earlier", "c", 1, 5, 1, event_time) for event_time in click_times] + [
        ("other", "c", 1, 5, 1, "2020-01-15")
    ]
    events += [
        ("buys", "c", 1, 3, 1, "2020-02-09"),
        ("buys", "c", 1, 3, 2, "2020-02-10"),
    ]
    events += [
        ("buys", "C", 1, 3, 3, "2020-02-09"),
        ("again", "c", 1, 3, 1, "2020-03-01"),
    ]
    assert collect_sorted_tuples(
        web.campaign_attribution_job(
            spark, write_tables(tmp_path, web_events=events, lookups=LOOKUPS)
        )
    ) == [
        (-2, "No Click", 1, 1, 1.0),
        (-1, "No Campaign", 1, 2, 1.25),
        (7, None, 1, 0, 0.25),
        (8, "Winter", 0, 0, 0.5),
    ]


def test_attribution_with_hot_cookie_matches_reference(spark, busy_dir):
    job = web.campaign_attribution_job
    assert_same_result(job(spark, busy_dir), run_sql(busy_dir, get_reference_sql(job)))
