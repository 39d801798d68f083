"""Tests for cross-session SQL access to the published catalog and for its incremental maintenance."""

import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from tallyloom.catalog import get_reference_sql
from tallyloom.plans import bank, restaurant, retail, subscriptions, web, weekly_sales
from tallyloom.plans.maintenance import upkeep
from tallyloom.plans.maintenance.refresh import targets
from tallyloom.plans.maintenance.reporting import (
    CONTROL_TOTALS,
    SOURCES,
    get_catalog_names,
    ingest_new_rows,
    publish_catalog,
    reporting_catalog_job,
)
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.tables import read_table
from tests.support import (
    assert_same_result,
    make_df,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

VIEW_JOBS = {
    "vw_order_details": restaurant.restaurant_order_details_job,
    "vw_customer_summary": bank.bank_customer_summary_view,
    "vw_full_event_detail": web.web_event_detail_view,
    "vw_sales_detail": retail.retail_sales_detail_view,
}
MONTHLY_JOBS = {
    "clean_weekly_sales": weekly_sales.weekly_sales_clean_job,
    "payments_2020": subscriptions.subscription_payments_job,
    "visit_summary": web.web_visit_summary_job,
}
JOBS = (
    VIEW_JOBS
    | MONTHLY_JOBS
    | {
        "product_funnel": web.web_funnel_job,
        "product_details": retail.product_details_job,
    }
)
REFERENCE_QUERIES = {name: get_reference_sql(job) for name, job in JOBS.items()}
REFERENCE_QUERIES[
    "category_funnel"
] = f"""
    SELECT sum(views) AS views FROM ({REFERENCE_QUERIES["product_funnel"]}) GROUP BY product_category"""


def reference_totals(data_dir):
    totals_sql = "SELECT count(*), coalesce(sum({}), 0)::DECIMAL(24,2) FROM ({})"
    statements = {
        name: totals_sql.format(CONTROL_TOTALS[name], sql)
        for name, sql in REFERENCE_QUERIES.items()
    }
    return {
        name: collect_sorted_tuples(run_sql(data_dir, sql))[0]
        for name, sql in statements.items()
    }


def get_formatted_plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("catalog"))


@pytest.fixture(scope="module")
def published(spark, awkward_dir, folder):
    """Publish about half of the edge-case rows, ingest the rest twice, and return the catalog names."""
    tables = {name: read_table(spark, awkward_dir, name) for name in SOURCES}
    is_late = {name: xxhash64(*df.columns) % 2 == 0 for name, df in tables.items()}
    publish_catalog(
        spark,
        {name: df.filter(~is_late[name]) for name, df in tables.items()},
        output_dir=folder,
    )
    late_tables = {name: df.filter(is_late[name]) for name, df in tables.items()}
    changed_df = ingest_new_rows(spark, late_tables, load="late", output_dir=folder)
    assert {
        name for name, _ in collect_sorted_tuples(changed_df)
    } == MONTHLY_JOBS.keys()
    assert (
        collect_sorted_tuples(
            ingest_new_rows(spark, late_tables, load="late", output_dir=folder)
        )
        == []
    )
    return get_catalog_names(spark, folder)


@pytest.mark.parametrize("name", JOBS)
def test_catalog_matches_full_build_after_late_rows(
    spark, awkward_dir, published, name
):
    df = spark.newSession().table(published[name]).drop("month")
    assert_same_result(df, run_sql(awkward_dir, REFERENCE_QUERIES[name]))


@pytest.mark.parametrize(
    ("view", "condition", "pushed"),
    [
        (
            "vw_order_details",
            "order_date = DATE '2023-05-01'",
            "EqualTo(order_date,2023-05-01)",
        ),
        ("vw_customer_summary", "txn_type = 'deposit'", "EqualTo(txn_type,deposit)"),
        ("vw_full_event_detail", "visit_id = 'v1'", "EqualTo(visit_id,v1)"),
        ("vw_sales_detail", "txn_id = 't1'", "EqualTo(txn_id,t1)"),
    ],
)
def test_views_push_down_filters_and_use_hash_joins(
    spark, published, view, condition, pushed
):
    plan = get_formatted_plan(
        spark.newSession().sql(f"SELECT * FROM {published[view]} WHERE {condition}")
    )
    assert pushed in plan
    assert not any(
        join in plan for join in ("NestedLoopJoin", "CartesianProduct", "SortMergeJoin")
    )


def period_report(spark, catalog_names, start, end):
    session = spark.newSession()
    session.sql(f"USE {catalog_names['period_report'].partition('.')[0]}")
    return session.sql(
        "SELECT * FROM period_report(:start, :end)", {"start": start, "end": end}
    )


@pytest.mark.parametrize(
    "period",
    ["2021-01-01 2021-01-31", "2021-01-31 2021-02-01", "1999-01-01 1999-01-01"],
)
def test_sql_period_report_matches_python_report(spark, awkward_dir, published, period):
    start, end = map(date.fromisoformat, period.split())
    expected = retail.retail_monthly_report_job(
        spark, awkward_dir, start=start, end=end
    ).toArrow()
    assert_same_result(period_report(spark, published, start, end), expected)


def test_period_report_prunes_partitions_and_is_empty_for_reversed_range(
    spark, published
):
    report_df = period_report(spark, published, date(2021, 1, 5), date(2021, 1, 20))
    scanned_partitions = {
        path.split("/")[-2]
        for path in report_df.inputFiles()
        if "/basket_lines/" in path
    }
    assert scanned_partitions == {
        "month=2021-01-01"
    } and "NestedLoopJoin" not in get_formatted_plan(report_df)
    assert (
        collect_sorted_tuples(
            period_report(spark, published, date(2021, 1, 31), date(2021, 1, 1))
        )
        == []
    )


def test_separate_application_can_query_views_tables_and_report(
    spark, folder, published, tmp_path
):
    report_call = "period_report(DATE '2021-01-01', DATE '2021-01-31')"
    names = [
        report_call,
        "vw_sales_detail",
        "web.vw_full_event_detail",
        "web.visit_summary",
        "web.category_funnel",
    ]
    sql = "SELECT " + ", ".join(
        f"(SELECT count(*) FROM {name}) AS n{index}" for index, name in enumerate(names)
    )
    command = [
        sys.executable,
        "-m",
        "tallyloom",
        "query_catalog",
        folder,
        "--sql",
        sql,
        "--save",
        f"{tmp_path}/counts",
    ]
    environment = os.environ | {
        "PYTHONPATH": os.pathsep.join([str(Path(__file__).parents[1]), *sys.path])
    }
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)

    expected = [
        period_report(spark, published, date(2021, 1, 1), date(2021, 1, 31)).count()
    ]
    expected += [
        spark.table(published[name.removeprefix("web.")]).count() for name in names[1:]
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/counts")) == [
        tuple(expected)
    ] and all(expected)


def test_views_reflect_appends_immediately_and_tables_reflect_writes_from_any_job(
    spark, tiny_dir, awkward_dir, tmp_path
):
    for name, (_, date_column) in SOURCES.items():
        date_expr = (
            "try_strptime(week_date, '%d/%m/%y')"
            if name == "weekly_sales"
            else date_column or "NULL::DATE"
        )
        without_march = run_sql(
            tiny_dir, f"FROM {name} WHERE month({date_expr}) IS DISTINCT FROM 3"
        )
        pq.write_table(without_march, tmp_path / f"{name}.parquet")
    built = reference_totals(tmp_path)
    rebuilt = reference_totals(tiny_dir)
    folder = f"{tmp_path}/out"
    stages = {
        "built": built,
        "appended": built | {view: rebuilt[view] for view in VIEW_JOBS},
        "rebuilt": rebuilt,
    }
    expected = sorted(
        (stage, name, *metrics)
        for stage, totals in stages.items()
        for name, metrics in totals.items()
    )
    assert (
        collect_sorted_tuples(reporting_catalog_job(spark, tiny_dir, output_dir=folder))
        == expected
        and len(expected) == 30
    )

    catalog_names = get_catalog_names(spark, folder)
    for name in JOBS.keys() - VIEW_JOBS.keys():
        JOBS[name](spark, awkward_dir, output_dir=folder)
        assert_same_result(
            spark.newSession().table(catalog_names[name]).drop("month"),
            run_sql(awkward_dir, REFERENCE_QUERIES[name]),
        )
    assert (
        collect_sorted_tuples(reporting_catalog_job(spark, tiny_dir, output_dir=folder))
        == expected
    )


def test_empty_catalog_has_zero_totals_and_accepts_single_table_load(
    spark, empty_dir, tmp_path
):
    totals_df = reporting_catalog_job(spark, empty_dir, output_dir=f"{tmp_path}/out")
    assert (
        collect_sorted_tuples(totals_df.select("row_count", "total")) == [(0, 0)] * 30
    )
    landing_dir = write_tables(tmp_path / "in", subscriptions=[(1, 1, "2020-11-30")])
    changed_df = ingest_new_rows(
        spark, landing_dir, load="first", output_dir=f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(changed_df) == [
        ("payments_2020", date(2020, 11, 1)),
        ("payments_2020", date(2020, 12, 1)),
    ]


@pytest.mark.parametrize(
    ("name", "raw", "late_day", "key", "builder"),
    [
        (
            "clean_weekly_sales",
            "weekly_sales",
            "week_date = '2/3/20'",
            "to_date(week_date, 'd/M/yy')",
            "clean_sales",
        ),
        (
            "payments_2020",
            "subscriptions",
            "start_date = DATE '2020-06-10'",
            "customer_id",
            "payment_schedule",
        ),
        (
            "visit_summary",
            "web_events",
            "date(event_time) = DATE '2020-03-10'",
            "visit_id",
            "visit_summary",
        ),
    ],
)
def test_late_rows_recompute_only_affected_keys(
    spark, sample_dir, tmp_path, monkeypatch, name, raw, late_day, key, builder
):
    tables = {table: read_table(spark, sample_dir, table) for table in SOURCES}
    target = targets(
        spark, tables | {raw: tables[raw].filter(f"NOT ({late_day})")}, str(tmp_path)
    )[name]
    target.table.replace(target.build())

    build = getattr(upkeep, builder)
    captured_inputs = []
    late_df = tables[raw].filter(late_day)
    monkeypatch.setattr(
        upkeep, builder, lambda *args: captured_inputs.append(args[-1]) or build(*args)
    )
    assert upkeep.apply_new_rows(spark, sample_dir, {raw: late_df}, str(tmp_path))[name]
    (input_df,) = (
        source[raw] if isinstance(source, dict) else source
        for source in captured_inputs
    )
    assert set(collect_sorted_tuples(input_df.selectExpr(key))) <= set(
        collect_sorted_tuples(late_df.selectExpr(key))
    )
    assert_same_result(
        target.table.read(), run_sql(sample_dir, REFERENCE_QUERIES[name])
    )


def test_late_event_moves_visit_to_earlier_month_and_new_campaign_updates_visit(
    spark, tmp_path
):
    events = [
        ("v", "c", 1, 1, 2, "2020-02-01 00:00:01"),
        ("v", "c", 1, 1, 1, "2020-01-31 23:59:59"),
    ]
    campaign = {
        "id": 9,
        "kind": "campaign",
        "name": "Sale",
        "start_date": "2020-01-31",
        "end_date": "9999-12-31",
    }
    rows = {
        "web_events": events,
        "web_users": [(1, "c", "2020-01-01")],
        "lookups": [campaign],
    }
    full_tables = {name: make_df(spark, SCHEMAS[name], rows[name]) for name in rows}
    tables = full_tables | {
        name: make_df(spark, SCHEMAS[name], rows[name][:-1])
        for name in ("web_events", "lookups")
    }
    table = web.visits.get_visit_summary_table(spark, str(tmp_path))
    table.replace(web.visits.visit_summary(spark, tables))
    for name, months, campaign_name in [
        ("web_events", [1, 2], None),
        ("lookups", [1], "Sale"),
    ]:
        new_df, tables[name] = (
            full_tables[name].subtract(tables[name]),
            full_tables[name],
        )
        assert [
            month.month
            for month in upkeep.keep_visits(
                spark, tables, {name: new_df}, str(tmp_path)
            )
        ] == months
        assert collect_sorted_tuples(
            table.read().select("page_views", "campaign_name")
        ) == [(2, campaign_name)]


def test_new_campaign_or_product_page_recomputes_only_affected_visits(
    spark, tmp_path, monkeypatch
):
    visits = [
        ("before", 1, "2020-01-09 23:59:59"),
        ("during", 1, "2020-01-20"),
        ("on the page", 2, "2020-03-01"),
    ]
    visits += [("after", 1, "2020-01-20 00:00:01")]
    campaign = {
        "id": 9,
        "kind": "campaign",
        "name": "Sale",
        "start_date": "2020-01-10",
        "end_date": "2020-01-20",
    }
    rows = {
        "web_events": [
            (visit_id, "c", page_id, 2, 1, event_time)
            for visit_id, page_id, event_time in visits
        ],
        "web_users": [(1, "c", "2020-01-01")],
        "lookups": [campaign, {"id": 2, "kind": "page", "name": "Tent", "item_no": 1}],
    }
    tables = {name: make_df(spark, SCHEMAS[name], rows[name]) for name in rows}
    table = web.visits.get_visit_summary_table(spark, str(tmp_path))
    build = upkeep.visit_summary
    captured_inputs = []
    table.replace(build(spark, tables | {"lookups": tables["lookups"].limit(0)}))

    monkeypatch.setattr(
        upkeep,
        "visit_summary",
        lambda spark, source: captured_inputs.append(source) or build(spark, source),
    )
    months = upkeep.keep_visits(
        spark, tables, {"lookups": tables["lookups"]}, str(tmp_path)
    )
    assert [month.month for month in months] == [1, 3]
    assert collect_sorted_tuples(
        captured_inputs[0]["web_events"].select("visit_id")
    ) == [("during",), ("on the page",)]
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        build(spark, tables)
    )


def test_visit_summary_keeps_null_visit_ids_and_duplicates_but_drops_null_cookies(
    spark, tmp_path
):
    events = [("v", "c", 2, 2, 1, "2020-01-01")] * 2 + [
        ("v", None, 2, 2, 2, "2020-01-01")
    ]
    events += [
        (None, "c", 2, 2, 1, "2020-01-02"),
        ("untimed", "c", None, None, None, None),
    ]
    data_dir = write_tables(
        tmp_path,
        web_events=events,
        web_users=[(1, "c", "2020-01-01")] * 2 + [(2, None, "2020-01-01")],
        lookups=[{"id": 2, "kind": "page", "name": "Tent", "item_no": 1}],
    )
    summary_df = web.visits.visit_summary(spark, data_dir).select(
        "user_id", "visit_id", "cart_adds", "cart_products"
    )
    expected_visits = [
        (1, None, 1, None),
        (1, "untimed", 0, None),
        (1, "v", 2, "Tent, Tent, Tent"),
    ]
    assert collect_sorted_tuples(summary_df) == [
        visit for visit in expected_visits for _ in range(2)
    ]
