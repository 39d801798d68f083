"""Test that derived tables detect and apply pending loads after interrupted or skipped updates."""

from datetime import date

import pytest

from tallyloom.plans.maintenance import upkeep
from tallyloom.plans.maintenance.refresh import targets
from tallyloom.plans.maintenance.reporting import (
    DERIVED_TABLE_INPUTS,
    append_sources,
    catch_up,
    ingest_new_rows,
    publish_catalog,
    get_source_table,
    read_published_sources,
    table_freshness,
)
from tallyloom.plans.subscriptions import subscription_payments_job
from tallyloom.sources.monthly import MonthlyPartitionedTable
from tallyloom.sources.schemas import SCHEMAS
from tests.support import make_df, collect_sorted_tuples, write_all_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Publish a shared catalog and return its path. Each test uses its own customers and leaves it up to date."""
    tables = {
        "subscriptions": [(1, 1, "2020-01-15")],
        "weekly_sales": [("2/3/20", "North", "Retail", "C1", "New", 2, "10.00")],
        "web_users": [(1, "c", "2020-01-01")],
        "web_events": [("v", "c", 2, 2, 1, "2020-02-01")],
    }
    output_dir = str(tmp_path_factory.mktemp("catalog"))
    publish_catalog(
        spark,
        write_all_tables(tmp_path_factory.mktemp("first"), tables),
        output_dir=output_dir,
    )
    return output_dir


def make_source_batch(spark, **tables):
    return {name: make_df(spark, SCHEMAS[name], rows) for name, rows in tables.items()}


def get_stale_tables(spark, output_dir):
    return collect_sorted_tuples(
        table_freshness(spark, output_dir).filter("state != 'current'")
    )


def payment_months(*months):
    return [("payments_2020", date(2020, month, 1)) for month in months]


def assert_matches_full_rebuild(spark, output_dir, *table_names):
    targets_by_name = targets(
        spark, read_published_sources(spark, output_dir), output_dir
    )
    for table, build, _ in map(targets_by_name.get, table_names):
        stored_df = spark.newSession().table(table.name).drop("month")
        assert (
            collect_sorted_tuples(stored_df)
            == collect_sorted_tuples(build().select(stored_df.columns))
            != []
        )
    assert get_stale_tables(spark, output_dir) == []


def test_pending_loads_are_applied_in_one_batch(spark, folder, monkeypatch):
    lookups = [
        {"id": 2, "kind": "page", "name": "Tent", "item_no": 1},
        {"id": 3, "kind": "Style", "price": "5.00"},
    ]
    append_sources(
        spark,
        make_source_batch(spark, subscriptions=[(2, 3, "2020-03-01")], lookups=lookups),
        "monday",
        folder,
    )
    purchases = [("v", "c", 9, 3, 2, "2020-02-01 00:01:00")]
    append_sources(
        spark,
        make_source_batch(
            spark, subscriptions=[(3, 3, "2020-05-01")], web_events=purchases
        ),
        "tuesday",
        folder,
    )
    web_lags = [
        ("lookups", "behind", ["monday"]),
        ("web_events", "behind", ["tuesday"]),
    ]
    assert get_stale_tables(spark, folder) == [
        *(("category_funnel", *lag) for lag in web_lags),
        ("payments_2020", "subscriptions", "behind", ["monday", "tuesday"]),
        ("product_details", "lookups", "behind", ["monday"]),
        *(
            (name, *lag)
            for name in ("product_funnel", "visit_summary")
            for lag in web_lags
        ),
    ]

    build, captured_dfs = upkeep.payment_schedule, []
    monkeypatch.setattr(
        upkeep,
        "payment_schedule",
        lambda changes: captured_dfs.append(changes) or build(changes),
    )
    assert collect_sorted_tuples(catch_up(spark, folder)) == [
        *payment_months(3, 5),
        ("visit_summary", date(2020, 2, 1)),
    ]
    assert [
        collect_sorted_tuples(changes.select("customer_id")) for changes in captured_dfs
    ] == [[(2,), (3,)]]
    assert_matches_full_rebuild(spark, folder, *DERIVED_TABLE_INPUTS)


@pytest.mark.parametrize(
    ("step", "customer", "months"), [("update", 10, [6, 7]), ("relabel", 20, [7])]
)
def test_next_load_completes_interrupted_load(
    spark, folder, monkeypatch, step, customer, months
):
    june, july = (
        make_source_batch(
            spark, subscriptions=[(customer + month, 3, f"2020-0{month}-01")]
        )
        for month in (6, 7)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(MonthlyPartitionedTable, step, lambda *_: 1 / 0)
        ingest_new_rows(spark, june, load=f"{step}-june", output_dir=folder)
    assert collect_sorted_tuples(
        ingest_new_rows(spark, july, load=f"{step}-july", output_dir=folder)
    ) == payment_months(*months)
    assert_matches_full_rebuild(spark, folder, "payments_2020")


def test_table_is_fully_rebuilt_after_external_write_or_source_replacement(
    spark, folder
):
    november = make_source_batch(spark, subscriptions=[(30, 1, "2020-11-01")])
    unpublished = make_source_batch(spark, subscriptions=[(31, 3, "2020-04-01")])
    for invalidate_table in (
        lambda: get_source_table(spark, folder, "subscriptions").replace(
            november["subscriptions"]
        ),
        lambda: subscription_payments_job(spark, unpublished, output_dir=folder),
    ):
        invalidate_table()
        assert get_stale_tables(spark, folder) == [
            ("payments_2020", "subscriptions", "unknown", None)
        ]
        assert collect_sorted_tuples(catch_up(spark, folder)) == payment_months(11, 12)
        assert_matches_full_rebuild(spark, folder, "payments_2020")


def test_up_to_date_tables_are_not_rewritten(spark, folder):
    tables = [target.table for target in targets(spark, {}, folder).values()]
    versions_before = [table.latest() for table in tables]
    assert collect_sorted_tuples(catch_up(spark, folder)) == []
    assert [table.latest() for table in tables] == versions_before
