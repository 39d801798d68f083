"""Tests for loading and auditing source tables and refreshing derived tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyloom.catalog import get_reference_sql
from tallyloom.plans import delivery, retail, subscriptions, web, weekly_sales
from tallyloom.plans.maintenance.audit import source_rule_audit
from tallyloom.plans.maintenance.load import (
    export_source_files,
    load_source_files,
    source_files_load,
)
from tallyloom.plans.maintenance.refresh import full_refresh_job, refresh_tables
from tallyloom.sources.schemas import BUSINESS_TABLES
from tallyloom.sources.stored import VersionedTable
from tallyloom.sources.tables import read_table
from tests.awkward_rows import TABLES
from tests.support import (
    make_arrow_table,
    run_sql,
    collect_sorted_tuples,
    write_all_tables,
    write_tables,
)


def read_quarantine(spark, output_dir, table_name):
    return VersionedTable(spark, f"{output_dir}/quarantine/{table_name}").read()


@pytest.fixture(scope="module")
def loaded_twice(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("loaded"))
    summaries = [
        collect_sorted_tuples(
            source_files_load(spark, awkward_dir, output_dir=output_dir)
        )
        for _ in range(2)
    ]
    assert summaries[0] == summaries[1]
    return output_dir


@pytest.mark.parametrize("name", BUSINESS_TABLES)
def test_loaded_and_quarantined_rows_reconcile_with_input(
    spark, awkward_dir, loaded_twice, name
):
    loaded_df = read_table(spark, f"{loaded_twice}/sources", name)
    combined_df = loaded_df.union(
        read_quarantine(spark, loaded_twice, name).select(loaded_df.columns)
    )
    assert collect_sorted_tuples(combined_df) == collect_sorted_tuples(
        read_table(spark, awkward_dir, name)
    )


def test_quarantined_rows_list_violated_rules(spark, loaded_twice):
    rejected_df = read_quarantine(spark, loaded_twice, "basket_lines").filter(
        "txn_id = 'Mixed'"
    )
    assert collect_sorted_tuples(rejected_df.select("broken_rules")) == [
        (["qty_positive", "discount_range"],)
    ]


def test_reports_read_loaded_tables(spark, awkward_dir, loaded_twice):
    report_df = delivery.runner_scorecard(spark, f"{loaded_twice}/sources")
    assert collect_sorted_tuples(report_df) == collect_sorted_tuples(
        delivery.runner_scorecard(spark, awkward_dir)
    )


def test_records_violating_schema_are_quarantined(spark, empty_dir, tmp_path):
    export_source_files(spark, empty_dir, f"{tmp_path}/files")
    # The malformed records are synthetic test data.
    records = "customer_id,plan_id,start_date\n1,0,2020-01-01\n2,basic,2020-01-01\n3,0\n4,,2020-01-01\n"
    (tmp_path / "files/subscriptions/by-hand.csv").write_text(records)
    summary_df = load_source_files(spark, f"{tmp_path}/files", output_dir=str(tmp_path))
    assert ("subscriptions", 4, 1, 3) in collect_sorted_tuples(summary_df)
    rejected = collect_sorted_tuples(
        read_quarantine(spark, tmp_path, "subscriptions").select(
            "unreadable_record", "broken_rules"
        )
    )
    assert [
        (raw_record and raw_record.strip(), rules[0]) for raw_record, rules in rejected
    ] == [
        (None, "required_values"),
        ("2,basic,2020-01-01", "readable"),
        ("3,0", "readable"),
    ]


def test_rule_audit_counts_match_quarantine(spark, awkward_dir, loaded_twice):
    rejections = Counter(
        (name, rule)
        for name in BUSINESS_TABLES
        for (rules,) in collect_sorted_tuples(
            read_quarantine(spark, loaded_twice, name).select("broken_rules")
        )
        for rule in rules
    )
    audit = collect_sorted_tuples(source_rule_audit(spark, awkward_dir))
    assert {(name, rule): count for name, rule, count in audit if count} == rejections
    assert len(rejections) == 18


def test_rule_audit_detects_duplicate_keys_and_missing_values(spark, tmp_path):
    data_dir = write_all_tables(
        tmp_path, {"subscriptions": [(1, 0, "2020-01-01")] * 3 + [(1, 1, "2020-01-01")]}
    )
    users = [
        (1, "a", "2020-01-01"),
        (1, None, "2020-01-01"),
        (None, "b", None),
        (None, "c", "2020-01-01"),
    ]
    nullable_table = make_arrow_table(
        BUSINESS_TABLES["web_users"].replace(" NOT NULL", ""), users
    )
    pq.write_table(nullable_table, f"{data_dir}/web_users.parquet")
    assert collect_sorted_tuples(
        source_rule_audit(spark, data_dir).filter("violations > 0")
    ) == [
        ("subscriptions", "key_unique", 3),
        ("web_users", "key_unique", 2),
        ("web_users", "required_values", 3),
    ]


def expected_summary(data_dir):
    jobs = {
        "clean_weekly_sales": weekly_sales.weekly_sales_clean_job,
        "payments_2020": subscriptions.subscription_payments_job,
        "product_funnel": web.web_funnel_job,
        "visit_summary": web.web_visit_summary_job,
        "product_details": retail.product_details_job,
    }
    tables = {
        name: run_sql(data_dir, get_reference_sql(job)) for name, job in jobs.items()
    }
    tables["category_funnel"] = tables["product_funnel"]["product_category"].unique()
    return sorted((name, "done", len(rows)) for name, rows in tables.items())


def count_table_writes(output_dir, table_name):
    return len(list(output_dir.glob(f"*/{table_name}/*/_SUCCESS")))


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_resumed_refresh_builds_each_table_once_and_next_refresh_rebuilds_all(
    spark, tables, request, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    expected = expected_summary(data_dir)
    assert (
        collect_sorted_tuples(
            full_refresh_job(spark, data_dir, output_dir=str(tmp_path))
        )
        == expected
    )
    assert {count_table_writes(tmp_path, name) for name, _, _ in expected} == {1}
    assert (
        collect_sorted_tuples(refresh_tables(spark, data_dir, output_dir=str(tmp_path)))
        == expected
    )
    assert {count_table_writes(tmp_path, name) for name, _, _ in expected} == {2}


def test_partially_written_table_is_rebuilt(spark, awkward_dir, tmp_path):
    partial_summary_df = refresh_tables(
        spark, awkward_dir, output_dir=str(tmp_path), stop_after=2
    )
    assert collect_sorted_tuples(partial_summary_df.groupBy("status").count()) == [
        ("done", 2),
        ("pending", 4),
    ]
    uncommitted_dir = tmp_path / "web/product_funnel/v000001-whole-refresh1"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert collect_sorted_tuples(
        refresh_tables(spark, awkward_dir, output_dir=str(tmp_path))
    ) == expected_summary(awkward_dir)


def test_table_failure_affects_only_downstream_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        **{name: rows for name, rows in TABLES.items() if name != "web_events"},
    )
    summary = collect_sorted_tuples(
        refresh_tables(spark, data_dir, output_dir=f"{tmp_path}/out")
    )
    expected_failures = [
        (name, "failed", None)
        for name in ("category_funnel", "product_funnel", "visit_summary")
    ]
    assert [row for row in summary if row[1] != "done"] == expected_failures
