"""Tests that streaming jobs produce the same output regardless of arrival order, failures and restarts."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tallyloom import streaming
from tallyloom.catalog import get_reference_sql
from tallyloom.plans.web.events import read_campaigns
from tallyloom.session import session_settings
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.stored import VersionedTable
from tallyloom.streaming import bank, delivery, subscriptions, web
from tallyloom.streaming.runtime import (
    STATE_SETTINGS,
    preaggregate_duplicates,
    await_all_queries,
    read_parquet_stream,
)
from tests.awkward_rows import TABLES
from tests.support import (
    make_arrow_table,
    assert_same_result,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

NUM_PARTS = 3


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that writes parts of a shuffled table to its landing directory and returns a stream over it."""

    def write_parts(table, *parts):
        table_dir = tmp_path / "landing" / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        rows = random.Random(table).sample(TABLES[table], len(TABLES[table]))
        for part in parts:
            # Write to a staging path and rename so that a running stream never sees a partial file.
            filename = f"{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(SCHEMAS[table], rows[part::NUM_PARTS]),
                tmp_path / "incoming",
            )
            (tmp_path / "incoming").rename(table_dir / filename)
        return read_parquet_stream(spark, str(table_dir), table, files_per_batch=2)

    return write_parts


def test_visit_totals_deduplicate_redelivered_events_after_restart(
    spark, arrive, awkward_dir, tmp_path
):
    for parts in [(0, 1), (1, 2)]:
        await_all_queries(
            web.start_visit_totals(arrive("web_events", *parts), str(tmp_path))
        )
    expected = run_sql(awkward_dir, get_reference_sql(web.stream_visit_totals))
    assert_same_result(web.get_live_visits_table(spark, str(tmp_path)).read(), expected)


def test_late_events_update_stored_hourly_aggregates(
    spark, arrive, awkward_dir, tmp_path
):
    campaigns_df = read_campaigns(spark, awkward_dir)
    for parts in [(2,), (0, 1)]:
        await_all_queries(
            web.start_campaign_traffic(
                arrive("web_events", *parts), campaigns_df, str(tmp_path)
            )
        )
    expected = run_sql(awkward_dir, get_reference_sql(web.stream_campaign_traffic))
    assert_same_result(
        web.get_campaign_traffic_table(spark, str(tmp_path)).read(), expected
    )


def test_older_changes_do_not_overwrite_newer_plans(
    spark, arrive, awkward_dir, tmp_path
):
    for parts in [(1,), (2, 0)]:
        await_all_queries(
            subscriptions.start_current_plans(
                arrive("subscriptions", *parts), str(tmp_path)
            )
        )
    expected = run_sql(
        awkward_dir, get_reference_sql(subscriptions.stream_current_plans)
    )
    assert_same_result(
        subscriptions.get_current_plans_table(spark, str(tmp_path)).read(), expected
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/subscriptions/rejected_changes")
    assert collect_sorted_tuples(rejected_df.select("plan_id")) == [(-1,), (9,), (9,)]


def test_pizzas_and_runs_join_regardless_of_arrival_order(
    spark, arrive, awkward_dir, tmp_path
):
    for pizza_parts, run_parts in [((0,), (1, 2)), ((1, 2), (0,))]:
        pizzas_df = arrive("pizza_orders", *pizza_parts)
        runs_df = arrive("delivery_runs", *run_parts)
        await_all_queries(
            delivery.start_order_pickups(pizzas_df, runs_df, str(tmp_path))
        )
    expected = run_sql(awkward_dir, get_reference_sql(delivery.stream_order_pickups))
    assert_same_result(
        spark.read.parquet(delivery.get_pickups_path(str(tmp_path))), expected
    )


def test_crash_between_upsert_and_batch_commit_does_not_double_count(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_upsert = VersionedTable.upsert
    upsert_calls = []

    def upsert_then_crash_once(table, df):
        original_upsert(table, df)
        upsert_calls.append(table.path)
        if len(upsert_calls) == 2:
            raise RuntimeError("crash staged by the test")

    monkeypatch.setattr(VersionedTable, "upsert", upsert_then_crash_once)
    with pytest.raises(StreamingQueryException):
        bank.stream_live_balances(
            spark, awkward_dir, batches=3, output_dir=str(tmp_path)
        )
    balances_df = bank.stream_live_balances(
        spark, awkward_dir, batches=3, output_dir=str(tmp_path)
    )

    assert len(upsert_calls) == 4
    assert_same_result(
        balances_df, run_sql(awkward_dir, get_reference_sql(bank.stream_live_balances))
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/bank/rejected_transactions")
    assert collect_sorted_tuples(rejected_df.select("txn_type")) == [
        ("Deposit",),
        ("reversal",),
    ]


def test_running_job_picks_up_new_files(spark, arrive, awkward_dir, tmp_path):
    queries = bank.start_live_balances(
        arrive("bank_transactions", 0), str(tmp_path), interval="1 second"
    )
    try:
        queries[0].processAllAvailable()
        arrive("bank_transactions", 1, 2)
        queries[0].processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    expected = run_sql(awkward_dir, get_reference_sql(bank.stream_live_balances))
    assert_same_result(
        bank.get_live_balances_table(spark, str(tmp_path)).read(), expected
    )


def test_multi_file_table_is_streamed_without_copying(
    spark, arrive, awkward_dir, tmp_path
):
    arrive("subscriptions", *range(NUM_PARTS))
    plans_df = subscriptions.stream_current_plans(
        spark, f"{tmp_path}/landing", batches=2, output_dir=f"{tmp_path}/out"
    )
    assert_same_result(
        plans_df,
        run_sql(awkward_dir, get_reference_sql(subscriptions.stream_current_plans)),
    )
    assert not (tmp_path / "out/replay").exists()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (streaming.stream_campaign_traffic, ["web_events"]),
        (streaming.stream_current_plans, ["subscriptions"]),
        (streaming.stream_live_balances, ["bank_transactions"]),
        (streaming.stream_order_pickups, ["pizza_orders", "delivery_runs"]),
        (streaming.stream_visit_totals, ["web_events"]),
    ],
)
def test_backfill_started_on_single_file_ingests_later_files(
    spark, arrive, awkward_dir, tmp_path, job, tables
):
    landing_dir = write_tables(tmp_path / "landing", lookups=TABLES["lookups"])
    for parts in [(0,), (1, 2)]:
        for table in tables:
            arrive(table, *parts)
        result_df = job(spark, landing_dir, batches=1, output_dir=f"{tmp_path}/out")
    assert_same_result(result_df, run_sql(awkward_dir, get_reference_sql(job)))
    assert len(list(tmp_path.glob("out/*/*.checkpoint/state/0/[0-9]*"))) == 8


@pytest.mark.parametrize("replacement", ["file", "folder"])
def test_rejects_replaced_single_file_source(spark, arrive, tmp_path, replacement):
    rows = TABLES["bank_transactions"]
    landing_dir = write_tables(tmp_path / "landing", bank_transactions=rows[:1])
    bank.stream_live_balances(spark, landing_dir, output_dir=f"{tmp_path}/out")
    if replacement == "file":
        write_tables(landing_dir, bank_transactions=rows)
    else:
        (tmp_path / "landing/bank_transactions.parquet").rename(
            tmp_path / "earlier.parquet"
        )
        arrive("bank_transactions", 0, 1)
    with pytest.raises(ValueError, match="replaced or moved"):
        bank.stream_live_balances(spark, landing_dir, output_dir=f"{tmp_path}/out")


def test_join_fan_out_from_duplicates_is_spread_across_tasks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        pizza_orders=[{"order_id": 1, "order_time": "2021-01-01 12:00:00"}] * 3000,
        delivery_runs=[{"order_id": 1, "pickup_time": "2021-01-01 12:10:00"}] * 1000,
    )
    matched_df = delivery.stream_order_pickups(spark, data_dir, batches=1).filter(
        "wait_seconds = 600"
    )
    rows_per_file = [
        count
        for _, count in collect_sorted_tuples(
            matched_df.select(input_file_name().alias("file")).groupBy("file").count()
        )
    ]
    assert sum(rows_per_file) == 3_000_000
    assert max(rows_per_file) <= 3_000_000 / 4


def test_duplicates_are_preaggregated_before_shuffle(spark):
    df = spark.range(60_000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS value"
    )
    aggregated_df = preaggregate_duplicates(df)
    assert aggregated_df.filter("value IS NULL").count() == 6
    assert collect_sorted_tuples(
        aggregated_df.groupBy("value").sum("copies")
    ) == collect_sorted_tuples(df.groupBy("value").count())


def test_join_state_stores_each_run_once_and_hot_order_once_per_arrow_batch(
    spark, tmp_path
):
    noon = datetime(2021, 1, 1, 12)
    pizzas = [
        {
            "order_id": 1,
            "pizza_id": n % 7,
            "order_time": noon + timedelta(milliseconds=n),
        }
        for n in range(25_000)
    ]
    runs = [
        {"order_id": order_id, "pickup_time": "2021-01-01 12:00:20"}
        for order_id in range(10)
    ]
    streams = [
        read_parquet_stream(
            spark,
            write_tables(tmp_path / table, **{table: rows}),
            table,
            files_per_batch=1,
        )
        for table, rows in [("pizza_orders", pizzas), ("delivery_runs", runs)]
    ]
    (query,) = delivery.start_order_pickups(*streams, f"{tmp_path}/out")
    await_all_queries([query])
    assert sum(
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ) == 3 + len(runs)
    assert (
        spark.read.parquet(delivery.get_pickups_path(f"{tmp_path}/out")).count()
        == 20_001
    )


def test_join_matches_each_pizza_by_order_time_with_nulls_and_duplicates(
    spark, tmp_path
):
    order_times = [
        "2020-12-31 20:59:59.999999",
        "2020-12-31 21:00:00",
        "2020-12-31 23:30:00.5",
        None,
    ]
    order_times += [
        "2021-01-01 00:00:00",
        "2021-01-01 03:00:00",
        "2021-01-01 03:00:00",
        "2021-01-01 03:00:00.000001",
    ]
    pizzas = [
        {"order_id": order_id, "pizza_id": pizza_id, "order_time": order_time}
        for order_time in order_times
        for order_id in (1, 2, None)
        for pizza_id in (None, 5, 5, 6)
    ]
    runs = [
        {"order_id": order_id, "runner_id": runner_id, "pickup_time": pickup_time}
        for pickup_time in (
            "2021-01-01 03:00:00",
            "2021-01-01 23:00:00",
            "1 January",
            None,
        )
        for order_id in (1, 3, None)
        for runner_id in (None, 8, 8)
    ]
    data_dir = write_tables(tmp_path, pizza_orders=pizzas, delivery_runs=runs)
    expected = run_sql(data_dir, get_reference_sql(delivery.stream_order_pickups))
    assert expected.num_rows == 5 * 4 * 3
    assert_same_result(delivery.stream_order_pickups(spark, data_dir), expected)


def test_visit_is_deduplicated_in_one_partition_unless_hot(spark, tmp_path):
    noon = datetime(2020, 1, 1, 12)
    indices = range(10_000)
    events = [
        (f"v{n // 10}", "c", n, 1, n % 10, noon + timedelta(minutes=n % 10))
        for n in range(200)
    ]
    events += [("many cookies", f"c{n}", 1, 1, 1, noon) for n in indices]
    events += [
        ("many hours", "c", 1, 1, 1, noon + timedelta(minutes=n)) for n in indices
    ]
    events += [("many steps", "c", 1, 1, n, noon) for n in indices]
    data_dir = write_tables(tmp_path / "in", web_events=events)
    visits_df = web.stream_visit_totals(
        spark, data_dir, batches=1, output_dir=str(tmp_path)
    )
    assert_same_result(
        visits_df, run_sql(data_dir, get_reference_sql(web.stream_visit_totals))
    )

    state_df = (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(f"{tmp_path}/web/live_visits.checkpoint")
    )
    partition_counts_df = state_df.groupBy("key.visit_id", "partition_id").count()
    max_shares = dict(
        collect_sorted_tuples(
            partition_counts_df.groupBy("visit_id").agg(F.max("count") / F.sum("count"))
        )
    )
    assert len(max_shares) == 23
    assert all(
        share < 0.3 if visit_id.startswith("many") else share == 1
        for visit_id, share in max_shares.items()
    )


def test_deduplicates_redelivered_events_after_restart_with_different_settings(
    spark, arrive, awkward_dir, tmp_path
):
    restart_settings = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "11",
        "spark.sql.requireAllClusterKeysForDistribution": "true",
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    for parts, settings in [((0, 1), {}), ((0, 1, 2), restart_settings)]:
        with session_settings(spark, settings):
            await_all_queries(
                web.start_visit_totals(arrive("web_events", *parts), str(tmp_path))
            )
    expected = run_sql(awkward_dir, get_reference_sql(web.stream_visit_totals))
    assert_same_result(web.get_live_visits_table(spark, str(tmp_path)).read(), expected)


def test_deduplicates_events_with_nulls_across_batches(spark, tmp_path):
    event = ("v", "c", 1, 2, -1, "2020-01-01 12:00:00")
    events = [
        event,
        (None,) * 6,
        *((*event[:index], None, *event[index + 1 :]) for index in range(6)),
    ]
    data_dir = write_tables(tmp_path, web_events=events * 3)
    visits_df = web.stream_visit_totals(spark, data_dir, batches=3)
    assert collect_sorted_tuples(visits_df.select("visit_id", "event_count")) == [
        (None, 2),
        ("v", 6),
    ]
    assert_same_result(
        visits_df, run_sql(data_dir, get_reference_sql(web.stream_visit_totals))
    )
