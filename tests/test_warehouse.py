"""Tests that catalog tables reflect every write and that failures never expose a partial write."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallyloom.sources.bucketed import BucketedTable
from tallyloom.sources.monthly import MonthlyPartitionedTable
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.warehouse import (
    CatalogTable,
    AppendableTable,
    get_or_create_namespace,
)
from tests.support import make_df, collect_sorted_tuples

SCHEMA = "id int NOT NULL, day date"
OLD_ROWS = [(1, "2020-01-05"), (2, "2020-02-05"), (3, "2020-03-05")]
NEW_ROWS = [(1, "2020-01-05"), (2, "2020-04-05"), (4, "2020-03-06")]
TABLE_FACTORIES = {
    "plain": lambda spark, path: CatalogTable(spark, path, SCHEMA),
    "monthly": lambda spark, path: MonthlyPartitionedTable(spark, path, SCHEMA, "day"),
    "growing": lambda spark, path: AppendableTable(spark, path, SCHEMA, dated_by="day"),
    "bucketed": lambda spark, path: BucketedTable(
        spark, path, SCHEMA, "id", ["day"], buckets=2
    ),
}


class SimulatedFailure(Exception):
    pass


def collect_from_catalog(table):
    return collect_sorted_tuples(
        table.spark.newSession().table(table.name).select("id", "day")
    )


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.mark.parametrize("kind", TABLE_FACTORIES)
def test_table_reflects_any_writer_and_survives_failed_write_and_dropped_catalog_entry(
    spark, tmp_path, kind
):
    path = f"{tmp_path}/it's a shop/days"
    new_df = make_df(spark, SCHEMA, NEW_ROWS)
    table = TABLE_FACTORIES[kind](spark, path)
    table.replace(make_df(spark, SCHEMA, OLD_ROWS))
    initial_mtimes = get_parquet_mtimes(tmp_path)
    TABLE_FACTORIES[kind](spark, path).replace(new_df)
    with pytest.raises(Exception, match="id must not be null"):
        table.replace(new_df.selectExpr("nullif(id, 4) AS id", "day"))
    assert collect_from_catalog(table) == collect_sorted_tuples(new_df)
    assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"

    spark.sql(f"DROP TABLE {table.name}")
    assert (
        collect_sorted_tuples(
            TABLE_FACTORIES[kind](spark, path).read().select("id", "day")
        )
        == collect_from_catalog(table)
        == collect_sorted_tuples(new_df)
    )
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


@pytest.mark.parametrize("write", ["replace", "update"])
def test_monthly_write_is_atomic_when_any_ddl_statement_fails(spark, tmp_path, write):
    old_df = make_df(spark, SCHEMA, OLD_ROWS)
    new_df = make_df(spark, SCHEMA, NEW_ROWS)
    original_sql = SparkSession.sql
    observed_states = []
    for ddl_limit in count():
        table, ddl_countdown = TABLE_FACTORIES["monthly"](
            spark, f"{tmp_path}/shop/days{ddl_limit}"
        ), count(ddl_limit, -1)
        table.replace(old_df)

        def run_sql_or_fail(session, statement, ddl_countdown=ddl_countdown):
            if statement.startswith(("ALTER", "CREATE")) and next(ddl_countdown) <= 0:
                raise SimulatedFailure
            return original_sql(session, statement)

        try:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(SparkSession, "sql", run_sql_or_fail)
                getattr(table, write)(new_df)
            break
        except SimulatedFailure:
            observed_states.append(
                [collect_sorted_tuples(old_df), collect_sorted_tuples(new_df)].index(
                    collect_from_catalog(table)
                )
            )
            assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(new_df)
    assert observed_states == sorted(observed_states) and set(observed_states) == {0, 1}
    assert (
        len(spark.catalog.listTables(table.name.partition(".")[0], "days*"))
        == ddl_limit + 1
    )


def test_update_by_key_preserves_other_keys_and_months(spark, tmp_path):
    table = TABLE_FACTORIES["monthly"](spark, f"{tmp_path}/shop/days")
    reader_session = spark.newSession()
    table.replace(
        make_df(
            spark,
            SCHEMA,
            [*OLD_ROWS, (2, "2020-01-09"), (2, "2020-02-01"), (5, "2020-02-20")],
        )
    )
    assert reader_session.table(table.name).count() == 6
    updates_df = make_df(
        spark, SCHEMA, [(2, "2020-01-09"), (2, "2020-02-01"), *[(2, "2020-04-05")] * 2]
    )
    keys_df = updates_df.select("id").distinct()
    since = updates_df.selectExpr("DATE '2020-02-03'").first()[0]
    assert [month.month for month in table.update(updates_df, keys_df, since)] == [2, 4]
    assert table.update(updates_df, keys_df, since) == []
    unchanged_df = make_df(spark, SCHEMA, [OLD_ROWS[0], OLD_ROWS[2], (5, "2020-02-20")])
    assert collect_sorted_tuples(
        reader_session.table(table.name).drop("month")
    ) == collect_sorted_tuples(updates_df.union(unchanged_df))


def test_append_is_idempotent_per_load_and_replace_resets_load_history(spark, tmp_path):
    table, old_df, new_df = TABLE_FACTORIES["growing"](
        spark, f"{tmp_path}/shop/days"
    ), *(make_df(spark, SCHEMA, rows) for rows in (OLD_ROWS, NEW_ROWS))
    table.replace(old_df)
    for load_id, df in [
        ("late", new_df),
        ("nothing", new_df.limit(0)),
        ("late", old_df),
    ]:
        table.append(df, load_id)
    assert collect_from_catalog(table) == collect_sorted_tuples(
        old_df.union(new_df)
    ) and table.loads() == ["initial", "late", "nothing"]
    table.replace(new_df.limit(0))
    table.append(old_df, "late")
    assert collect_from_catalog(table) == collect_sorted_tuples(old_df)
    with pytest.raises(ValueError, match="cannot name a load"):
        table.append(old_df, "../elsewhere")


def test_replace_writes_sorted_files_and_allows_schema_and_bucket_count_changes(
    spark, tmp_path
):
    df = spark.range(0, 50, 1, 1).selectExpr(
        "int(id * 7 % 50) AS id", "DATE '2020-01-01' AS day"
    )
    table = CatalogTable(spark, f"{tmp_path}/shop/sorted", order=["id"])
    table.replace(df)
    assert [
        pq.read_table(path)["id"].to_pylist() for path in get_parquet_mtimes(tmp_path)
    ] == [list(range(50))]
    assert table.replace(df.selectExpr("id", "'x' AS note")).columns == ["id", "note"]
    for num_buckets in (2, 5):
        bucketed_table = BucketedTable(
            spark, f"{tmp_path}/shop/days", SCHEMA, "id", ["day"], num_buckets
        )
        assert bucketed_table.replace(df).filter("id IN (11, 12, 13)").count() == 3
    assert (
        len(
            BucketedTable(spark, f"{tmp_path}/shop/days", SCHEMA, "id", ["day"])
            .read()
            .inputFiles()
        )
        == 5
    )


def test_namespaces_do_not_collide_and_foreign_tables_are_not_overwritten(
    spark, tmp_path
):
    assert get_or_create_namespace(
        spark, f"{new_scratch_path(spark, 'trial')}/bakery"
    ).startswith("bakery_")
    assert [
        get_or_create_namespace(spark, f"{tmp_path}/{root}/bakery") == "bakery"
        for root in "aba"
    ] == [True, False, True]
    spark.sql(f"CREATE DATABASE chosen_bakery LOCATION '{tmp_path}/c/bakery'")
    spark.sql(
        "CREATE TABLE chosen_bakery.days (id int) USING parquet LOCATION 'foreign'"
    )
    with pytest.raises(
        ValueError, match="chosen_bakery.days was not made by this library"
    ):
        CatalogTable(spark, f"{tmp_path}/c/bakery/days").replace(
            make_df(spark, SCHEMA, OLD_ROWS)
        )
