from datetime import date
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tallyloom.plans.maintenance import constraint_audit
from tallyloom.plans.restaurant import dishes_around_joining
from tallyloom.plans.web import web_visit_summary_job
from tallyloom.session import session_settings
from tallyloom.sources.delimited import (
    CORRUPT_RECORD_COLUMN,
    read_delimited,
    write_delimited,
)
from tallyloom.sources.monthly import MonthlyPartitionedTable
from tallyloom.sources.schemas import BUSINESS_TABLES
from tallyloom.sources.scratch import materialize, new_scratch_path
from tallyloom.sources.stored import VersionedTable
from tallyloom.sources.tables import read_table
from tests.support import make_df, collect_sorted_tuples

SCHEMA = "id int NOT NULL, name string"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "names"), SCHEMA, key=["id"])


def names(spark, *rows):
    return make_df(spark, "id bigint, name string", rows)


def test_unwritten_table_reads_empty_with_key_and_raises_without_key(spark, table):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, table.path).read()
    assert table.read().dtypes == [("id", "int"), ("name", "string")]
    assert table.read().isEmpty()


def test_upsert_merges_rows_and_replace_overwrites_table(spark, table):
    table.replace(names(spark, (1, "old"), (2, "kept")))
    table.upsert(names(spark, (1, "newer"), (3, "added")))
    for _ in range(2):
        table.upsert(names(spark, (1, None)))
    assert collect_sorted_tuples(table.read()) == [(1, None), (2, "kept"), (3, "added")]
    table.replace(table.read().filter("id = 2"))
    assert collect_sorted_tuples(table.read()) == [(2, "kept")]


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(names(spark, (1, "safe")))
    with pytest.raises(Exception, match="id must not be null"):
        table.replace(names(spark, (2, "fine"), (None, "broken")))
    assert collect_sorted_tuples(table.read()) == [(1, "safe")]


def test_ignores_files_without_success_marker(spark, table):
    table.replace(names(spark, (1, "whole")))
    partial_df = make_df(spark, SCHEMA, [(9, "half")])
    writer = partial_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(f"{table.path}/v000002-whole")
    assert collect_sorted_tuples(table.read()) == [(1, "whole")]
    table.upsert(names(spark, (2, "later")))
    assert collect_sorted_tuples(table.read()) == [(1, "whole"), (2, "later")]


def test_repeated_upserts_trigger_compaction(spark, table, monkeypatch):
    monkeypatch.setattr("tallyloom.sources.stored.UPSERTS_PER_REWRITE", 3)
    for index in range(4):
        table.upsert(names(spark, (0, f"pass {index}"), (index + 1, "new")))
    assert collect_sorted_tuples(table.read()) == [
        (0, "pass 3"),
        (1, "new"),
        (2, "new"),
        (3, "new"),
        (4, "new"),
    ]
    expired = table.expired_paths()
    assert len(expired) == 3
    assert not any(
        path in file for path in expired for file in table.read().inputFiles()
    )


@given(st.lists(st.none() | st.text(' ",\\\r\n\t#N\x00é😀', max_size=6), min_size=30))
@example([None, "", "null", "\\N", '""', " padded ", "a\r\nb", '"\x00'])
@example([None, "", "null", "\\N", '""', " padded ", "a,b", '"\x00', "\x00", "#"])
def test_delimited_files_round_trip_arbitrary_text(spark, tmp_path_factory, texts):
    schema = "head string, place int, tail string"
    df = make_df(
        spark,
        schema,
        [(text, index, text) for index, text in enumerate(texts)]
        + [(None, None, None)],
    )
    output_dir = str(tmp_path_factory.mktemp("csv") / "texts")
    has_line_breaks = write_delimited(df, output_dir, rows_per_file=7)
    assert collect_sorted_tuples(
        read_delimited(spark, output_dir, schema, has_line_breaks).drop(
            CORRUPT_RECORD_COLUMN
        )
    ) == collect_sorted_tuples(df)


def test_large_file_without_multiline_values_is_splittable(spark, tmp_path):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "id", "'a, \"b\" ' || id AS text"
    )
    assert not write_delimited(df, f"{tmp_path}/one")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        loaded_df = read_delimited(
            spark, f"{tmp_path}/one", "id bigint, text string", line_breaks=False
        ).drop(CORRUPT_RECORD_COLUMN)
        assert loaded_df.select(spark_partition_id()).distinct().count() >= 4
        assert collect_sorted_tuples(loaded_df) == collect_sorted_tuples(df)


def test_monthly_table_rewrites_only_changed_partitions_and_prunes_reads(
    spark, tmp_path
):
    schema = "day date, a int, b int"
    table = MonthlyPartitionedTable(spark, str(tmp_path / "days"), schema, "day")
    january = [("2020-01-31", 1, None), ("2020-01-31", 1, None)]
    table.replace(
        make_df(
            spark,
            schema,
            [
                *january,
                ("2020-02-01", 1, None),
                ("2020-03-01", 1, 1),
                ("2020-04-01", 1, 1),
            ],
        )
    )
    updated_df = make_df(
        spark,
        schema,
        [
            *january,
            ("2020-02-01", None, 1),
            *[("2020-04-01", 1, 1)] * 3,
            ("2020-05-01", 1, 1),
        ],
    )
    assert table.update(updated_df) == [date(2020, month, 1) for month in (2, 3, 4, 5)]
    assert table.update(updated_df) == []

    assert (
        collect_sorted_tuples(spark.newSession().table(table.name).drop("month"))
        == collect_sorted_tuples(table.read())
        == collect_sorted_tuples(updated_df)
    )
    assert [
        path.parent.parent.name
        for path in tmp_path.glob("days/*/month=2020-01-01/*.parquet")
    ] == ["v000001-whole"]
    # Corrupt the partitions that should be pruned so that scanning them would fail.
    for path in tmp_path.glob("days/*/month=2020-0[345]-01/*.parquet"):
        path.write_bytes(b"spoilt for the test")
    assert collect_sorted_tuples(
        spark.sql(f"SELECT a, b FROM {table.name} WHERE month = '2020-02-01'")
    ) == [(None, 1)]
    assert table.read((date(2020, 1, 31), date(2020, 2, 1))).count() == 3


def test_monthly_table_accepts_empty_input(spark, tmp_path):
    table = MonthlyPartitionedTable(spark, str(tmp_path / "days"), "day date", "day")
    assert (
        collect_sorted_tuples(table.replace(make_df(spark, "day date", [])))
        == collect_sorted_tuples(table.read())
        == []
    )


def test_rejects_file_with_swapped_columns(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("price,qty\n20,1\n")
    with pytest.raises(Exception, match="swapped.csv"):
        collect_sorted_tuples(
            read_delimited(spark, str(tmp_path), "qty int, price int")
        )


@pytest.mark.parametrize(
    "query", [constraint_audit, dishes_around_joining, web_visit_summary_job]
)
def test_queries_accept_dataframes_instead_of_data_dir(spark, awkward_dir, query):
    tables = {name: read_table(spark, awkward_dir, name) for name in BUSINESS_TABLES}
    reordered_tables = {
        name: df.selectExpr("'spare' AS extra", *reversed(df.columns))
        for name, df in tables.items()
    }
    assert collect_sorted_tuples(
        query(spark, reordered_tables)
    ) == collect_sorted_tuples(query(spark, awkward_dir))


def test_missing_source_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="web_users"):
        read_table(spark, str(tmp_path), "web_users")


def test_materialized_rows_are_computed_once(spark):
    df = materialize(
        spark.range(100).selectExpr("reflect('java.util.UUID', 'randomUUID') AS token")
    )
    assert collect_sorted_tuples(df) == collect_sorted_tuples(df)


def make_fake_cluster_session(settings):
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "step").startswith("hdfs:///shared/")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}), "step")
