"""Check that the salted plans for large tables give the same results when a third of the rows are identical."""

import pytest

from tallyloom.llm.decontamination import drop_contaminated
from tallyloom.llm.line_dedup import drop_repeated_lines
from tallyloom.llm.quality import filter_by_quality
from tallyloom.llm.sharding import write_shards
from tallyloom.llm.simhash import cluster_by_simhash
from tallyloom.llm.substring_dedup import remove_duplicate_substrings
from tallyloom.llm.tables import store
from tallyloom.session import session_settings
from tests.llm.support import sort_rows, generate_text
from tests.support import make_df, collect_sorted_tuples

DUPLICATE_ROW = (None, generate_text("copy", 80))
UNIQUE_ROWS = [(n, generate_text(n, 80)) for n in range(200)]


@pytest.fixture
def docs(spark, monkeypatch, stored_plans):
    for name, value in {
        "TINY_BYTES": -1,
        "SAMPLE_FRACTION": 1.0,
        "MIN_SAMPLED_BYTES": 0,
        "MIN_HOT_ROWS": 0,
    }.items():
        monkeypatch.setattr(f"tallyloom.operators.skew.{name}", value)
    skewed_df = make_df(
        spark, "doc_id long, text string", [DUPLICATE_ROW] * 100 + UNIQUE_ROWS
    ).selectExpr("*", "'site' AS source")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield store(skewed_df.repartition(4))
    assert any("_salt" in plan for plan in stored_plans)


def test_quality(docs):
    assert collect_sorted_tuples(
        store(filter_by_quality(docs))
    ) == collect_sorted_tuples(docs)


def test_line_dedup(docs):
    assert collect_sorted_tuples(
        store(drop_repeated_lines(docs))
    ) == collect_sorted_tuples(docs)


def test_simhash(docs):
    clusters_df = store(cluster_by_simhash(docs)).drop("fingerprint")
    assert collect_sorted_tuples(clusters_df) == [(None, None, 100)] * 100 + [
        (n, n, 1) for n in range(200)
    ]


def test_substring_dedup(docs):
    assert (
        collect_sorted_tuples(
            store(remove_duplicate_substrings(docs)).select("doc_id", "text")
        )
        == [(None, "")] * 100 + UNIQUE_ROWS
    )


def test_decontamination(spark, docs):
    benchmark_df = make_df(
        spark, "item_id long, text string", [(1, generate_text("copy", 13))]
    )
    assert (
        collect_sorted_tuples(
            store(drop_contaminated(docs, benchmark_df)).drop("source")
        )
        == UNIQUE_ROWS
    )


def test_sharding(docs, tmp_path):
    shards_df = write_shards(docs, str(tmp_path / "shards"), shards=3)
    assert collect_sorted_tuples(shards_df.select("doc_id", "text")) == sort_rows(
        [DUPLICATE_ROW] * 100 + UNIQUE_ROWS
    )
    assert collect_sorted_tuples(shards_df.select("shard", "slot")) == [
        (shard, slot) for shard in range(3) for slot in range(100)
    ]
