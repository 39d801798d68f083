import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr, lit, sort_array

from tallyloom.llm.queries import shuffled_shards
from tallyloom.llm.sharding import fisher_yates, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    assert_no_python_udfs,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import run_sql, collect_sorted_tuples


def assert_shards_balanced_and_contiguous(assignments, n_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]


def test_fisher_yates_matches_in_place_shuffle(spark):
    sizes = spark.range(1, 61).selectExpr("id", "int(IF(id = 60, 5000, id)) AS count")
    swap_targets_expr = expr(
        "transform(sequence(0, count - 1), step -> pmod(xxhash64(id, step), step + 1))"
    )
    for swap_targets, permutation in sizes.select(
        swap_targets_expr, fisher_yates(col("count"), col("id"))
    ).collect():
        items = list(range(len(swap_targets)))
        for step, position in enumerate(swap_targets):
            items[step], items[position] = items[position], items[step]
        assert sorted((position, index) for index, position in permutation) == list(
            enumerate(items)
        )


def test_permutations_are_uniformly_distributed(spark):
    permutation_counts = (
        spark.range(24_000)
        .groupBy(sort_array(fisher_yates(lit(4), col("id")))["place"])
        .count()
    )
    counts = [count for _, count in collect_sorted_tuples(permutation_counts)]
    assert len(counts) == 24
    assert sum((count - 1000) ** 2 / 1000 for count in counts) < 50


def test_writes_all_edge_case_records_in_seed_determined_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyloom.llm.sharding.BUCKETS_PER_BLOCK", 3)
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 30_000)),
        *((n, generate_text(n, 3)) for n in range(2, 200)),
    ]
    docs = make_documents_df(spark, rows).withColumn("tags", expr("map('n', doc_id)"))

    def write_and_collect(name, records, seed):
        result = write_shards(
            records, f"{tmp_path}/{name}", shards=4, seed=seed, bucket_bytes=30_000
        )
        assert_columns_untouched(result.drop("shard", "slot"), docs)
        return collect_sorted_tuples(result.select("shard", "slot", "doc_id", "text"))

    baseline = write_and_collect("first", docs, 1)
    assert sort_rows(row[2:] for row in baseline) == sort_rows(rows)
    assert_shards_balanced_and_contiguous([row[:2] for row in baseline], 4)
    assert (
        write_and_collect(
            "again",
            docs.repartition(5).withColumns({"shard": lit("x"), "slot": lit(9)}),
            1,
        )
        == baseline
    )
    assert len(set(write_and_collect("other", docs, 2)) & set(baseline)) < 10

    files = sorted((tmp_path / "first/shard=2").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == sorted(slots)


def test_duplicate_records_are_evenly_distributed_across_shards(spark, tmp_path):
    records = spark.range(9000).selectExpr("IF(id % 3 = 0, NULL, id) AS doc_id")
    result = write_shards(records, str(tmp_path / "shards"))
    assert collect_sorted_tuples(result.select("doc_id")) == collect_sorted_tuples(
        records
    )
    duplicates_per_shard = dict(
        collect_sorted_tuples(result.filter("doc_id IS NULL").groupBy("shard").count())
    )
    assert all(300 < duplicates_per_shard[shard] < 450 for shard in range(8))


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_records_than_shards(spark, tmp_path, count):
    result = write_shards(spark.range(count), str(tmp_path / "shards"))
    assert collect_sorted_tuples(result.select("id", "slot")) == [
        (n, 0) for n in range(count)
    ]


def test_raises_if_output_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(spark.range(3), str(tmp_path))


def test_query_lists_every_document_without_python_udfs(spark, tiny_dir, stored_plans):
    result = collect_sorted_tuples(shuffled_shards(spark, tiny_dir))
    texts = [
        (n, text.encode())
        for n, text in collect_sorted_tuples(
            run_sql(tiny_dir, "SELECT doc_id, text FROM documents")
        )
    ]
    assert [row[:4] for row in result] == [
        (n, len(text) + 1, zlib.crc32(text), "rows") for n, text in texts
    ]
    assert_shards_balanced_and_contiguous([row[4:6] for row in result], 8)
    assert_no_python_udfs(stored_plans)
    assert stored_plans[-1].count("Exchange shufflepartitionidpassthrough") == 2
    assert "Exchange hashpartitioning(bucket" not in stored_plans[-1]
