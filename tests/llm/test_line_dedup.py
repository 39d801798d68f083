import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import line_dedup
from tallyloom.llm.line_dedup import _pack_entries, _unpack_shared, drop_repeated_lines
from tallyloom.llm.minhash import LineSimilarity
from tallyloom.llm.prefix_filter import group_by_rare_shingles
from tallyloom.llm.queries import deduplicated_lines
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    make_documents_df,
    replace_random_words,
    sort_rows,
    generate_text,
    reference_connected_components,
)
from tests.support import make_df, run_sql, collect_sorted_tuples


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def is_similar(left, right):
    return 4 * len(left) <= 5 * len(right) and 9 * len(left & right) >= 4 * (
        len(left) + len(right)
    )


def generate_templated_lines(count, lengths=(18,), alphabet="0123456789abcdef"):
    rng = random.Random(count)
    template = "Your order number {} has been shipped and will arrive within three working days."
    return [
        template.format("".join(rng.choices(alphabet, k=rng.choice(lengths))))
        for _ in range(count)
    ]


def reference_dedup(rows):
    """Deduplicate lines by brute-force pairwise comparison. The rows must be sorted by ID."""
    lines = [
        (row_idx, line_idx, line)
        for row_idx, (_, text) in enumerate(rows)
        for line_idx, line in enumerate(text.split("\n"))
    ]
    shingle_sets = {
        (row_idx, line_idx): shingles(line)
        for row_idx, line_idx, line in lines
        if line.strip()
    }
    roots = reference_connected_components(
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ]
    )
    retained_lines = [
        (row_idx, line)
        for row_idx, line_idx, line in lines
        if roots.get((row_idx, line_idx), (row_idx, line_idx)) == (row_idx, line_idx)
    ]
    return [
        (row[0], "\n".join(line for row_idx, line in retained_lines if row_idx == n))
        for n, row in enumerate(rows)
    ]


@pytest.mark.parametrize("few_lines", [0, 100])
def test_similar_pairs_match_exact_jaccard(monkeypatch, few_lines):
    monkeypatch.setattr("tallyloom.llm.minhash.FEW_LINES", few_lines)
    monkeypatch.setattr("tallyloom.llm.minhash.SHINGLES_PER_PRODUCT", 100)
    lines = [
        replace_random_words(generate_text(n % 3, 30), n, n % 4) for n in range(60)
    ]
    lines += [
        "a",
        "a ",
        "😀" * 9,
        "😀" * 30,
        "abcdefghijk",
        "abcdefghijkl",
        "abcdefghij",
    ]
    expected = [
        (a, b)
        for a, b in combinations(range(67), 2)
        if jaccard(shingles(lines[a]), shingles(lines[b])) >= 0.8
    ]
    assert list(map(tuple, LineSimilarity().similar_pairs(lines, [0, 67]))) == expected
    assert (64, 65) in expected and (64, 66) not in expected


def test_lsh_recall_exceeds_99_percent_near_threshold():
    similarity = LineSimilarity()
    pairs = [
        (generate_text(n, 36), replace_random_words(generate_text(n, 36), -n, 2))
        for n in range(1, 3000)
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.83]
    left, right = (
        similarity.buckets(list(lines)) for lines in zip(*pairs, strict=True)
    )
    assert len(pairs) > 1000
    assert (left == right).any(axis=1).mean() > 0.99
    assert not (left == np.roll(right, 1, axis=0)).any()


@pytest.mark.parametrize("shared", [4, 16, 80, 4000])
def test_lsh_recall_at_threshold_holds_across_line_lengths(shared):
    longer_lines = [
        np.random.default_rng(n).bytes(3000).hex()[: shared * 5 // 4 + 7]
        for n in range(1000)
    ]
    left, right = (
        LineSimilarity().buckets(lines)
        for lines in (longer_lines, [line[: shared + 7] for line in longer_lines])
    )
    assert (left == right).mean() == pytest.approx(0.8**6, abs=0.02)
    assert (left == right).any(axis=1).mean() > 0.99
    assert (LineSimilarity().buckets(["x", longer_lines[5]])[1] == left[5]).all()


@pytest.mark.parametrize("block_size", [1 << 19, 4000])
def test_keeps_first_line_of_each_cluster(spark, block_size):
    chain = [generate_text("chain", 40)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 1))
    assert jaccard(shingles(chain[0]), shingles(chain[-1])) < 0.5
    variants = [
        replace_random_words(generate_text("common", 30), n, n % 4) for n in range(80)
    ]
    # These pairs are too dissimilar to the common line to join its cluster, but often share its LSH buckets.
    near_misses = [
        replace_random_words(generate_text("common", 30), n // 2, 3) + "!" * (n % 2)
        for n in range(200, 280)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, 12)}\n{variants[n]}\n\n{near_misses[n]}\n{chain[n * 7 % 16]}\nok\n",
        )
        for n in range(80)
    ]
    result = drop_repeated_lines(make_documents_df(spark, rows), block_size=block_size)
    assert collect_sorted_tuples(result.select("doc_id", "text")) == reference_dedup(
        rows
    )


def test_every_similar_pair_shares_a_rare_shingle_bucket(spark):
    lines = list(set(generate_templated_lines(300, range(2, 16), "abc")))
    groups = group_by_rare_shingles(
        make_df(spark, "node long, line string", enumerate(lines)), LineSimilarity()
    )
    memberships = [{} for _ in lines]
    shingle_sets = list(map(shingles, lines))
    for bucket, node, is_central in collect_sorted_tuples(groups):
        memberships[node][bucket] = is_central
    pairs = [
        (memberships[a], memberships[b])
        for a, b in combinations(range(len(lines)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    assert len(pairs) > 100 and all(
        any(a[bucket] or b[bucket] for bucket in a.keys() & b.keys()) for a, b in pairs
    )


def test_templated_lines_match_reference_with_small_blocks_and_many_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "ENTRIES_PER_PART", 100)
    monkeypatch.setattr(line_dedup, "PACKS_PER_BATCH", 5)
    rows = list(enumerate(generate_templated_lines(400, (4, 5, 6), "abcdefgh")))
    expected = reference_dedup(rows)
    assert 20 < sum(text == "" for _, text in expected) < 380
    assert (
        collect_sorted_tuples(
            drop_repeated_lines(make_documents_df(spark, rows), block_size=9000).select(
                "doc_id", "text"
            )
        )
        == expected
    )


def test_comparison_count_scales_near_linearly_for_templated_lines(spark, monkeypatch):
    original_verify = line_dedup._verify
    comparisons = []

    def count_and_verify(blocks, *args, **kwargs):
        comparisons[-1] += blocks.selectExpr(
            "coalesce(sum(size(nodes) * (size(nodes) - 1) / 2), 0)"
        ).first()[0]
        return original_verify(blocks, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "_verify", count_and_verify)
    for count in (4000, 16_000):
        comparisons.append(0)
        drop_repeated_lines(
            make_df(
                spark,
                "doc_id long, text string",
                enumerate(generate_templated_lines(count)),
            )
        )
    assert comparisons[1] <= 6 * comparisons[0]


def test_query_matches_reference_on_sample_documents(spark, tiny_dir):
    rows = collect_sorted_tuples(
        run_sql(tiny_dir, "SELECT doc_id, text FROM documents")
    )
    assert collect_sorted_tuples(
        deduplicated_lines(spark, tiny_dir).select("doc_id", "text")
    ) == reference_dedup(rows)


def test_handles_edge_case_rows_and_extra_columns(spark):
    long_line = generate_text("long", 40_000)
    many_lines = "\n".join(f"{n * n:x}" for n in range(20_000))
    rows = [
        (1, long_line),
        (2, f"{replace_random_words(long_line, 1, 50)}\nend\nend"),
        (None, "end"),
    ]
    rows += [(3, f"{many_lines}\n{many_lines}")]
    docs = make_documents_df(
        spark,
        [(*row, -1) for row in EDGE_CASE_ROWS + rows],
        "doc_id long, text string, n_chars long",
    )
    result = drop_repeated_lines(docs, count_as="removed")
    expected = [(*row, 0) for row in EDGE_CASE_ROWS]
    expected += [
        (1, long_line, 0),
        (2, "end", 2),
        (None, "", 1),
        (3, many_lines, 20_000),
    ]
    assert collect_sorted_tuples(
        result.select("doc_id", "text", "removed")
    ) == sort_rows(expected)
    assert result.filter("NOT n_chars <=> length(text)").isEmpty()
    assert_columns_untouched(result.drop("removed"), docs)


def test_skewed_bucket_is_split_across_partitions_without_losing_members():
    similarity = LineSimilarity(bands=1)
    lines = [f"own {n}" if n % 50 == 49 else "same" for n in range(3000)]
    batches = pa.table({"node": range(3000), "line": lines}).to_batches(50)
    packed_entries = pa.Table.from_batches(_pack_entries(similarity, 16, batches))
    nodes_by_partition = [
        _unpack_shared(
            packed_entries.filter(packed_entries["part"].to_numpy() == partition)
        )["node"].to_pylist()
        for partition in range(16)
    ]
    assert sorted(sum(nodes_by_partition, [])) == [
        node for node in range(3000) if node % 50 != 49
    ]
    assert max(map(len, nodes_by_partition)) < 3000 / 4


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(drop_repeated_lines(make_documents_df(spark, []))) == []
    )
