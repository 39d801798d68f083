"""Tests comparing operators with brute-force implementations on random data."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from tallyloom.operators import itemsets
from tallyloom.operators.constraints import Check, ForeignKey, with_violated_rules
from tallyloom.operators.hierarchy import with_ancestry
from tallyloom.operators.intervals import (
    explode_to_blocks,
    join_effective_period,
    join_periods,
    find_overlapping_periods,
    with_period_flag,
)
from tallyloom.operators.itemsets import (
    find_frequent_itemsets,
    find_most_frequent_triple,
)
from tallyloom.operators.lists import concat_ordered_text, with_named_codes
from tests.support import make_df, collect_sorted_tuples

PERIODS_SCHEMA = "id int, owner int, start_date date, end_date date"


def day(offset):
    return date(2020, 1, 1) + timedelta(offset)


def generate_periods(rng, count, max_days):
    starts = [rng.randrange(400) for _ in range(count)]
    return [
        (n, n % 4, day(start), day(start + rng.randrange(-3, max_days)))
        for n, start in enumerate(starts)
    ]


def generate_baskets(rng, count, num_items):
    weights = [1 / (rank + 1) for rank in range(num_items)]
    item_ids = rng.sample(range(num_items), num_items)
    return [rng.choices(item_ids, weights, k=rng.randrange(1, 9)) for _ in range(count)]


def make_baskets_df(spark, baskets):
    return make_df(
        spark,
        "basket int, item bigint",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )


def test_join_periods_matches_every_containing_period(spark):
    periods = generate_periods(random.Random(1), 20, 70)
    dates = [day(n) for n in range(-5, 480)]
    result_df = join_periods(
        make_df(spark, "moment date", zip(dates)),
        make_df(spark, PERIODS_SCHEMA, periods),
        "moment",
    )
    expected = [
        (d, n)
        for d in dates
        for n in [n for n, _, start, end in periods if start <= d <= end] or [None]
    ]
    assert collect_sorted_tuples(result_df.select("moment", "id")) == expected


def test_range_join_matches_nested_loop_for_extreme_period_lengths(spark):
    rng = random.Random(7)
    microsecond = timedelta(microseconds=1)
    starts = [
        datetime(1970, 1, 1) + microsecond * int((-1) ** n * 10 ** rng.uniform(4, 15))
        for n in range(60)
    ]
    intervals = [
        (start, start + microsecond * int(10 ** rng.uniform(-1, 12)))
        for start in starts
    ]
    intervals += [
        (datetime(2020, 5, 5), datetime(9999, 12, 31)),
        (datetime(1, 1, 2), datetime(1900, 1, 1)),
    ]
    intervals += [(intervals[0][1] + microsecond, intervals[0][1] + 2 * microsecond)]
    timestamps = [
        bound + offset * microsecond
        for interval in intervals
        for bound in interval
        for offset in (-1, 0, 1)
    ]
    rows = [
        (n, *interval)
        for n, interval in enumerate(
            [*intervals, (None, datetime(2020, 1, 1)), (datetime(2010, 1, 1), None)]
        )
    ]
    periods_df = make_df(
        spark, "id int, start_date timestamp_ntz, end_date timestamp_ntz", rows
    )
    facts_df = make_df(spark, "moment timestamp_ntz", zip([None, *timestamps]))

    matching_ids = {
        ts: [n for n, (start, end) in enumerate(intervals) if start <= ts <= end]
        for ts in timestamps
    } | {None: []}
    expected = Counter(
        (ts, n) for ts in [None, *timestamps] for n in matching_ids[ts] or [None]
    )
    assert (
        Counter(collect_sorted_tuples(join_periods(facts_df, periods_df, "moment")))
        == expected
    )
    expected_flags = Counter((ts, bool(matching_ids[ts])) for ts in [None, *timestamps])
    assert (
        Counter(
            collect_sorted_tuples(
                with_period_flag(facts_df, periods_df, "moment", "on")
            )
        )
        == expected_flags
    )
    assert {
        count
        for _, count in collect_sorted_tuples(
            explode_to_blocks(periods_df).groupBy("id").count()
        )
    } == {1, 2}


def test_period_flag_does_not_duplicate_rows(spark):
    periods = generate_periods(random.Random(6), 10, 70) * 2
    dates = [day(n) for n in range(-5, 480)]
    result_df = with_period_flag(
        make_df(spark, "moment date", zip(dates)),
        make_df(spark, PERIODS_SCHEMA, periods),
        "moment",
        "on",
    )
    assert collect_sorted_tuples(result_df) == [
        (d, any(start <= d <= end for _, _, start, end in periods)) for d in dates
    ]


def test_join_effective_period_selects_latest_start_date(spark):
    periods = [
        *generate_periods(random.Random(2), 120, 40),
        (500, 0, day(100), date(9999, 12, 31)),
    ]
    facts = [(owner, day(n)) for owner in range(5) for n in [*range(0, 450, 2), 90_000]]
    result_df = join_effective_period(
        make_df(spark, "owner int, moment date", facts),
        make_df(spark, PERIODS_SCHEMA, periods),
        "owner",
        "moment",
        ["id"],
    )

    def get_effective_period_id(owner, as_of_date):
        matches = [
            (start, n)
            for n, period_owner, start, end in periods
            if period_owner == owner and start <= as_of_date <= end
        ]
        return max(matches)[1] if matches else None

    assert collect_sorted_tuples(result_df) == [
        (*row, get_effective_period_id(*row)) for row in facts
    ]


def test_join_effective_period_handles_thousands_of_overlaps_per_key(spark):
    periods = [
        (n * 7 + length, 1, day(n), day(n + length))
        for n in range(0, 150, 2)
        for length in range(60)
    ]
    facts = [(1, day(n)) for n in range(-1, 210)]
    result_df = join_effective_period(
        make_df(spark, "owner int, moment date", facts),
        make_df(spark, PERIODS_SCHEMA, periods),
        "owner",
        "moment",
        ["id"],
    )
    expected_ids = [
        max(((s, n) for n, _, s, end in periods if s <= d <= end), default=(0, None))[1]
        for _, d in facts
    ]
    assert [row[2] for row in collect_sorted_tuples(result_df)] == expected_ids


@pytest.mark.parametrize("inline_entries", [0, 200])
def test_code_lookup_is_independent_of_inline_threshold(
    spark, monkeypatch, inline_entries
):
    monkeypatch.setattr("tallyloom.operators.lists.MAX_INLINE_ENTRIES", inline_entries)
    df = spark.sql(
        "VALUES (1, NULL), (2, array()), (3, array(9)), (4, array(1, NULL, 2, 1)) AS t(id, codes)"
    )
    result_df = with_named_codes(
        df,
        ["codes"],
        make_df(spark, "code int, name string", [(1, "Leek"), (2, "Fig")]),
    )
    assert collect_sorted_tuples(result_df.select("id", "codes.name")) == [
        (1, None),
        (2, []),
        (3, []),
        (4, ["Fig", "Leek", "Leek"]),
    ]


def test_finds_all_overlapping_periods(spark):
    periods = generate_periods(random.Random(3), 25, 20)
    pairs = [
        (a[0], b[0])
        for a, b in combinations(periods, 2)
        if max(a[2], b[2]) <= min(a[3], b[3])
    ]
    assert collect_sorted_tuples(
        find_overlapping_periods(make_df(spark, PERIODS_SCHEMA, periods), "id")
    ) == sorted({(n,) for p in pairs for n in p})


def test_ancestry_handles_deep_chains_long_cycles_and_orphans(spark):
    parents = {n: n - 1 if n else None for n in range(150)}
    parents |= {1000 + n: 1000 + (n + 1) % 70 for n in range(70)} | {
        2000: 1005,
        3000: 3001,
        3002: 3000,
        4000: 4000,
    }

    def walk_ancestors(node):
        path = []
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        return path, (
            "top" if node is None else "cycle" if node in path else "missing parent"
        )

    result_df = with_ancestry(
        make_df(spark, "id bigint, parent_id bigint", parents.items())
    )
    expected = [(node, *walk_ancestors(node)) for node in sorted(parents)]
    assert (
        collect_sorted_tuples(result_df.selectExpr("id", "path.id AS ids", "ending"))
        == expected
    )


def test_concat_ordered_text_preserves_order_and_duplicates_across_blocks(spark):
    rng = random.Random(4)
    rows = [
        (rng.randrange(3), rng.randrange(-9, 9) * 1500, rng.randrange(3))
        for _ in range(400)
    ]
    words_df = make_df(spark, "owner int, place int, tie int", rows).selectExpr(
        "*", "place || '/' || tie AS word"
    )
    expected = [
        (
            n,
            ", ".join(
                f"{position}/{tiebreaker}"
                for owner, position, tiebreaker in sorted(rows)
                if owner == n
            ),
        )
        for n in range(3)
    ]
    assert (
        collect_sorted_tuples(
            concat_ordered_text(words_df, "owner", "place", "tie", "word", ", ")
        )
        == expected
    )


@pytest.mark.parametrize(("count", "items"), [(6, 30), (300, 12), (300, 60)])
def test_most_frequent_triple_matches_brute_force(spark, count, items):
    baskets = generate_baskets(random.Random(count + items), count, items)
    counts = Counter(
        triple for basket in baskets for triple in combinations(sorted(set(basket)), 3)
    )
    top_triple = min(counts, key=lambda triple: (-counts[triple], triple))
    assert collect_sorted_tuples(
        find_most_frequent_triple(make_baskets_df(spark, baskets), "basket", "item")
    ) == [(*top_triple, counts[top_triple])]


def test_most_frequent_triple_can_exclude_most_frequent_items(spark):
    baskets = (
        [[1, 2]] * 50
        + [[3]] * 50
        + [[1, 2, 3]] * 4
        + [[7, 8, 9, n] for n in (1, 2, 3, 1, 2)]
    )
    assert collect_sorted_tuples(
        find_most_frequent_triple(make_baskets_df(spark, baskets), "basket", "item")
    ) == [(7, 8, 9, 5)]


def test_large_baskets_are_not_truncated(spark):
    baskets = [list(range(120))] * 30 + [[117, 118, 119]]
    assert collect_sorted_tuples(
        find_most_frequent_triple(make_baskets_df(spark, baskets), "basket", "item")
    ) == [(117, 118, 119, 31)]


def test_frequent_itemsets_match_brute_force(spark):
    baskets = generate_baskets(random.Random(5), 90, 10)
    subsets = (
        s
        for basket in baskets
        for size in range(1, 9)
        for s in combinations(sorted(set(basket)), size)
    )
    expected = sorted(
        (list(items), count) for items, count in Counter(subsets).items() if count >= 7
    )
    # 7% of these 100 baskets is exactly 7, but just over 7 in floating point.
    result_df = find_frequent_itemsets(
        make_baskets_df(spark, baskets + [[None]] * 10), "basket", "item", 0.07, 2
    )
    assert collect_sorted_tuples(result_df) == expected


@pytest.mark.parametrize("items_per_broadcast", [1 << 22, 500])
def test_frequent_itemsets_are_exact_across_many_partitions(
    spark, monkeypatch, items_per_broadcast
):
    monkeypatch.setattr(itemsets, "MIN_BASKETS_NEEDED_PER_SHARE", 2)
    monkeypatch.setattr(itemsets, "ITEMS_PER_BROADCAST", items_per_broadcast)
    baskets = generate_baskets(random.Random(8), 1500, 25)
    subsets = (
        s
        for basket in baskets
        for size in range(1, 9)
        for s in combinations(sorted(set(basket)), size)
    )
    expected = sorted(
        (list(items), count) for items, count in Counter(subsets).items() if count >= 19
    )
    assert (
        collect_sorted_tuples(
            find_frequent_itemsets(
                make_baskets_df(spark, baskets), "basket", "item", 0, 19
            )
        )
        == expected
    )


def test_pass_count_is_independent_of_itemset_size(spark, stored_plans):
    lines_df = make_baskets_df(spark, [list(range(12))] * 3 + [[0, 99]]).selectExpr(
        "basket", "string(item) AS item"
    )
    size_counts_df = (
        find_frequent_itemsets(lines_df, "basket", "item", 0, 3)
        .selectExpr("size(items) AS size")
        .groupBy("size")
        .count()
    )
    assert collect_sorted_tuples(size_counts_df) == [
        (size, len(list(combinations(range(12), size)))) for size in range(1, 13)
    ]
    assert len(stored_plans) == 2


def test_rows_are_flagged_with_all_violated_rules(spark):
    df = make_df(spark, "size int, owner int", [(1, 1), (0, 1), (0, 2), (None, None)])
    rules = {
        "positive": Check("size > 0"),
        "known": ForeignKey("owner", make_df(spark, "id int", [(1,), (1,), (None,)])),
    }
    expected = [
        (None, None, []),
        (0, 1, ["positive"]),
        (0, 2, ["positive", "known"]),
        (1, 1, []),
    ]
    assert collect_sorted_tuples(with_violated_rules(df, rules)) == expected
