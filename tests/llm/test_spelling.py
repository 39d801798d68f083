"""Tests for spelling variant grouping. All misspellings are synthetic."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import spelling
from tallyloom.llm.automata import Acceptor, find_one_edit_pairs
from tallyloom.llm.spelling import (
    group_spellings,
    find_similar_words,
    extract_word_occurrences,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, sort_rows
from tests.support import make_df, collect_sorted_tuples

WORD_LISTS = st.lists(
    st.sets(st.text("ab\x00😀", max_size=5), min_size=1).map(sorted),
    min_size=1,
    max_size=4,
)


def is_near(word, other):
    word, other = sorted((word, other), key=len)
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other, strict=True)) == 1
    return len(other) == len(word) + 1 and any(
        other[:i] + other[i + 1 :] == word for i in range(len(other))
    )


def reference_groups(counts):
    """Compute the expected `group_spellings` rows by enumerating all single-character edits of each word."""
    alphabet = set("".join(counts))
    corrections = {}
    neighbours = {}
    for word in counts:
        splits = [
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        neighbours[word] = {
            prefix + char + suffix
            for prefix, suffix in splits
            for char in ("", *alphabet)
        } & counts.keys() - {word}
        candidate = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        corrections[word] = (
            candidate if candidate and counts[candidate] >= 2 * counts[word] else None
        )

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return sorted(
        (
            w,
            corrections[w],
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections[w]),
        )
        for w, n in counts.items()
    )


def flatten_with_offsets(word_lists):
    return sum(word_lists, []), np.cumsum([0, *map(len, word_lists)])


def make_occurrences_df(spark, counts):
    return make_df(spark, "word string", zip(Counter(counts).elements())).selectExpr(
        "*", "1 AS n", "word AS other"
    )


@given(WORD_LISTS)
@settings(max_examples=200)
def test_acceptor_has_one_state_per_distinct_suffix_set(word_lists):
    suffix_sets = {
        frozenset(other[i:] for other in words if other.startswith(word[:i]))
        for words in word_lists
        for word in words
        for i in range(len(word) + 1)
    }
    assert (
        len(Acceptor(*flatten_with_offsets(word_lists)).first) - 1
        == len(suffix_sets) + 1
    )


@given(WORD_LISTS)
@settings(max_examples=200)
def test_one_edit_pairs_match_brute_force_within_each_list(word_lists):
    words, offsets = flatten_with_offsets(word_lists)
    pairs = [
        pair
        for start, end in zip(offsets, offsets[1:], strict=False)
        for pair in permutations(range(start, end), 2)
    ]
    assert find_one_edit_pairs(words, offsets).T.tolist() == [
        [a, b] for a, b in pairs if is_near(words[a], words[b])
    ]


@pytest.mark.parametrize("words_per_partition", [20_000, 3])
def test_groups_match_reference_regardless_of_partitioning(
    spark, monkeypatch, words_per_partition
):
    monkeypatch.setattr(spelling, "WORDS_PER_PARTITION", words_per_partition)
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("abé", k=rng.randint(1, 9))): 2 ** rng.randrange(6)
        for _ in range(2000)
    }
    assert collect_sorted_tuples(
        group_spellings(make_occurrences_df(spark, counts), min_length=1, min_count=1)
    ) == reference_groups(counts)


def test_partition_size_is_bounded_for_words_with_long_common_prefix(
    spark, monkeypatch
):
    monkeypatch.setattr(spelling, "WORDS_PER_PARTITION", 200)
    vocabulary = spark.range(1000, 10_000).selectExpr(
        "'internationalisation' || id AS word", "3L AS n"
    )
    assert (
        spelling._assign_partitions(vocabulary)
        .groupBy("partition")
        .count()
        .agg({"count": "max"})
        .first()[0]
        <= 200
    )


def test_corrections_require_double_frequency_and_resolve_to_root(spark):
    counts = {
        "colour": 24,
        "color": 12,
        "colors": 6,
        "coloss": 3,
        "dolor": 7,
        "colon": 12,
        "colo": 99,
        "colos": 2,
    }
    counts |= {"aaaab": 6, "aaaac": 6, "aaaad": 3, "aaaba": 3}
    assert collect_sorted_tuples(
        group_spellings(make_occurrences_df(spark, counts))
    ) == [
        ("aaaab", None, "aaaab", 6, 2, None),
        ("aaaac", None, "aaaac", 6, 2, None),
        ("aaaad", "aaaab", "aaaab", 3, 2, 6),
        ("aaaba", None, "aaaba", 3, 0, None),
        ("colon", None, "colon", 12, 1, None),
        ("color", "colour", "colour", 12, 4, 24),
        ("colors", "color", "colour", 6, 2, 12),
        ("coloss", "colors", "colour", 3, 1, 6),
        ("colour", None, "colour", 24, 1, None),
        ("dolor", None, "dolor", 7, 1, None),
    ]


def test_lowercases_only_ascii_and_counts_edge_case_rows(spark):
    rows = [
        (1, "ÉCOLE École×2 naïve_Mix9ß Ā"),
        (None, "Twice"),
        (None, "Twice"),
        (2, None),
        (3, ""),
    ]
    expected = [(None, "twice")] * 2 + [
        (1, word) for word in ("École", "École×", "naïve", "mix", "ß")
    ]
    assert collect_sorted_tuples(
        extract_word_occurrences(make_documents_df(spark, rows))
    ) == sort_rows(expected)
    words = extract_word_occurrences(make_documents_df(spark, EDGE_CASE_ROWS))
    counts = Counter(word for (word,) in collect_sorted_tuples(words.select("word")))
    assert collect_sorted_tuples(
        group_spellings(words, min_length=1, min_count=1)
    ) == reference_groups(counts)


def test_handles_long_null_and_empty_words(spark):
    long_word = "ab" * 600
    vocabulary = [
        (word, 3)
        for word in (
            long_word,
            long_word[:700] + long_word[701:],
            "c" * 1_000_000,
            None,
            "",
            "a",
        )
    ]
    pairs = find_similar_words(
        make_df(spark, "word string, n long", vocabulary)
    ).selectExpr("length(word)", "length(other)")
    assert collect_sorted_tuples(pairs) == [(0, 1), (1, 0), (1199, 1200), (1200, 1199)]


def test_empty_input_returns_no_groups_and_dominance_allowing_cycles_raises(spark):
    empty_df = extract_word_occurrences(make_documents_df(spark, []))
    assert group_spellings(empty_df).isEmpty()
    with pytest.raises(ValueError, match="circles"):
        group_spellings(empty_df, dominance=1)
