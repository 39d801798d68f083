import random
from itertools import combinations

import pytest
import regex

from tallyloom.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from tallyloom.llm.queries import benchmark_overlaps
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    assert_no_python_udfs,
    make_documents_df,
    replace_random_words,
    sort_rows,
    generate_text,
    words,
)
from tests.support import run_sql, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def make_passage(seed, start, count, replaced=()):
    return " ".join(
        "other" if n in replaced else word
        for n, word in enumerate(words(seed, 30)[start : start + count])
    )


def tokens(text):
    return regex.findall(r"[\p{L}\p{N}]+", text.lower())


def reference_overlaps(rows, items):
    """Yield the expected contamination result for each row, without seed-based candidate filtering.

    A row is contaminated if 11 of 13 aligned tokens match a benchmark item. Shorter items must match in full.
    """
    inverted_index = {}
    item_lengths = {item_id: len(tokens(text)) for item_id, text in items}
    for item_id, text in items:
        for item_pos, token in enumerate(tokens(text)):
            inverted_index.setdefault(token, []).append((item_id, item_pos))
    for doc_id, text in rows:
        diagonals = {}
        matched_items = set()
        matched_positions = set()
        for doc_pos, token in enumerate(tokens(text)):
            for item_id, item_pos in inverted_index.get(token, ()):
                diagonals.setdefault((item_id, doc_pos - item_pos), []).append(doc_pos)
        for (item_id, _), hits in diagonals.items():
            min_matches = item_lengths[item_id] if item_lengths[item_id] < 13 else 11
            for start in range(len(hits) - min_matches + 1):
                if hits[start + min_matches - 1] - hits[start] < 13:
                    matched_items.add(item_id)
                    matched_positions.update(hits[start : start + min_matches])
        yield doc_id, bool(matched_items), sorted(matched_items), len(matched_positions)


def test_detects_overlap_with_any_two_substitutions_but_not_three(spark, stored_plans):
    cases = [*combinations(range(13), 2), *combinations(range(13), 3)]
    # Start the passages at varying offsets around the chunk boundary at token 256.
    rows = [
        (n, f"{generate_text(n, 230 + n % 40)} {make_passage('item', 9, 13, case)} end")
        for n, case in enumerate(cases)
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, [(7, generate_text("item", 30))], ITEMS_SCHEMA),
    )
    expected = [
        (n, True, [7], 11) if len(case) == 2 else (n, False, [], 0)
        for n, case in enumerate(cases)
    ]
    assert collect_sorted_tuples(result_df) == expected
    assert_no_python_udfs(
        [*stored_plans, result_df._jdf.queryExecution().executedPlan().toString()]
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (2, generate_text("a", 30)),
        (1, generate_text("a", 30)),
        (None, generate_text("b", 30)),
        (3, generate_text("c", 8)),
        (4, generate_text("d", 7)),
    ]
    contaminated_cases = [
        (1, generate_text("a", 30).replace(" ", ",\n").replace("o", "O"), [1, 2], 30),
        (
            2,
            f"{generate_text(1, 100_000)} {generate_text('b', 30)} {generate_text('c', 8)}",
            [3],
            38,
        ),
        (None, make_passage("a", 19, 11), [1, 2], 11),
        (4, generate_text("d", 7), [4], 7),
        (3, make_passage("b", 0, 12, replaced=[4]), [], 11),
        (3, make_passage("b", 0, 12, replaced=[4]), [], 11),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (3, "one id, another text"),
        (6, generate_text("d", 6)),
        (5, make_passage("c", 0, 8, replaced=[2])),
    ]
    docs_df = make_documents_df(
        spark, [row[:2] for row in contaminated_cases] + clean_rows
    )
    benchmark_df = make_documents_df(spark, [*items, (5, None), (6, "")], ITEMS_SCHEMA)

    expected = [
        (doc_id, True, *overlap) for doc_id, _, *overlap in contaminated_cases
    ] + [(doc_id, False, [], 0) for doc_id, _ in clean_rows]
    assert collect_sorted_tuples(
        find_contamination(docs_df, benchmark_df)
    ) == sort_rows(expected)
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_sorted_tuples(
        decontaminated_df.select("doc_id", "text")
    ) == sort_rows(clean_rows)
    assert_columns_untouched(decontaminated_df, docs_df)


def test_reports_all_overlapping_items_of_any_length(spark):
    rng = random.Random(1)
    word_pool = words("pool", 150)

    def sample_excerpt(length):
        start = rng.randrange(len(word_pool) - length)
        return " ".join(word_pool[start : start + length])

    items = [(n, sample_excerpt(n % 30 + 1)) for n in range(90)]
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {replace_random_words(sample_excerpt(rng.randint(4, 40)), n, n % 4)} {sample_excerpt(3)}",
        )
        for n in range(150)
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(result_df) == list(reference_overlaps(rows, items))


def test_matches_short_questions_and_scripts_without_spaces(spark):
    # The questions are synthetic test data.
    question = "小明有五个苹果，他吃了两个以后又买了三个，现在有几个苹果？"
    items = [(1, "What is the capital of Burkina Faso"), (2, question)]
    rows = [
        (1, "Quiz: what is the capital of Burkina Faso?"),
        (2, "What is the capital of Burkina"),
    ]
    rows += [(3, f"题目abc{question.replace('五', '六')}答案"), (4, "小明有五个苹果")]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(result_df) == [
        (1, True, [1], 7),
        (2, False, [], 0),
        (3, True, [2], 25),
        (4, False, [], 0),
    ]


def test_saturated_prefilter_does_not_change_results(spark, sample_dir, monkeypatch):
    tables = (
        collect_sorted_tuples(run_sql(sample_dir, f"SELECT #1, text FROM {name}"))
        for name in ("documents", "benchmark")
    )
    expected = list(reference_overlaps(*tables))
    monkeypatch.setattr("tallyloom.llm.decontamination.SIEVE_BITS", 8)
    assert any(contaminated for _, contaminated, *_ in expected)
    assert collect_sorted_tuples(benchmark_overlaps(spark, sample_dir)) == expected


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(substitutions=3)


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, generate_text(1, 30))]
    assert collect_sorted_tuples(
        find_contamination(
            make_documents_df(spark, rows), make_documents_df(spark, [], ITEMS_SCHEMA)
        )
    ) == [(1, False, [], 0)]
    assert (
        collect_sorted_tuples(
            find_contamination(
                make_documents_df(spark, []),
                make_documents_df(spark, rows, ITEMS_SCHEMA),
            )
        )
        == []
    )
