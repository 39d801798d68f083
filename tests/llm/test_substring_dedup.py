import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyloom.llm.queries import repeated_substrings
from tallyloom.llm.substring_dedup import (
    _split_into_segments,
    remove_duplicate_substrings,
)
from tallyloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    sort_rows,
    generate_text,
)
from tests.support import run_sql, collect_sorted_tuples


def reference_substring_dedup(rows, window_size):
    """Count every sliding window and yield (doc ID, size in bytes, duplicate spans, retained bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], retained_bytes


def assert_removal_is_exact(spark, rows, window_size, **options):
    result = (
        remove_duplicate_substrings(
            make_documents_df(spark, rows), window_size, **options
        )
        .toArrow()
        .to_pylist()
    )
    actual = [
        (
            r["doc_id"],
            r["n_bytes"],
            [tuple(span.values()) for span in r["spans"]],
            r["kept"],
        )
        for r in result
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, window_size))
    assert all(row["text"] == row["kept"].decode(errors="replace") for row in result)


@settings(max_examples=300)
@given(st.lists(st.integers(1, 4), max_size=80), st.integers(1, 4))
@example([2] * 70, 1)
@example([2, 3, 2, 2, 3, 2, 3, 2, 2, 3, 2, 2, 3], 4)
def test_suffix_array_and_lcp_match_brute_force(symbols, repeats):
    text = [*symbols * repeats, 0]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.array(text)).tolist() == suffix_array

    predecessors, permuted_lcp = compute_permuted_lcp(
        np.array(text), np.array(suffix_array), separator=1
    )
    for prev_start, start in zip(suffix_array, suffix_array[1:], strict=False):
        assert predecessors[start] == prev_start
        assert permuted_lcp[start] == [
            *os.path.commonprefix([text[prev_start:], text[start:]]),
            1,
        ].index(1)


def test_suffix_array_supports_alphabets_wider_than_16_bits():
    text = [*random.Random(1).choices(range(1, 200_000), k=1500) * 2, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_removal_is_exact_at_window_size_boundaries(spark):
    rng = random.Random(1)
    exact, short, adjacent, split = (rng.randbytes(200).hex() for _ in range(4))
    rows = [
        (1, f"<{exact}>"),
        (2, f"[{exact}{adjacent}]"),
        (3, adjacent),
        (4, f"<{short[1:]}>"),
        (5, f"[{short[1:]}]"),
    ]
    rows += [
        (6, split[:200]),
        (7, split[200:]),
        (8, split),
        (9, "a" * 401),
        (10, "b" * 400),
        (11, "é" + generate_text(1, 90)),
    ]
    rows += [
        (12, "©" + generate_text(1, 90)),
        (
            13,
            f"{generate_text(2, 80)} {generate_text(3, 40_000)} {generate_text(2, 80)}",
        ),
        (14, "ab" * 3000),
    ]
    rows += [
        (n, replace_random_words(generate_text(4, 300), n, 3)) for n in range(20, 30)
    ]
    assert_removal_is_exact(spark, [*rows, *EDGE_CASE_ROWS], 400)


def test_high_frequency_passage_is_split_into_single_windows(spark, stored_plans):
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {generate_text('common', 20) * (n % 3 == 0)} {generate_text(n + 1000, 30)}",
        )
        for n in range(300)
    ]
    assert_removal_is_exact(spark, [*rows, *rows[:10]], 100, shard_bytes=1500)
    assert sum("band" in plan for plan in stored_plans) == 2


def test_short_windows_over_binary_alphabet_match_across_shards(spark):
    rng = random.Random(2)
    assert_removal_is_exact(
        spark,
        [(n, "".join(rng.choices("ab", k=n))) for n in range(90)],
        13,
        shard_bytes=3000,
    )


def test_query_reports_counts_and_digest(spark, tiny_dir):
    reference_rows = reference_substring_dedup(
        collect_sorted_tuples(run_sql(tiny_dir, "SELECT doc_id, text FROM documents")),
        400,
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_rows
    ]
    assert collect_sorted_tuples(repeated_substrings(spark, tiny_dir)) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(remove_duplicate_substrings(make_documents_df(spark, [])))
        == []
    )


def test_periodic_text_produces_few_segments(spark):
    texts = [
        "-" * 100_000,
        f"{generate_text(1, 90)}{'ab ' * 9000}{generate_text(2, 90)}",
        "=" * 400,
        "+" * 401,
        f"x{'-' * 400}y",
    ]
    batch = pa.record_batch(
        {"key": range(len(texts)), "bytes": [text.encode() for text in texts]}
    )
    assert sum(map(len, _split_into_segments(400, [batch]))) < 50
    assert_removal_is_exact(spark, list(enumerate(texts)), 400)
    assert_removal_is_exact(spark, list(enumerate(texts)), 400, shard_bytes=300)
