"""Spelling variant grouping: map each rare word to a much more frequent word at edit distance 1.

Neighbours are the word pairs accepted by composing the vocabulary's minimal acceptor, a one-edit transducer and
the acceptor again. No single automaton holds the whole vocabulary. It is split into partitions, each with its own
initial state. The words in a partition share the prefix and suffix around the range where the edit must occur.
"""

from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from tallyloom.llm.automata import find_one_edit_pairs
from tallyloom.llm.batches import find_run_bounds, rebatch_by_group
from tallyloom.llm.tables import store
from tallyloom.operators.skew import join_dimension, join_salted

# One or more ASCII or Latin-1 letters.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
# A partition is bisected while it exceeds this word count or edit range length. Neither limit affects the results.
WORDS_PER_PARTITION, LONGEST_STRETCH = 20_000, 128
PAIR_SCHEMA = "word string, n long, size int, high int, other string, other_n long"


def extract_word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return a (`doc_id`, `word`) row for every match of `pattern` in each text, with A-Z lowercased.

    Null and empty texts yield no words, and long texts need no special handling. Duplicate rows and rows with a
    null id are processed normally. Other columns are ignored, and empty input produces empty output.
    """
    matches = docs.select(
        "doc_id", explode(regexp_extract_all("text", lit(pattern), 0)).alias("run")
    )
    # For ASCII-only matches, `lower` is equivalent to `translate` and much faster.
    word = when(octet_length("run") == length("run"), lower("run"))
    return matches.select(
        "doc_id",
        word.otherwise(translate("run", ascii_uppercase, ascii_lowercase)).alias(
            "word"
        ),
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Map each distinct word with at least `min_length` code points and `min_count` rows to its preferred spelling.

    Returns `word`, `form`, `root`, `n`, `n_near` and `form_n`. `n` is the word's row count and `n_near` is its
    number of neighbours at edit distance 1. `form` is the most frequent neighbour (the first in code-point order
    on a tie), provided its count `form_n` is at least `dominance` times `n`; otherwise both are null. `root` is
    the last word in the chain of forms, or the word itself if it has no form.

    Null words and other columns are ignored, and empty input produces empty output. Words are never truncated.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be commoner than its word, or forms could lead in circles."
        )
    counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = store(counts.filter(col("n") >= min_count))
    neighbours = (
        find_similar_words(vocabulary)
        .unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            count("other").alias("n_near"),
            expr(
                "min(struct(-other_n AS lack, other)) FILTER (WHERE other IS NOT NULL) AS best"
            ),
        )
        .withColumn(
            "best", when(-col("best.lack") >= dominance * col("n"), col("best"))
        )
    )
    forms = store(
        neighbours.selectExpr(
            "word", "best.other AS form", "n", "n_near", "-best.lack AS form_n"
        )
    )
    with_roots = forms.join(_resolve_roots(forms).hint("merge"), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_similar_words(vocabulary: DataFrame) -> DataFrame:
    """Return `word`, `n`, `other` and `other_n` for every word pair at Levenshtein distance 1, in code points.

    `vocabulary` must have one row per `word`, with its count `n`. Null words match nothing. Each pair appears once
    in each direction. A word has at most (2 * length + 1) * alphabet size neighbours.
    """
    members = _assign_partitions(vocabulary).withColumn("lot", xxhash64("partition"))
    pairs = (
        members.repartition("lot")
        .sortWithinPartitions("lot")
        .mapInArrow(_find_pairs_in_batches, PAIR_SCHEMA)
    )
    # Keep a pair only in the partition for its shorter word's length whose range contains the first mismatch.
    unique_pairs = pairs.filter(
        "least(length(word), length(other)) = size AND left(word, high) != left(other, high)"
    )
    return unique_pairs.select("word", "n", "other", "other_n")


def _assign_partitions(vocabulary: DataFrame) -> DataFrame:
    """Assign each word to the few partitions that may hold a neighbour, with its distinguishing substring `middle`.

    A partition covers the pairs whose shorter word has length `size` and whose first mismatch is in the range
    [`low`, `high`). Its words are identical outside that range. Bisecting the range lengthens the shared prefix
    or suffix and so shrinks the partitions, down to a single position and the square of the alphabet size.
    """
    members = vocabulary.filter("word IS NOT NULL").selectExpr(
        "word",
        "n",
        "explode(sequence(greatest(length(word) - 1, 0), length(word))) AS size",
    )
    members = members.selectExpr("*", "0 AS low", "size + 1 AS high")
    assigned_dfs = []
    halves = "inline(array(struct(low, middle AS high), struct(middle AS low, high)))"
    suffix_length = "greatest(size - high, 0)"
    while True:
        bisected = members.withColumn(
            "middle", expr("int((low + high) div 2)")
        ).selectExpr("word", "n", "size", halves)
        members = bisected.filter("low < high").selectExpr(
            "*",
            f"concat_ws(' ', size, low, high, left(word, low), right(word, {suffix_length})) AS partition",
            f"substring(word, low + 1, length(word) - low - {suffix_length}) AS middle",
        )
        sizes = members.groupBy("partition").agg(
            expr("count(*) AS words"), expr("max(high - low) AS stretch")
        )
        too_large = f"words > {WORDS_PER_PARTITION} OR stretch > {LONGEST_STRETCH}"
        oversized = store(
            sizes.filter(f"words > 1 AND stretch > 1 AND ({too_large})").select(
                "partition"
            )
        )
        assigned_dfs.append(
            join_dimension(members, oversized, "partition", "left_anti")
        )
        if oversized.isEmpty():
            # Any word whose range still exceeds the limit is alone in its partition, so it can be dropped.
            return (
                reduce(DataFrame.union, assigned_dfs)
                .filter(f"high - low <= {LONGEST_STRETCH}")
                .drop("low")
            )
        members = store(
            join_dimension(members, oversized, "partition", "left_semi").drop(
                "partition", "middle"
            )
        )


def _find_pairs_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, "lot", WORDS_PER_PARTITION):
        partition_ids = (
            table["partition"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        table = table.append_column("list", pa.array(partition_ids)).filter(
            np.bincount(partition_ids)[partition_ids] > 1
        )
        if len(table):
            table = table.sort_by([("list", "ascending"), ("middle", "ascending")])
            left, right = find_one_edit_pairs(
                table["middle"].to_pylist(), find_run_bounds(table["list"].to_numpy())
            )
            left_columns = {
                name: table[name].take(left) for name in ("word", "n", "size", "high")
            }
            right_columns = {
                "other": table["word"].take(right),
                "other_n": table["n"].take(right),
            }
            yield from pa.table(left_columns | right_columns).to_batches()


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the `root` of each `word` that has a form by pointer jumping, which doubles the hops on each iteration."""
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = store(
            join_salted(
                roots, roots.toDF("root", "further").hint("merge"), "root", "left"
            )
        )
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return roots
        roots = next_hops.selectExpr("word", "coalesce(further, root) AS root")
