"""Test data and helpers for the LLM operators. All text is synthetic, built from nonsense words."""

import random

from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = [
    "an",
    "bé",
    "cor",
    "du",
    "el",
    "fi",
    "gro",
    "hu",
    "ix",
    "jo",
    "kä",
    "lum",
    "mo",
    "ne",
    "op",
    "ßu",
]
# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CLASHING_NAMES = [
    *"key row line lines number numbers first count bucket node component fingerprint group seed".split(),
    *"position context bytes spans kept domain words score ids digest record copy index size _salt".split(),
    "odd.name",
]


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed, count):
    return " ".join(words(seed, count))


def replace_random_words(text, seed, num_replacements):
    """Return the text with `num_replacements` randomly chosen words replaced."""
    parts = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(parts)), num_replacements),
        words(seed, num_replacements),
        strict=True,
    ):
        parts[index] = word
    return " ".join(parts)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n "),
    (None, None),
    (None, generate_text("nameless", 70)),
    (9004, generate_text("twin", 70)),
    (9004, generate_text("twin", 70)),
    (9005, generate_text("first of one id", 70)),
    (9005, generate_text("second of one id", 70)),
    (-9006, "Ünï CODE 😀 joined\x00nul \x1c x\x0by\x0cz İ"),
]


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with three partitions and an extra column for each name in `CLASHING_NAMES`."""
    df = make_df(spark, schema, rows).repartition(3)
    return df.withColumns({name: lit(f"my {name}") for name in CLASHING_NAMES})


def sort_rows(rows):
    """Sort tuples with nulls first, matching the order of `collect_sorted_tuples`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_connected_components(edges):
    """Map each node in `edges` to its component by propagating the minimum label until convergence."""
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def assert_columns_untouched(result_df, input_df):
    assert result_df.dtypes == input_df.dtypes
    assert all(
        row[name] == f"my {name}"
        for row in result_df.take(3)
        for name in CLASHING_NAMES
    )


def assert_no_python_udfs(plans):
    assert plans
    assert not any(
        name in plan for plan in plans for name in ("Python", "Pandas", "InArrow")
    )
