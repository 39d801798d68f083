import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from tallyloom.llm.manifest import (
    ManifestLayout,
    build_manifest,
    compare_manifests,
    verify_rows,
)
from tallyloom.llm.tables import store
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import make_df, collect_sorted_tuples

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fanout):
    """Build a Merkle tree in memory and return its root and each leaf's inclusion proof."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_idx, proof in enumerate(proofs):
            parent_idx, child_idx = divmod(leaf_idx // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(sibling_groups[parent_idx][:child_idx]),
                    "".join(sibling_groups[parent_idx][child_idx + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*siblings) for siblings in sibling_groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def reference_manifest(rows, fanout=2):
    """Return a (group, position, key, leaf, subroot, root, proof) tuple for each row."""
    leaves = sort_rows([(row[2], row[0], reference_leaf_hash(row)) for row in rows])
    groups = [list(members) for _, members in groupby(leaves, lambda leaf: leaf[0])]
    subtrees = [
        reference_merkle_tree([leaf for *_, leaf in members], fanout)
        for members in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (group, position, key, leaf, subroot, root, proofs[position] + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for position, (group, key, leaf) in enumerate(members)
    ]


def collect_manifest_entries(manifest):
    rows = manifest.select(
        "group", "position", "key", "leaf", "subroot", "root", "proof"
    ).collect()
    return sort_rows([(*row[:-1], [tuple(step) for step in row.proof]) for row in rows])


def make_corpus(counts_by_language):
    languages = [
        language for language, count in counts_by_language.items() for _ in range(count)
    ]
    doc_ids = random.Random(1).sample(range(-50, 5000), len(languages))
    return [
        (doc_id, "site", lang, 9, generate_text(doc_id, 2))
        for doc_id, lang in zip(doc_ids, languages, strict=True)
    ]


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_roots_and_proofs_match_reference(spark, fanout, stored_plans):
    rows = make_corpus(
        {"en": 301, "de": 64, "Z": 65, "é": 1, "": 2, None: 3, "fr": 129}
    )
    manifest = store(
        build_manifest(
            make_documents_df(spark, rows, SCHEMA), ManifestLayout(fanout=fanout)
        )
    )
    assert collect_manifest_entries(manifest) == reference_manifest(rows, fanout)
    assert_no_python_udfs(stored_plans)


def test_tree_levels_within_a_tile_share_one_shuffle(spark, stored_plans):
    build_manifest(make_documents_df(spark, make_corpus({"en": 64}), SCHEMA))
    leaf_tile_plan = next(plan for plan in stored_plans if "below_0" in plan)
    assert (
        leaf_tile_plan.count("partial_first") == 4 * 6
        and leaf_tile_plan.partition("REPARTITION_BY_COL")[0].count("Exchange") == 1
    )


def test_handles_nulls_duplicates_and_long_text(spark):
    rows = [
        (doc_id, None, None if doc_id is None else "en", None, text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    rows += [(None, None, None, None, None)] * 3 + [
        (1, "", "", 0, ""),
        (2, "-", "en", -1, "ü" * 2_000_000),
    ]
    docs = make_documents_df(spark, rows, SCHEMA)
    manifest = store(build_manifest(docs))
    assert collect_manifest_entries(manifest) == reference_manifest(rows)
    assert collect_sorted_tuples(verify_rows(docs, manifest).select("status")) == [
        ("intact",)
    ] * len(rows)


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    row = (1, "site", "en", 1, "a")
    assert collect_manifest_entries(
        build_manifest(make_documents_df(spark, [row], SCHEMA))
    ) == [("en", 0, 1, *[reference_leaf_hash(row)] * 3, [])]
    empty_df = make_documents_df(spark, [], SCHEMA)
    assert verify_rows(empty_df, build_manifest(empty_df)).isEmpty()


def test_distinguishes_altered_missing_and_unlisted_rows(spark):
    rows = [(doc_id, "site", "en", 2, "ab") for doc_id in range(6)]
    manifest = store(build_manifest(make_documents_df(spark, rows, SCHEMA)))
    # Synthetic changes: shift a character across a field boundary, change a row's group and duplicate a row.
    modified_rows = [
        (0, "sitee", "n", 2, "ab"),
        (1, "site", "de", 2, "ab"),
        *rows[3:],
        rows[5],
        (7, "site", "en", 2, "ab"),
    ]
    statuses = [
        (0, "altered"),
        (1, "altered"),
        (2, "missing"),
        (3, "intact"),
        (4, "intact"),
        (5, "intact"),
    ]
    result = verify_rows(make_documents_df(spark, modified_rows, SCHEMA), manifest)
    assert collect_sorted_tuples(result.select("key", "status")) == [
        *statuses,
        (5, "unlisted"),
        (7, "unlisted"),
    ]


def test_forged_rows_and_manifest_fail_trusted_root_verification(spark):
    rows = make_corpus({"en": 3})
    forged_df = make_documents_df(spark, rows, SCHEMA).withColumn(
        "source", lit("elsewhere")
    )
    result = verify_rows(
        forged_df,
        build_manifest(forged_df),
        trusted_root=reference_manifest(rows)[0][5],
    )
    assert (
        collect_sorted_tuples(result.selectExpr("folded_root = root", "verified"))
        == [(True, False)] * 3
    )


def test_manifest_diff_reports_only_changed_keys(spark):
    def make_manifest_df(rows):
        entries = reference_manifest(
            [(key, "site", group, 1, text) for key, group, text in rows]
        )
        schema = "lang string, position long, key long, leaf string, subroot string"
        return make_df(
            spark, schema, [entry[:5] for entry in entries]
        ).withColumnRenamed("lang", "group")

    unchanged_rows = [
        (1, "de", "a"),
        (2, "de", None),
        (3, "en", "c"),
        (7, None, "twin"),
        (None, "en", ""),
    ]
    old = make_manifest_df(
        [
            *unchanged_rows,
            (4, "en", "gone"),
            (5, "en", "before"),
            (7, None, "twin"),
            (8, "fr", "moves"),
        ]
    )
    new = make_manifest_df(
        [
            *unchanged_rows,
            (5, "en", "after"),
            (6, "en", "new"),
            (8, "es", "moves"),
            (None, None, None),
        ]
    )
    expected = [
        (None, 0, 1, "added"),
        (4, 1, 0, "removed"),
        (5, 1, 1, "altered"),
        (6, 0, 1, "added"),
    ]
    expected += [(7, 1, 0, "removed"), (8, 1, 1, "altered")]
    assert (
        collect_sorted_tuples(
            compare_manifests(
                old, new.withColumns({"sign": lit(5), "tree": lit("oak")})
            )
        )
        == expected
    )
    assert collect_sorted_tuples(compare_manifests(old, old)) == []
    assert collect_sorted_tuples(
        compare_manifests(old, new.limit(0)).selectExpr(
            "sum(n_removed)", "sum(n_added)"
        )
    ) == [(9, 0)]
