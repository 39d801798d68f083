"""Merkle manifests for datasets: a single root that commits to all rows, plus an inclusion proof for each row.

Digests are lowercase hex SHA-256, and a parent is the hash of its children's hex digests concatenated in order. For
each level from leaf to root, a proof lists the siblings to the `left` and `right` of the row's ancestor.

Each level is hashed with a pivot: conditional aggregates put the children of each parent into one column per slot.
The parent is the hash of all slot columns, and a child's siblings are all slots but its own. Consecutive nodes form a
tile whose levels are pivoted after a single shuffle, so ten billion leaves are shuffled once instead of 34 times.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    first,
    flatten,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from tallyloom.llm.tables import store
from tallyloom.operators.running import with_row_numbers, with_running_totals
from tallyloom.operators.skew import join_dimension

EMPTY_PROOF_SQL = "CAST(array() AS array<struct<left: string, right: string>>)"
NODES_PER_TILE = 64


@dataclass(frozen=True)
class ManifestLayout:
    """The `fields` hashed into each leaf, the leaf sort `key`, and the `group` column that splits rows into subtrees."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    fanout: int = 2

    def __post_init__(self):
        if self.fanout < 2 or not self.fields:
            raise ValueError("A manifest needs a field and a fanout of two or more.")

    def leaf(self) -> Column:
        """Return the row's digest. Each field is encoded as `<UTF-8 byte length>:<text>`, or `-` if null."""
        values = [col(name).cast("string") for name in self.fields]
        encoded = [
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        ]
        return sha2(concat(*encoded), 256)


def build_manifest(df: DataFrame, layout: ManifestLayout | None = None) -> DataFrame:
    """Return the `key`, `copy`, `group`, `position` in the group, `leaf`, `subroot`, `root` and `proof` of each row.

    Leaves are sorted by key within each group. Every `fanout` consecutive nodes, including a shorter final run, are
    hashed into a parent until one node remains. That node is the group's subroot; a single leaf is its own subroot.
    The subroots, ordered by group, are combined into the root in the same way.

    Null keys and groups sort first, and a null field hashes differently from an empty one. Rows with duplicate keys
    each get a leaf, and are ordered by leaf digest and numbered from 1 in `copy`. Text is hashed in full on the map
    side and never shuffled. Columns outside the layout are ignored, and empty input gives empty output.
    """
    layout = layout or ManifestLayout()
    # Wrap the group in a struct to get a null-safe join key.
    leaves = with_row_numbers(
        _build_leaves(df, layout), ["group", "key", "copy"], "number"
    )
    leaves = leaves.withColumn("member_of", struct("group"))
    groups = store(
        leaves.groupBy("member_of").agg(
            F.min("number").alias("first"), count("*").alias("width")
        )
    )
    trees = store(with_row_numbers(groups, ["first"], "tree"))
    tree_count, max_width = trees.selectExpr(
        "count(*)", "coalesce(max(width), 0)"
    ).first()

    leaf_nodes = join_dimension(leaves, trees, "member_of").selectExpr(
        "tree",
        "width",
        "number - first AS index",
        "leaf AS digest",
        "struct(key, copy, group, leaf) AS entry",
    )
    group_tiers, subroots = _build_merkle_trees(leaf_nodes, max_width, layout.fanout)
    subroot_nodes = subroots.selectExpr(
        "0L AS tree",
        f"{tree_count}L AS width",
        "tree - 1 AS index",
        "digest",
        "digest AS entry",
    )
    top_tiers, root = _build_merkle_trees(subroot_nodes, tree_count, layout.fanout)

    root_proof = root.selectExpr(
        "tree", "index", f"{EMPTY_PROOF_SQL} AS proof", "digest AS roots"
    )
    subroot_proofs = _propagate_proofs(top_tiers, root_proof).selectExpr(
        "index + 1 AS tree",
        "0L AS index",
        "proof",
        "struct(entry AS subroot, roots AS root) AS roots",
    )
    return _propagate_proofs(group_tiers, subroot_proofs).selectExpr(
        "entry.key",
        "entry.copy",
        "entry.group",
        "index AS position",
        "entry.leaf",
        "roots.*",
        "proof",
    )


def verify_rows(
    df: DataFrame,
    manifest: DataFrame,
    layout: ManifestLayout | None = None,
    trusted_root: str | None = None,
) -> DataFrame:
    """Verify a dataset against its manifest, returning the manifest columns plus `folded_root`, `verified` and `status`.

    Each row is rehashed and folded with the proof for its key. It is `verified` if the result equals `trusted_root`,
    which defaults to the manifest's root. The status is 'intact' if verified and 'altered' otherwise. A row absent
    from the manifest is 'unlisted', and an entry with no matching row is 'missing'; neither has a folded root.

    The key join is null-safe. Rows with duplicate keys are matched to manifest entries in leaf digest order, so
    altering one of them can fail the others too. Either side may be empty, and other columns are ignored.
    """
    actual = _build_leaves(df, layout or ManifestLayout()).selectExpr(
        "key AS its_key", "copy AS its_copy", "leaf AS own"
    )
    joined = manifest.join(
        actual.hint("merge"), expr("key <=> its_key AND copy = its_copy"), "full"
    )
    folded = joined.withColumns(
        {
            "key": coalesce("key", "its_key"),
            "copy": coalesce("copy", "its_copy"),
            "folded_root": fold_proof(col("own"), col("proof")),
        }
    )
    verified = coalesce(col("folded_root") == (trusted_root or col("root")), lit(False))
    status = (
        when(verified, "intact")
        .when(col("own").isNull(), "missing")
        .when(col("leaf").isNull(), "unlisted")
        .otherwise("altered")
    )
    return folded.select(
        *manifest.columns,
        "folded_root",
        verified.alias("verified"),
        status.alias("status"),
    )


def compare_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two manifests with the same layout, returning `n_removed`, `n_added` and `change` for each changed `key`.

    `change` is 'added', 'removed', or 'altered' if the key both lost and gained rows. The datasets are not needed,
    and leaves of groups with an unchanged subroot are not shuffled.

    Key and group comparisons are null-safe. The rows of a key are compared as a multiset, so adding or removing a
    duplicate counts once and does not affect the others. Either manifest may be empty, and other columns are ignored.
    """
    columns = ["key", "group", "leaf", "position", "struct(`group`, subroot) AS tree"]
    signed = old.selectExpr(*columns, "-1 AS sign").union(
        new.selectExpr(*columns, "1 AS sign")
    )

    def diff_counts(df: DataFrame, *group_cols: str) -> DataFrame:
        return (
            df.groupBy(*group_cols)
            .agg(F.sum("sign").alias("surplus"))
            .filter("surplus != 0")
        )

    changed_trees = store(
        diff_counts(signed.filter("position = 0"), "tree").select("tree")
    )
    changed_leaves = diff_counts(
        join_dimension(signed, changed_trees, "tree", "left_semi"),
        "key",
        "group",
        "leaf",
    )
    counts = changed_leaves.groupBy("key").agg(
        expr("sum(greatest(-surplus, 0)) AS n_removed"),
        expr("sum(greatest(surplus, 0)) AS n_added"),
    )
    change_sql = "CASE WHEN n_removed = 0 THEN 'added' WHEN n_added = 0 THEN 'removed' ELSE 'altered' END"
    return counts.withColumn("change", expr(change_sql))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["left"], digest, step["right"]), 256),
    )


def compute_proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof, level by level and from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        ),
        256,
    )


def _build_leaves(df: DataFrame, layout: ManifestLayout) -> DataFrame:
    hashed = store(
        df.select(layout.key, layout.group, layout.leaf()).toDF("key", "group", "leaf")
    )
    return with_running_totals(hashed, ["key"], ["leaf"], {"copy": lit(1)})


def _build_merkle_trees(
    nodes: DataFrame, max_width: int, fanout: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build Merkle trees bottom-up. Return the materialized tiers, lowest first, and the root node of each tree.

    A node has a `tree`, an `index` among the `width` nodes of its level, a `digest` and an `entry` payload. A tier is
    one layer of tiles, with a row per input node holding the `proof` up to the `digest` of that node's `tile`.
    """
    tiers = []
    while max_width > 1 or not tiers:
        num_levels = 1
        while (
            fanout**num_levels < max_width
            and fanout ** (num_levels + 1) <= NODES_PER_TILE
        ):
            num_levels += 1
        tile_size = fanout**num_levels
        descendants_sql = (
            f"array(struct(index, entry, {EMPTY_PROOF_SQL} AS proof)) AS below"
        )
        level = nodes.selectExpr(
            "tree",
            f"index div {tile_size} AS tile",
            "width",
            "index",
            "digest",
            descendants_sql,
        )
        level = level.repartition("tree", "tile")
        for _ in range(num_levels):
            level = _build_parent_level(level, fanout)
        tiers.append(
            store(level.select("tree", "tile", "width", "digest", inline("below")))
        )
        first_per_tile = tiers[-1].filter(f"index % {tile_size} = 0")
        nodes = first_per_tile.selectExpr(
            "tree", "width", "tile AS index", "digest", "'' AS entry"
        )
        max_width = -(-max_width // tile_size)
    return tiers, nodes


def _build_parent_level(level: DataFrame, fanout: int) -> DataFrame:
    """Build the parent level, appending each child's siblings to the proofs in `below`. Completed trees pass through."""

    def pivot_by_slot(column: str) -> list[Column]:
        slot_values = [
            when(col("index") % fanout == slot, col(column)) for slot in range(fanout)
        ]
        return [
            first(value, ignorenulls=True).alias(f"{column}_{slot}")
            for slot, value in enumerate(slot_values)
        ]

    def extend_proofs(slot: int) -> Column:
        left = concat_ws("", *digest_cols[:slot])
        right = concat_ws("", *digest_cols[slot + 1 :])
        step = struct(left.alias("left"), right.alias("right"))
        return transform(
            f"below_{slot}",
            lambda node: node.withField("proof", array_append(node["proof"], step)),
        )

    digest_cols = [f"digest_{slot}" for slot in range(fanout)]
    has_parent = col("width") > 1
    by_parent = level.groupBy(
        expr(f"index div {fanout} AS index"), "tree", "tile", "width"
    )
    descendants = flatten(array_compact(array(*map(extend_proofs, range(fanout)))))
    return by_parent.agg(*pivot_by_slot("digest"), *pivot_by_slot("below")).select(
        "tree",
        "tile",
        expr(f"(width + {fanout - 1}) div {fanout} AS width"),
        "index",
        when(has_parent, sha2(concat_ws("", *digest_cols), 256))
        .otherwise(col("digest_0"))
        .alias("digest"),
        when(has_parent, descendants).otherwise(col("below_0")).alias("below"),
    )


def _propagate_proofs(tiers: list[DataFrame], nodes: DataFrame) -> DataFrame:
    """Propagate `proof` and `roots` from the top nodes to the lowest tier. Each join key matches at most one tile."""
    for tier in reversed(tiers):
        parents = nodes.selectExpr("tree", "index AS tile", "proof AS rest", "roots")
        nodes = tier.join(parents, ["tree", "tile"]).withColumn(
            "proof", concat("proof", "rest")
        )
    return nodes
