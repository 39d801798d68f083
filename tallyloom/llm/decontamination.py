"""Detect benchmark contamination in training documents using spaced seeds, which tolerate token substitutions."""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.documents import (
    document_key,
    join_findings,
    evaluate_once,
    text_or_empty,
    exclude_documents,
)
from tallyloom.llm.tables import store
from tallyloom.operators.skew import join_dimension, join_many_to_many

# Unicode blocks of scripts written without spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"
ALPHANUMERIC_CHARS = r"\p{L}\p{M}\p{N}"
TOKEN_PATTERN = f"[a-z0-9[{ALPHANUMERIC_CHARS}&&[^{UNSPACED_SCRIPT_RANGES}]]]+|[{ALPHANUMERIC_CHARS}]"
TOKENS_PER_CHUNK = 256
# Caps the prefilter bitmap at 2 ** 21 rows of two longs, regardless of benchmark size.
SIEVE_BITS = 21


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` aligned tokens with at most `substitutions` mismatches.

    A seed is the hash of the tokens at a mask's "1" positions. To rule out false negatives, the masks are
    validated to leave at least one seed intact for every combination of substitutions. A benchmark item
    shorter than the window must match exactly and in full, with no minimum length.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "111010011")

    def __post_init__(self):
        placements = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                placement.isdisjoint(substituted_positions) for placement in placements
            ):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {substituted_positions}."
                )
        if self.window < max(map(len, self.masks)):
            raise ValueError("Every mask must fit the window.")

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """Maximum number of tokens that can precede a seed within a window."""
        return self.window - self.shortest_mask


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, the overlapping `item_ids` and `n_matched_tokens` for each row.

    `benchmark` must have `item_id` and `text` columns. Tokens are lowercased alphanumeric runs, so matching
    ignores punctuation, case and line breaks. In scripts without spaces, each character is a token.
    Every item is matched, so remove common phrases from the benchmark to avoid false positives.

    Null and empty texts never match, on either side. An item with a null id flags documents but is omitted from
    `item_ids`. Items with identical text are all listed. Duplicate documents and those with a null id each get
    an output row. Other columns are ignored, an empty benchmark flags nothing, and empty input returns no rows.
    Runtime is linear in text length.
    """
    overlaps = store(
        _aggregate_overlaps(*_search(docs, benchmark, rule or OverlapRule()))
    )
    return join_findings(docs.select("doc_id", "text"), overlaps, "left").select(
        "row.doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("n_matched_tokens", lit(0)).cast("long").alias("n_matched_tokens"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    verified_hits, _ = _search(docs, benchmark, rule or OverlapRule())
    return exclude_documents(docs, store(verified_hits.select("key").distinct()))


def _search(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return the seed hits verified as part of an overlap, and the mapping from `circle` to `item_id`.

    `circle` identifies a group of items that share a passage. Each hit has its document `key`, its `position`,
    the `offsets` of the matching tokens around it, and the ids of the matched item groups (`circles`).
    """
    items = benchmark.select("item_id", "text")
    # Items shorter than every mask are hashed in full, using one contiguous mask per distinct length.
    short_lengths = items.select(size(_tokenize_text()).alias("n")).filter(
        col("n").between(1, rule.shortest_mask - 1)
    )
    masks = [
        *rule.masks,
        *sorted("1" * length for (length,) in short_lengths.distinct().collect()),
    ]
    seed_index, group_members = _build_seed_index(items, rule, masks)

    document_seeds = _prefilter_seeds(
        _generate_seeds(docs.select(document_key(), "text"), rule, masks, padding="+"),
        seed_index,
    )
    hits = store(
        document_seeds.select(
            "key", "position", "seed", _get_seed_context(rule).alias("context")
        )
    )

    # Deduplicate so each passage is verified once, no matter how many documents and items share it.
    candidates = join_many_to_many(
        hits.select("seed", "context").distinct(), seed_index, "seed", sample_from=hits
    )
    matches = candidates.select(
        "seed",
        "context",
        "circle",
        explode(_find_matched_offsets(rule)).alias("offset"),
    )
    verified_passages = matches.groupBy("seed", "context").agg(
        collect_set("circle").alias("circles"), collect_set("offset").alias("offsets")
    )
    return (
        join_dimension(hits, store(verified_passages), ["seed", "context"]).drop(
            "seed", "context"
        ),
        group_members,
    )


def _build_seed_index(
    items: DataFrame, rule: OverlapRule, masks: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return an index from each distinct seed and context to its item group (`circle`), and the group members."""
    # Items and documents use different padding tokens so that padding never matches.
    seeds = _generate_seeds(items, rule, masks, padding="-")
    n_tokens = col("n_tokens")
    is_short = n_tokens < rule.window
    mask_length = get(lit([len(mask) for mask in masks]), "mask")
    # Short items must match in full, so a single seed is enough.
    is_first_seed = (col("position") == 0) & (
        mask_length == least(n_tokens, lit(rule.shortest_mask))
    )
    selected_seeds = seeds.filter(
        when(is_short, is_first_seed).otherwise(mask_length >= rule.shortest_mask)
    )
    min_matches = when(is_short, n_tokens).otherwise(rule.window - rule.substitutions)

    passage_cols = ["seed", "item_context", "needed"]
    item_passages = store(
        selected_seeds.select("seed", _get_seed_context(rule), min_matches, "item_id")
        .toDF(*passage_cols, "item_id")
        .distinct()
    )
    seed_index = store(
        item_passages.groupBy(passage_cols).agg(
            expr("bit_xor(xxhash64(item_id)) AS circle")
        )
    )
    return (
        seed_index,
        join_dimension(item_passages, seed_index, passage_cols)
        .select("circle", "item_id")
        .distinct(),
    )


def _aggregate_overlaps(
    verified_hits: DataFrame, group_members: DataFrame
) -> DataFrame:
    verified_hits = store(verified_hits)
    matched_tokens = verified_hits.selectExpr(
        "key", "explode(transform(offsets, offset -> position + offset)) AS token"
    )
    matched_groups = verified_hits.select("key", explode("circles").alias("circle"))
    matched_items = join_many_to_many(
        matched_groups.distinct(),
        store(group_members),
        "circle",
        sample_from=matched_groups,
    )
    return (
        matched_tokens.unionByName(
            matched_items.drop("circle"), allowMissingColumns=True
        )
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            size(collect_set("token")).alias("n_matched_tokens"),
        )
    )


def _tokenize_text() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(TOKEN_PATTERN), 0)


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _generate_seeds(
    texts: DataFrame, rule: OverlapRule, masks: list[str], padding: str
) -> DataFrame:
    """Generate one seed per token `position` and `mask`. Rows carry a short chunk (`stretch`), not all tokens."""
    context_size = rule.lead + rule.window
    left_pad, right_pad = (
        array_repeat(lit(padding), count) for count in (rule.lead, rule.window)
    )
    hashes = [
        xxhash64(
            *(
                col("stretch")[col("at") + (rule.lead + offset)]
                for offset in _get_mask_offsets(mask)
            ),
            lit(mask_index),
        )
        for mask_index, mask in enumerate(masks)
    ]
    return (
        texts.withColumn("padded", concat(left_pad, _tokenize_text(), right_pad))
        .withColumn("n_tokens", size("padded") - context_size)
        .withColumn(
            "first", explode(sequence(lit(0), "n_tokens", lit(TOKENS_PER_CHUNK)))
        )
        .withColumn(
            "stretch",
            F.slice("padded", col("first") + 1, TOKENS_PER_CHUNK + context_size - 1),
        )
        .withColumn("at", explode(sequence(lit(0), size("stretch") - context_size)))
        .select("*", posexplode(array(*hashes)).alias("mask", "seed"))
        .withColumn("position", col("first") + col("at"))
    )


def _get_seed_context(rule: OverlapRule) -> Column:
    """Return the tokens spanning every window that can contain the seed."""
    return F.slice("stretch", col("at") + 1, rule.lead + rule.window)


def _prefilter_seeds(seeds: DataFrame, seed_index: DataFrame) -> DataFrame:
    """Drop seeds that are definitely not in the index, using a broadcast bitmap to avoid a shuffle."""
    bucket_expr = f"shiftrightunsigned(seed, {64 - SIEVE_BITS})"
    bit_expr = "shiftleft(1L, int(seed & 63))"
    bitmap = seed_index.groupBy(expr(f"{bucket_expr} AS cell")).agg(
        expr(f"bit_or({bit_expr}) AS bits")
    )
    return seeds.join(
        broadcast(bitmap),
        expr(f"{bucket_expr} = cell AND {bit_expr} & bits != 0"),
        "left_semi",
    )


def _find_matched_offsets(rule: OverlapRule) -> Column:
    """Return the offsets where the two contexts match, limited to windows that meet the match threshold."""
    offsets = sequence(lit(0), lit(rule.lead + rule.window - 1))
    matching_offsets = F.filter(
        offsets, lambda offset: col("context")[offset] == col("item_context")[offset]
    )

    def filter_to_overlaps(matches: Column) -> Column:
        starts = sequence(lit(0), lit(rule.lead))
        end_offset = rule.window - 1
        windows = transform(
            starts,
            lambda start: F.filter(
                matches, lambda offset: offset.between(start, start + end_offset)
            ),
        )
        return array_distinct(
            flatten(F.filter(windows, lambda window: size(window) >= col("needed")))
        )

    return evaluate_once(matching_offsets, filter_to_overlaps)
