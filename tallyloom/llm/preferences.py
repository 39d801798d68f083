"""Format chosen/rejected conversation pairs as a shared prompt and two completions with loss masks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    flatten,
    format_string,
    length,
    lit,
    md5,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.tables import store
from tallyloom.operators.running import with_row_numbers
from tallyloom.operators.skew import join_dimension

SIDES = ("chosen", "rejected")
TEXT_COLUMNS = ("prompt", *SIDES)
# Sort order for messages in the same turn. Other roles sort after these, by name.
ROLE_ORDER = ["system", "user", "assistant"]
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each message as a role `header`, the text, an `ending` and a `gap` separator.

    The loss mask covers the text and ending of messages whose role is `learnt_role`. The defaults are ChatML.
    """

    header: str = "<|im_start|>%s\n"
    ending: str = "<|im_end|>"
    gap: str = "\n"
    learnt_role: str = "assistant"

    def render(self, messages: Column) -> Column:
        def render_message(message: Column) -> Column:
            return concat(
                self._header(message), message["text"], lit(self.ending + self.gap)
            )

        return array_join(transform(messages, render_message), "")

    def mask(self, messages: Column) -> Column:
        """Return the spans of the rendered messages to train on, as `start` and exclusive `end` code point offsets."""

        def accumulate_spans(acc: Column, message: Column) -> Column:
            start = acc["length"] + length(self._header(message))
            end = start + length(message["text"]) + len(self.ending)
            extended = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(message["role"] == self.learnt_role, extended).otherwise(
                acc["spans"]
            )
            return struct((end + len(self.gap)).alias("length"), spans.alias("spans"))

        initial = expr(
            "struct(0 AS length, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
        )
        return aggregate(messages, initial, accumulate_spans)["spans"]

    def _header(self, message: Column) -> Column:
        return format_string(self.header, message["role"])


def format_preferences(
    messages: DataFrame,
    template: ChatTemplate | None = None,
    messages_per_part: int = 1024,
) -> DataFrame:
    """Return the shared `prompt` and the chosen and rejected completions for each `conv_id`.

    Each message has a `conv_id`, `side` ('chosen' or 'rejected'), `turn`, `role` and `text`. `turn` is only used to
    order messages within a side. The prompt is the longest common prefix of the two sides, comparing messages by
    role and text. `chosen` and `rejected` hold the remaining messages, and `chosen_mask` and `rejected_mask` hold
    the spans to train on. The three `n_..._turns` columns are message counts. A row is `usable` if it contains a
    complete pair and both masks are non-empty.

    To bound how much a task collects, a pair with more than `messages_per_part` messages on either side is split into
    `n_parts` rows with a zero-based `part` index, which `join_parts` reassembles. All other pairs produce one row.

    A null role becomes 'unknown', null text becomes empty, and null turns sort last. Distinct messages in the same
    turn are all kept, ordered by role (system, user, assistant, others by name) and then by the MD5 of their text.
    Duplicate rows count once. Messages without a `conv_id` or valid `side` are dropped. Text is rendered verbatim
    and never truncated. Identical conversations have empty completions, and an unpaired one has an empty prompt.
    Other columns are ignored, and empty input gives empty output.
    """
    template, normalized = template or ChatTemplate(), _normalize_messages(messages)
    long_ids = store(
        normalized.groupBy("conv_id")
        .count()
        .filter(col("count") > messages_per_part)
        .select("conv_id")
    )
    single_part_cols = ["0L AS part", "1L AS n_parts", "false AS forked"]
    df = join_dimension(normalized, long_ids, "conv_id", "left_anti").selectExpr(
        "*", *single_part_cols
    )
    if not long_ids.isEmpty():
        df = df.unionByName(
            _assign_parts(
                join_dimension(normalized, long_ids, "conv_id", "left_semi"),
                messages_per_part,
            )
        )

    message = struct("place", "role", "text")
    sorted_sides = [
        sort_array(collect_set(when(col("side") == side, message))).alias(side)
        for side in SIDES
    ]
    matches_sql = "zip_with(chosen, rejected, (a, b) -> (NOT forked AND a.role = b.role AND a.text = b.text) IS TRUE)"
    pairs = (
        df.groupBy("conv_id", "part", "n_parts", "forked")
        .agg(*sorted_sides)
        .withColumn(
            "shared",
            expr(f"int(array_position(array_append({matches_sql}, false), false)) - 1"),
        )
        .withColumn("prompt", expr("slice(chosen, 1, shared)"))
        .withColumns(
            {side: expr(f"slice({side}, shared + 1, size({side}))") for side in SIDES}
        )
    )
    return _with_usable_flag(
        pairs.select(
            "conv_id",
            "part",
            "n_parts",
            *(template.render(col(name)).alias(name) for name in TEXT_COLUMNS),
            *(template.mask(col(side)).alias(f"{side}_mask") for side in SIDES),
            *(size(name).alias(f"n_{name}_turns") for name in TEXT_COLUMNS),
        )
    )


def join_parts(formatted: DataFrame) -> DataFrame:
    """Merge `format_preferences` output into one row per pair, which must fit in a task. Unsplit pairs pass through."""

    def collect_ordered(name: str) -> Column:
        return sort_array(collect_list(struct("part", name)))[name]

    def shift_mask(side: str) -> Column:
        bounds = (
            f"span.{bound} + {side}_before AS {bound}" for bound in ("start", "end")
        )
        return expr(f"transform({side}_mask, span -> struct({', '.join(bounds)}))")

    window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = {
        f"{side}_before": coalesce(F.sum(length(side)).over(window), lit(0)).cast("int")
        for side in SIDES
    }
    merged = (
        formatted.filter("n_parts > 1")
        .withColumns(offsets)
        .withColumns({f"{side}_mask": shift_mask(side) for side in SIDES})
        .groupBy("conv_id")
        .agg(
            *(
                array_join(collect_ordered(name), "").alias(name)
                for name in TEXT_COLUMNS
            ),
            *(
                flatten(collect_ordered(f"{side}_mask")).alias(f"{side}_mask")
                for side in SIDES
            ),
            *(
                F.sum(f"n_{name}_turns").cast("int").alias(f"n_{name}_turns")
                for name in TEXT_COLUMNS
            ),
        )
        .selectExpr("*", "0L AS part", "1L AS n_parts")
    )
    return formatted.filter("n_parts = 1").unionByName(_with_usable_flag(merged))


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Drop messages without a `conv_id` or valid `side`, fill null roles and text, and add the `place` sort key."""
    filtered = messages.select("conv_id", "side", "turn", "role", "text").filter(
        col("side").isin(*SIDES)
    )
    role_rank = array_position(array_append(lit(ROLE_ORDER), col("role")), col("role"))
    sort_key = struct(
        col("turn").isNull(), "turn", role_rank, "role", md5("text").alias("digest")
    )
    filled = filtered.filter("conv_id IS NOT NULL").fillna(
        {"role": UNKNOWN_ROLE, "text": ""}
    )
    return filled.select("conv_id", "side", sort_key.alias("place"), "role", "text")


def _assign_parts(messages: DataFrame, part_size: int) -> DataFrame:
    """Add each message's `part`, its pair's `n_parts`, and whether the sides diverged in an earlier part (`forked`)."""
    numbered = with_row_numbers(
        store(messages.distinct()), ["conv_id", "side", "place"], "number"
    )
    offsets = store(
        numbered.groupBy("conv_id", "side").agg(F.min("number").alias("first"))
    )
    ranked = join_dimension(numbered, offsets, ["conv_id", "side"]).withColumn(
        "rank", expr("number - first")
    )

    content_hash = xxhash64("role", "place.digest")
    differs = (count("*") < len(SIDES)) | (F.min(content_hash) != F.max(content_hash))
    diffs = (
        ranked.groupBy("conv_id", "rank")
        .agg(differs.alias("differs"))
        .groupBy("conv_id")
    )
    pair_stats = store(
        diffs.agg(
            expr("min(rank) FILTER (WHERE differs) AS fork"), expr("max(rank) AS last")
        )
    )
    return join_dimension(
        ranked, pair_stats, "conv_id", sample_from=numbered
    ).selectExpr(
        *messages.columns,
        f"rank div {part_size} AS part",
        f"last div {part_size} + 1 AS n_parts",
        f"(fork div {part_size} < rank div {part_size}) IS TRUE AS forked",
    )


def _with_usable_flag(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "usable",
        expr("n_parts = 1 AND size(chosen_mask) > 0 AND size(rejected_mask) > 0"),
    )
