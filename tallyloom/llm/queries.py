"""Queries that run the document operators on a directory of tables, summarizing large outputs as counts and hashes."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tallyloom.llm.bpe import encode_documents
from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.documents import text_or_empty
from tallyloom.llm.line_dedup import drop_repeated_lines
from tallyloom.llm.quality import evaluate_quality
from tallyloom.llm.secret_scan import EXAMPLE, LIVE, scan_secrets, format_spans
from tallyloom.llm.sharding import write_shards
from tallyloom.llm.simhash import cluster_by_simhash
from tallyloom.llm.substring_dedup import remove_duplicate_substrings
from tallyloom.llm.tables import read_text_table
from tallyloom.llm.toxicity import score_toxicity, train_toxicity
from tallyloom.sources.scratch import new_scratch_path

# Hold out 20% of the documents from toxicity training so the model can be evaluated on them.
HOLDOUT_CONDITION = "(crc32(string(doc_id)) % 5 = 0) IS TRUE"


def get_multilingual_ranks_path(tokenizer_dir: str | None = None) -> str:
    """Return the path to the multilingual BPE ranks file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels outside the holdout set, then score every document."""
    docs = read_text_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs,
        read_text_table(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_CONDITION})"),
    )
    scores = score_toxicity(docs, model)
    return scores.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is dropped when all duplicate 400-byte substrings are removed."""
    return remove_duplicate_substrings(
        read_text_table(spark, data_dir, "documents"), window=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its cluster, linking pairs within Hamming distance 3."""
    clusters = cluster_by_simhash(
        read_text_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether the document and its source pass the quality rules."""
    results = evaluate_quality(
        read_text_table(spark, data_dir, "documents"), host="source"
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "domain", "host_failure_rate"
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 hashes of its token ids and decoded bytes."""
    docs = read_text_table(spark, data_dir, "documents")
    return encode_documents(
        docs, get_multilingual_ranks_path(tokenizer_dir), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-token sequence with a benchmark item, allowing up to two substitutions."""
    return find_contamination(
        read_text_table(spark, data_dir, "documents"),
        read_text_table(spark, data_dir, "benchmark"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are exact or near duplicates of an earlier line in the corpus."""
    return drop_repeated_lines(
        read_text_table(spark, data_dir, "documents"), count_as="n_removed_lines"
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the documents in random order to eight shards balanced by row count, and return each one's location."""
    docs = read_text_table(spark, data_dir, "documents")
    return write_shards(
        docs, output_dir or new_scratch_path(spark, "shards"), shards=8
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, using `source` as the owner and `doc_id` as the repository.

    `base_sha256` hashes only the pattern spans, while `spans` also includes the live spans. A pattern span
    covers the full match, so an assignment starts at the key name. A live span covers only the value.
    """
    scanned = scan_secrets(
        read_text_table(spark, data_dir, "documents"),
        owner="source",
        repository="doc_id",
    )
    full_match_spans = transform(
        "spans", lambda span: span.withField("start", span["match_start"])
    )

    def count_spans(field: str, value: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    return scanned.withColumn("spans", full_match_spans).select(
        "doc_id",
        *(count_spans("kind", kind) for kind in ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != LIVE)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("kind", LIVE),
        count_spans("verdict", EXAMPLE),
    )
