"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
Its result is checkpointed as Parquet under `spark.checkpoint.dir` and read back, so losing an executor
requires recomputing at most part of one stage.

Every stage handles texts of any length, null and duplicate ids, and empty input, which yields empty output.
All stages except the last preserve the input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.bpe import encode_documents
from tallyloom.llm.decontamination import drop_contaminated
from tallyloom.llm.line_dedup import drop_repeated_lines
from tallyloom.llm.quality import filter_by_quality, passes_base_rules
from tallyloom.llm.queries import get_multilingual_ranks_path
from tallyloom.llm.simhash import drop_near_duplicates
from tallyloom.llm.tables import read_text_table, store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and all documents from sources of much lower quality.

    A document without a source is evaluated individually. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs, host="source")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and update `n_chars`.

    A document is dropped if its remaining text is too short or repetitive, e.g. a duplicate that loses all its lines.
    Unmodified documents are kept, including null and empty ones.
    """
    return drop_repeated_lines(docs, keep_if=passes_base_rules)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3).

    Texts with no words form a single cluster, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count and SHA-256 of the decoded bytes. Null text yields no ids."""
    encoded = encode_documents(docs, get_multilingual_ranks_path(), round_trip=True)
    return encoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the final output."""
    docs = read_text_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
