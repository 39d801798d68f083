"""Helpers for identifying documents and joining operator results back to them.

Ids may be null or duplicated, so documents are identified by a composite `key` of id and content hash.
Rows that match on both are duplicates of the same document. The caller's columns are packed into a struct
to avoid name collisions with intermediate columns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from tallyloom.operators.skew import join_salted

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<id: long, digest: long>"
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build the document key column. Keys sort by `doc_id`, with nulls last."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    # Match the stored key type exactly. Otherwise joins need a cast, which causes a second shuffle.
    return struct(doc_id, xxhash64("doc_id", "text")).cast(KEY_TYPE).alias("key")


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join documents to `findings` on `key`, with the original columns packed into the `row` struct.

    Hot keys are detected from the ids alone, so sampling does not have to read the text column.
    """
    packed_docs = docs.select(document_key(), struct("*").alias("row"))
    id_keys = docs.select("doc_id", lit("").alias("text")).select(document_key())
    # Use a sort-merge join: findings grow with the corpus, and compressed size is a poor estimate of memory use.
    return join_salted(
        packed_docs,
        findings.hint("merge"),
        "key",
        how,
        sample_from=id_keys,
        sample_on="key.id",
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose key is not in `rejected`, with their columns unchanged."""
    return join_findings(docs, rejected.select("key").distinct(), "left_anti").select(
        "row.*"
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark inlines expressions referenced in a higher-order function's lambda and re-evaluates them for
    every array element, which would take quadratic time on long texts.
    """
    return transform(array(value), func)[0]
