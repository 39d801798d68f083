"""Schemas and readers for the text tables, and checkpointing of intermediate results to shared storage."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import session_settings
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import resolve_table_path

SCHEMAS = {
    # `source` is the site a document came from, and `n_chars` is its text length in code points.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # Test items that must be excluded from training data.
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    # One row per message; `turn` is its position in the conversation.
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

CHECKPOINT_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are never read again after a checkpoint, and they accumulate if left to the garbage collector.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table with exactly its declared schema. All columns are nullable."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        resolve_table_path(spark, data_dir, name)
    )


def store(df: DataFrame) -> DataFrame:
    """Compute the rows once, into a table below `spark.checkpoint.dir` that outlives any executor."""
    with session_settings(df.sparkSession, CHECKPOINT_SETTINGS):
        return materialize(df)


def take_sample(examples: DataFrame, max_rows: int, max_size: int) -> pa.Table:
    """Collect examples in ascending `lot` order, up to `max_rows` rows and a total `size` of `max_size`."""
    examples = store(examples)
    sizes = [
        row["size"]
        for row in examples.select("lot", "size").orderBy("lot").take(max_rows)
    ]
    return (
        examples.orderBy("lot")
        .limit(sum(total <= max_size for total in accumulate(sizes)))
        .toArrow()
    )
