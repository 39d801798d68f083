"""Lossless CSV reading and writing.

The dialect is RFC 4180 with a header row and LF line endings: quotes are escaped by doubling, an unquoted
empty field is null, and a quoted empty field is the empty string.
"""

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count_if, lit

CORRUPT_RECORD_COLUMN = "unreadable_record"
# Multiline CSV files are not splittable and are read by a single task, so keep files small.
ROWS_PER_FILE = 1_000_000

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(
    df: DataFrame, directory: str, rows_per_file: int = ROWS_PER_FILE
) -> bool:
    """Write CSV to a directory that must not already exist, and return whether any value contains a line break."""
    row_text = concat_ws(
        "", lit(""), *(name for name, dtype in df.dtypes if dtype == "string")
    )
    observation = Observation()
    observed_df = df.observe(
        observation,
        count_if(row_text.contains("\n") | row_text.contains("\r")).alias(
            "line_breaks"
        ),
    )
    writer = observed_df.write.options(
        **CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.option("maxRecordsPerFile", rows_per_file).csv(directory)
    return observation.get["line_breaks"] > 0


def read_delimited(
    spark: SparkSession, directory: str, schema: str, line_breaks: bool = True
) -> DataFrame:
    """Read CSV with the given schema, capturing the raw text of malformed records in `unreadable_record`.

    If `line_breaks` is False, each line is one record and large files can be split across tasks.
    The read fails if a file's header does not match the schema's column names and order.
    """
    # Spark reads `nullValue` as null even when quoted. Using a sentinel that appears in no file
    # ensures that only unquoted empty fields are read as null.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=line_breaks, nullValue=uuid.uuid4().hex
    )
    reader = reader.options(
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    return reader.schema(f"{schema}, {CORRUPT_RECORD_COLUMN} string").csv(directory)
