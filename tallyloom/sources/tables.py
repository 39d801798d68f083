"""Helpers for reading source tables and registering temporary views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyloom.sources import filesystem
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.stored import VersionedTable

# A query's input: a directory of Parquet tables, or a mapping from table name to DataFrame.
Source = str | Mapping[str, DataFrame]


def resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the path of `<table_name>.parquet`, falling back to the latest version written by the load job."""
    parquet_path = f"{data_dir}/{table_name}.parquet"
    if filesystem.exists(spark, parquet_path):
        return parquet_path
    latest_version = VersionedTable(spark, f"{data_dir}/{table_name}").latest()
    if not latest_version:
        raise FileNotFoundError(f"No table {table_name} in {data_dir}.")
    return latest_version.path


def has_table(spark: SparkSession, source: Source, table_name: str) -> bool:
    if isinstance(source, Mapping):
        return table_name in source
    return filesystem.exists(spark, f"{source}/{table_name}.parquet") or bool(
        VersionedTable(spark, f"{source}/{table_name}").latest()
    )


def read_table(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Read a source table with exactly the columns and types of its declared schema."""
    if isinstance(source, Mapping):
        schema = StructType.fromDDL(SCHEMAS[table_name])
        return source[table_name].select(
            *(
                col(field.name).cast(field.dataType).alias(field.name)
                for field in schema
            )
        )
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        resolve_table_path(spark, source, table_name)
    )


def read_lookup(spark: SparkSession, source: Source, kind: str) -> DataFrame:
    """Read one kind of reference data, such as dishes, stores or pages, from the shared lookups table."""
    return read_table(spark, source, "lookups").filter(f"kind = '{kind}'")


def publish_view(df: DataFrame, view_name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view of `df`, and return `df`."""
    df.createOrReplaceTempView(view_name)
    return df
