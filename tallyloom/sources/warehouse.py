"""Versioned tables registered in the Spark catalog for SQL access.

Each business domain's directory maps to a catalog namespace containing external Parquet tables.
`INSERT OVERWRITE` would delete the old files before the new ones are complete, so data is written to a new
directory first. A single catalog update then points the table, or some of its partitions, to that location.
Publishing is therefore atomic: if a job is interrupted, readers see either all the old rows or all the new ones.

Missing or stale catalog entries, e.g. after an interruption or in a new application, are synced on the next read.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from urllib.parse import unquote
from zlib import crc32

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyloom.functions.dates import month_start
from tallyloom.sources import filesystem
from tallyloom.sources.scratch import is_scratch
from tallyloom.sources.stored import VersionedTable, Version

# Table property keys for the last published version number and the checksum of the table definition.
WRITE = "tallyloom.write"
DEFINITION = "tallyloom.definition"


def get_or_create_namespace(
    spark: SparkSession, domain_dir: str, public: bool = False
) -> str:
    """Return the namespace located at a business domain's directory, creating it if needed.

    The namespace is named after the directory. If another location uses that name, or this is a scratch directory
    and `public` is false, a checksum of the path is appended to avoid collisions with another warehouse.
    To use a custom name, create the namespace beforehand: `CREATE DATABASE test_web LOCATION 'warehouse/web'`.
    """
    location = filesystem.qualify_path(spark, domain_dir)
    base_name = re.sub(r"[^a-z0-9]", "_", location.rpartition("/")[2].lower())
    suffixed_name = f"{base_name}_{crc32(location.encode()):08x}"
    existing = [
        name
        for (name,) in spark.sql(
            f"SHOW DATABASES LIKE '*{base_name}|{suffixed_name}'"
        ).collect()
    ]
    for name in [
        *existing,
        *([base_name] if public or not is_scratch(spark, location) else []),
        suffixed_name,
    ]:
        if name not in existing:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {quote_sql_literal(location)}"
            )
        if (
            filesystem.qualify_path(
                spark, unquote(spark.catalog.getDatabase(name).locationUri)
            )
            == location
        ):
            return name
    raise ValueError(f"The namespace {suffixed_name} is not located at {location}.")


def quote_sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


class CatalogTable(VersionedTable):
    """A versioned table that publishes every write to the catalog under `name`. Each file is sorted by `order`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, filesystem.qualify_path(spark, path), schema)
        self.order = list(order)

    @cached_property
    def name(self) -> str:
        domain_dir, _, table_name = self.path.rpartition("/")
        return f"{get_or_create_namespace(self.spark, domain_dir)}.{table_name}"

    def replace(
        self, df: DataFrame, label: str | None = None, rows_per_file: int | None = None
    ) -> DataFrame:
        self.publish(super().replace(df, label, rows_per_file).schema)
        return self._rows()

    def read(self) -> DataFrame:
        self.publish()
        return self._rows()

    def publish(self, schema: StructType | None = None) -> None:
        """Sync the catalog with the committed versions, inferring the schema if none is declared or passed in."""
        versions = self._current()
        if not versions:
            raise FileNotFoundError(f"No finished table at {self.path}.")
        exists = self.spark.catalog.tableExists(self.name)
        properties = (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
            if exists
            else {}
        )
        if exists and WRITE not in properties:
            raise ValueError(
                f"{self.name} was not made by this library, and is left alone."
            )
        if unpublished := [
            version
            for version in versions
            if version.number > int(properties.get(WRITE, 0))
        ]:
            schema = (
                self.schema
                or schema
                or self.spark.read.parquet(versions[0].path).schema
            )
            definition = f"({schema.toNullable().toDDL()}) USING parquet {self._layout(versions[0])}"
            checksum = str(crc32(definition.encode()))
            properties_clause = f"TBLPROPERTIES ('{WRITE}' = '{versions[0].number}', '{DEFINITION}' = '{checksum}')"
            if properties.get(DEFINITION) == checksum:
                self._switch(definition, unpublished)
                self.spark.sql(f"ALTER TABLE {self.name} SET {properties_clause}")
            else:
                # A schema or bucketing change is the only case where the table briefly disappears from the catalog.
                with self._staging_name() as staging_table:
                    self._create(
                        staging_table, f"{definition} {properties_clause}", versions
                    )
                    if exists:
                        self.spark.sql(f"DROP TABLE {self.name}")
                    self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.name}")
        self.spark.catalog.refreshTable(self.name)

    def _rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def _layout(self, version: Version) -> str:
        return ""

    def _create(
        self, table_name: str, definition: str, versions: list[Version]
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE {table_name} {definition} LOCATION {quote_sql_literal(versions[0].path)}"
        )

    def _switch(self, definition: str, versions: list[Version]) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {quote_sql_literal(versions[0].path)}"
        )

    @contextmanager
    def _staging_name(self) -> Iterator[str]:
        """Yield a unique name for an external staging table, and drop the table on exit. No files are deleted."""
        staging_table = f"{self.name}_{uuid.uuid4().hex}"
        try:
            yield staging_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")

    def _writer(
        self, df: DataFrame, rows_per_file: int | None = None
    ) -> DataFrameWriter:
        return super()._writer(
            df.sortWithinPartitions(self.order) if self.order else df, rows_per_file
        )


class PartitionedTable(CatalogTable):
    """A catalog table in which each partition points to the latest version that contains it.

    `partitions` maps partition columns to their types. In SQL, they appear after the columns of `schema`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitions: dict[str, str],
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, [*partitions, *order] if order else ())
        self.partitions = partitions

    def _rows(self) -> DataFrame:
        # The planner estimates a partitioned table's size from its files only when there is a partition filter.
        return self.spark.table(self.name).filter(
            col(next(iter(self.partitions))).isNotNull()
        )

    def _layout(self, version: Version) -> str:
        return f"PARTITIONED BY ({', '.join(map(' '.join, self.partitions.items()))})"

    def _create(
        self,
        table_name: str,
        definition: str,
        versions: list[Version],
        empty_partitions: Sequence[str] = (),
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE {table_name} {definition} LOCATION {quote_sql_literal(self._nothing)}"
        )
        self._add(
            table_name,
            dict.fromkeys(empty_partitions, self._nothing) | self._folders(versions),
        )

    def _switch(self, definition: str, versions: list[Version]) -> None:
        """Repoint partitions atomically. Adding and dropping empty partitions around the swap changes no rows."""
        locations = self._folders(versions)
        existing = {
            partition
            for (partition,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        to_add = locations.keys() - existing
        to_drop = sorted(existing - locations.keys()) if versions[-1].whole else []
        if len(to_add) == len(locations) <= 1 and not to_drop:
            self._add(self.name, locations)
            return
        self._add(self.name, dict.fromkeys(to_add, self._nothing))
        with self._staging_name() as staging_table:
            self._create(staging_table, definition, versions, to_drop)
            _swap_in_staging_partitions(self.spark, self.name, staging_table)
        if to_drop:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP {', '.join(map(_partition_clause, to_drop))}"
            )

    @cached_property
    def _nothing(self) -> str:
        filesystem.make_folder(self.spark, f"{self.path}/empty")
        return f"{self.path}/empty"

    def _folders(self, versions: list[Version]) -> dict[str, str]:
        pattern = "/".join(f"{column}=*" for column in self.partitions)
        return {
            partition: f"{version.path}/{partition}"
            for version in reversed(versions)
            for partition in filesystem.list_matching(self.spark, version.path, pattern)
        }

    def _add(self, table_name: str, locations: dict[str, str]) -> None:
        clauses = [
            f"{_partition_clause(partition)} LOCATION {quote_sql_literal(path)}"
            for partition, path in locations.items()
        ]
        if clauses:
            self.spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(clauses)}")

    def _writer(
        self, df: DataFrame, rows_per_file: int | None = None
    ) -> DataFrameWriter:
        return super()._writer(df, rows_per_file).partitionBy(*self.partitions)


class AppendableTable(PartitionedTable):
    """An incrementally loaded catalog table, partitioned by load ID. `load` gives that column's name and type.

    If `dated_by` is set, each load is also partitioned by the `month` of that column, which must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        load: str = "load string",
        dated_by: str | None = None,
        order: Sequence[str] = (),
    ):
        self.load_column, load_type = load.split()
        self.dated_by = dated_by
        super().__init__(
            spark,
            path,
            schema,
            {self.load_column: load_type} | ({"month": "date"} if dated_by else {}),
            order,
        )

    def writes(self) -> list[Version]:
        """Return the active versions, oldest first. Each is labelled with its load ID."""
        return self._current()[::-1]

    def loads(self) -> list[str]:
        """Return the IDs of the loads in the table, oldest first."""
        return [version.label for version in self.writes()]

    def loads_after(self, version_number: int) -> list[str] | None:
        """Return the IDs of the loads after the given version, or None if that version is no longer active."""
        versions = [
            version for version in self.writes() if version.number >= version_number
        ]
        return (
            [version.label for version in versions[1:]]
            if versions and versions[0].number == version_number
            else None
        )

    def replace(
        self, df: DataFrame, label: str | None = None, rows_per_file: int | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` as its only load."""
        self._write_load(df, label or "initial", "whole", rows_per_file)
        return self.read()

    def append(self, df: DataFrame, load: str) -> DataFrame:
        """Append a load unless its ID already exists, and return the full table. Existing files are not modified."""
        if load not in self.loads():
            self._write_load(df, load, "changes")
        return self.read()

    def _write_load(
        self,
        df: DataFrame,
        load: str,
        write_type: str,
        rows_per_file: int | None = None,
    ) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", load):
            raise ValueError(
                f"{load!r} cannot name a load: use letters, digits, '_', '.' and '-'."
            )
        df = self._conform(df).withColumn(self.load_column, lit(load))
        if self.dated_by:
            df = df.withColumn("month", month_start(self.dated_by))
        self._writer(df, rows_per_file).parquet(self._next_path(write_type, load))


def _partition_clause(partition: str) -> str:
    pairs = (part.split("=") for part in partition.split("/"))
    return f"PARTITION ({', '.join(f'`{column}` = {quote_sql_literal(value)}' for column, value in pairs)})"


def _swap_in_staging_partitions(
    spark: SparkSession, target_table: str, staging_table: str
) -> None:
    """Atomically apply the staging table's partition locations to the target. SQL can only alter one at a time."""
    catalog = spark._jsparkSession.sharedState().externalCatalog()
    partitions = catalog.listPartitions(
        *staging_table.split("."), spark._jvm.scala.Option.empty()
    )
    catalog.alterPartitions(*target_table.split("."), partitions)
