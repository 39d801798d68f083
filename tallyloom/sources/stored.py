"""Versioned Parquet tables with overwrites and upserts that are safe to interrupt and retry.

Each write goes to a new version directory under the table path and is committed only once Spark has
written its `_SUCCESS` marker. Readers therefore never see a partial write, a job can read a table
while writing its next version, and nothing is ever deleted. Concurrent writers are not supported.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from tallyloom.sources import filesystem

VERSION_DIR_PATTERN = re.compile(r"v(\d+)-(whole|changes)(?:-(.+))?")
# Compact the table into a full snapshot after this many upserts to keep reads cheap.
UPSERTS_PER_REWRITE = 20


class Version(NamedTuple):
    number: int
    whole: bool
    label: str | None
    path: str


class VersionedTable:
    """A versioned Parquet table stored under `path`.

    If `schema` is given, rows are cast to it on write and a null in a NOT NULL column fails the write.
    Upserts require both a schema and `key`, the primary key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        key: Sequence[str] = (),
    ):
        if key and not schema:
            raise ValueError("A table with a key needs a schema.")
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if schema else None
        self.key = list(key)

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self._finished(), None)

    def label(self) -> str | None:
        """Return the most recent label among the active versions, if any."""
        return next(
            (version.label for version in self._current() if version.label), None
        )

    def replace(
        self, df: DataFrame, label: str | None = None, rows_per_file: int | None = None
    ) -> DataFrame:
        """Write `df` as a new full snapshot and return it as read back from storage.

        `label` is stored with the version so that a resumed job can identify its own writes.
        """
        df = self._conform(df)
        path = self._next_path("whole", label)
        self._writer(df, rows_per_file).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def adopt(self, source_dir: str) -> DataFrame:
        """Move newly written Parquet files in as a full snapshot. `source_dir` must be on the same file system."""
        path = self._next_path("whole")
        filesystem.move(self.spark, source_dir, path)
        filesystem.make_empty_file(self.spark, f"{path}/_SUCCESS")
        return self.read()

    def upsert(self, df: DataFrame) -> None:
        """Idempotently insert or update one row per key, writing only these rows as a delta."""
        if not self.key:
            raise ValueError(f"Upserts into {self.path} need a key.")
        version_number = self._next_number()
        changes_df = self._conform(df).withColumn("_version", lit(version_number))
        self._writer(changes_df).parquet(f"{self.path}/v{version_number:06}-changes")
        if version_number % UPSERTS_PER_REWRITE == 0:
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with subsequent upserts. An unwritten keyed table reads as empty."""
        versions = self._current()
        if versions and versions[-1].whole:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            snapshot_df = reader.parquet(versions.pop().path)
        elif self.key:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            snapshot_df = self.spark.range(0).select(null_columns).limit(0)
        else:
            raise FileNotFoundError(f"No finished table at {self.path}.")
        if not versions:
            return snapshot_df
        changes_df = self._latest_changes([version.path for version in versions])
        return changes_df.unionByName(
            snapshot_df.join(changes_df.select(self.key), self.key, "left_anti")
        )

    def expired_paths(self) -> list[str]:
        """Return the superseded version directories that a storage retention policy can delete."""
        min_active_version = min(
            (version.number for version in self._current()), default=0
        )
        return [
            version.path
            for version in self._started()
            if version.number < min_active_version
        ]

    def _latest_changes(self, paths: list[str]) -> DataFrame:
        if not self.key:
            raise ValueError(f"{self.path} holds upserts; reading it needs its key.")
        changes_df = self.spark.read.schema(
            f"{self.schema.toDDL()}, _version int"
        ).parquet(*paths)
        if len(paths) > 1:
            newest_first = Window.partitionBy(self.key).orderBy(desc("_version"))
            changes_df = changes_df.withColumn(
                "_age", row_number().over(newest_first)
            ).filter("_age = 1")
        return changes_df.drop("_version", "_age")

    def _started(self) -> list[Version]:
        """Return all versions, including uncommitted ones, newest first."""
        matches = filter(
            None,
            map(
                VERSION_DIR_PATTERN.fullmatch,
                filesystem.list_names(self.spark, self.path),
            ),
        )
        versions = [
            Version(int(m[1]), m[2] == "whole", m[3], f"{self.path}/{m[0]}")
            for m in matches
        ]
        return sorted(versions, key=lambda version: version.number, reverse=True)

    def _finished(self) -> Iterator[Version]:
        return (
            v
            for v in self._started()
            if filesystem.exists(self.spark, f"{v.path}/_SUCCESS")
        )

    def _current(self) -> list[Version]:
        """Return the active versions, newest first: all commits back to and including the latest snapshot."""
        versions = []
        for version in self._finished():
            versions.append(version)
            if version.whole:
                break
        return versions

    def _next_number(self) -> int:
        return max((version.number for version in self._started()), default=0) + 1

    def _next_path(self, write_type: str, label: str | None = None) -> str:
        return f"{self.path}/v{self._next_number():06}-{write_type}" + (
            f"-{label}" if label else ""
        )

    def _writer(
        self, df: DataFrame, rows_per_file: int | None = None
    ) -> DataFrameWriter:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        return (
            writer.option("maxRecordsPerFile", rows_per_file)
            if rows_per_file
            else writer
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        if not self.schema:
            return df
        select_exprs = []
        for field in self.schema:
            expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            if not field.nullable:
                expr = f"coalesce({expr}, raise_error('{field.name} must not be null'))"
            select_exprs.append(f"{expr} AS `{field.name}`")
        return df.selectExpr(*select_exprs)


def quarantine(rejected_df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table of rejected rows, rebalancing first to avoid one small file per input split."""
    return VersionedTable(rejected_df.sparkSession, path).replace(
        rejected_df.hint("rebalance")
    )
