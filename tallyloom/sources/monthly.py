"""Catalog tables partitioned by month, for data too large to scan or rewrite in full."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from tallyloom.functions.dates import month_start
from tallyloom.operators.skew import join_dimension
from tallyloom.sources import filesystem
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import PartitionedTable


class MonthlyPartitionedTable(PartitionedTable):
    """A table partitioned by `month`, derived from the `dated_by` column, which must not be null."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dated_by: str,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, {"month": "date"}, order)
        self.dated_by = dated_by

    def read(self, date_range: tuple[date, date] | None = None) -> DataFrame:
        """Read all rows, or only those in the inclusive `date_range`, pruning the partitions outside it."""
        df = super().read()
        if not date_range:
            return df
        start, end = date_range
        pruned_df = self.spark.table(self.name).filter(
            col("month").between(start.replace(day=1), end)
        )
        return pruned_df.filter(to_date(self.dated_by).between(start, end)).drop(
            "month"
        )

    def update(
        self, df: DataFrame, keys: DataFrame | None = None, since: date | None = None
    ) -> list[date]:
        """Replace the stored rows with `df`, overwriting only changed partitions, and return the changed months.

        `keys` holds a subset of the table's columns, without nulls. If given, only rows matching those keys are
        replaced, and `df` must be the complete current set of rows for them. With `since`, the caller guarantees that
        no earlier row changes, so earlier partitions are not read. Updates are idempotent: a rerun writes nothing.
        """
        stored_df = self.read(since and (since, date.max))
        df = self._conform(df)
        month = month_start(self.dated_by)
        df = materialize(df.filter(month >= since.replace(day=1)) if since else df)
        new_df = df.filter(to_date(self.dated_by) >= since) if since else df
        old_df = (
            join_dimension(stored_df, keys, keys.columns, "left_semi")
            if keys
            else stored_df
        )

        signed_df = new_df.withColumn("_sign", lit(1)).unionByName(
            old_df.withColumn("_sign", lit(-1))
        )
        diff_df = (
            signed_df.groupBy(df.columns)
            .agg(F.sum("_sign").alias("_sign"))
            .filter("_sign != 0")
        )
        changed_months = sorted(
            month_date for (month_date,) in diff_df.select(month).distinct().collect()
        )
        if changed_months:
            output_df = df.filter(month.isin(changed_months))
            if keys:
                existing_df = (
                    self.spark.table(self.name)
                    .filter(col("month").isin(changed_months))
                    .drop("month")
                )
                output_df = output_df.unionByName(
                    join_dimension(existing_df, keys, keys.columns, "left_anti")
                )
            self._overwrite(output_df, changed_months)
        return changed_months

    def relabel(self, label: str) -> None:
        """Label the table's current data by committing an empty version that overwrites no partitions."""
        filesystem.make_empty_file(
            self.spark, f"{self._next_path('changes', label)}/_SUCCESS"
        )
        self.publish()

    def months(self) -> list[date]:
        """Return the months that have a partition, in ascending order."""
        return sorted(
            date.fromisoformat(name.removeprefix("month="))
            for name in self._folders(self._current())
        )

    def _overwrite(self, df: DataFrame, months: list[date]) -> None:
        path = self._next_path("changes")
        # A partition whose rows were all deleted still needs an empty directory.
        for month in months:
            filesystem.make_folder(self.spark, f"{path}/month={month}")
        self._writer(df).mode("append").parquet(path)
        self.publish()

    def _rows(self) -> DataFrame:
        return super()._rows().drop("month")

    def _writer(
        self, df: DataFrame, rows_per_file: int | None = None
    ) -> DataFrameWriter:
        # Rebalance so that each task writes only a few months, while large months are still split across tasks.
        rebalanced_df = df.withColumn("month", month_start(self.dated_by)).hint(
            "rebalance", "month"
        )
        return super()._writer(rebalanced_df, rows_per_file)
