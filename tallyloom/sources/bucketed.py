"""Catalog tables bucketed and sorted by key, so that reports on that key avoid a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.operators.running import with_range_slices
from tallyloom.operators.skew import get_shuffle_partitions, split_factor
from tallyloom.sources.stored import Version
from tallyloom.sources.warehouse import PartitionedTable


class BucketedTable(PartitionedTable):
    """A table bucketed on the column `by` and sorted by that column, then by `order`.

    Each bucket is read by a single task, so a hot key would cause skew. Partition `slice` 0 therefore holds only
    non-hot keys, while hot-key rows are range-partitioned into slices numbered from 1. `buckets` defaults to the
    session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        by: str,
        order: Sequence[str],
        buckets: int | None = None,
    ):
        super().__init__(spark, path, schema, {"slice": "int"}, [by, *order])
        self.by = by
        self.buckets = buckets or get_shuffle_partitions(spark)

    def replace(
        self, df: DataFrame, label: str | None = None, rows_per_file: int | None = None
    ) -> DataFrame:
        df, sort_cols = self._conform(df), self.order[1:]
        num_splits = split_factor(df, [self.by])
        non_hot_df = df if num_splits is None else df.filter(num_splits == 1)
        # Bucketing and shuffling use the same hash function, so each task writes only one bucket.
        partitioned_df = non_hot_df.repartition(self.buckets, self.by).withColumn(
            "slice", lit(0)
        )
        if num_splits is not None:
            hot_df = with_range_slices(
                df.filter(num_splits > 1), sort_cols, self.buckets
            )
            partitioned_df = partitioned_df.union(
                hot_df.withColumn("_slice", col("_slice") + 1)
            )

        # The files do not record the bucket count, so encode it in the directory name.
        path = self._next_path(
            "whole", f"{self.buckets}-buckets" + (f"-{label}" if label else "")
        )
        with self._staging_name() as staging_table:
            writer = (
                self._writer(partitioned_df, rows_per_file)
                .bucketBy(self.buckets, self.by)
                .sortBy(*sort_cols)
            )
            writer.saveAsTable(staging_table, format="parquet", path=path)
        return self.read()

    def ordinary(self) -> DataFrame:
        """Return the rows for non-hot keys, read with one task per bucket."""
        return self.read().filter("slice = 0").drop("slice")

    def hot(self) -> DataFrame | None:
        """Return the hot-key rows with their `slice`, or None if there are none. Uses a non-bucketed file scan."""
        self.publish()
        version = self.latest()
        if self._folders([version]).keys() <= {"slice=0"}:
            return None
        return (
            self.spark.read.schema(f"{self.schema.toDDL()}, slice int")
            .parquet(version.path)
            .filter("slice > 0")
        )

    def _layout(self, version: Version) -> str:
        buckets = version.label.partition("-")[0]
        sort_cols = ", ".join(self.order[1:])
        return f"{super()._layout(version)} CLUSTERED BY ({self.by}) SORTED BY ({sort_cols}) INTO {buckets} BUCKETS"
