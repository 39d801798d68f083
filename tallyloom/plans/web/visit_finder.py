"""Find the visits affected by new rows, and all events of those visits.

A visit lasts a day or two and its rows arrive within weeks, so it spans only a few partitions of the published log,
however much history the log holds. An index maps visits to those partitions so that the rest can be pruned.
"""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyloom.operators.skew import join_dimension
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import AppendableTable

INDEX_SCHEMA = "visit_id string, cookie_id string, log_partition string"
LOG_PARTITION = "concat_ws('/', load, month)"


def materialize_distinct_visit_ids(dfs: Sequence[DataFrame]) -> DataFrame:
    """Return the distinct `visit_id` values across `dfs`, materialized so that joins have size statistics."""
    return materialize(
        reduce(DataFrame.union, (df.select("visit_id") for df in dfs)).distinct()
    )


class VisitFinder:
    """Looks up visits in any web log using a full scan."""

    def __init__(self, log: DataFrame):
        self.log = log

    def with_cookies(self, users: DataFrame) -> DataFrame:
        """Return rows identifying every visit that contains one of the users' cookies."""
        return _semi_join(self.log, users, "cookie_id")

    def on_pages(self, pages: DataFrame) -> DataFrame:
        """Return rows identifying every visit with an event on one of `pages`. Skip the scan if `pages` is empty."""
        return (
            self.log.limit(0)
            if pages.isEmpty()
            else _semi_join(self.log, pages, "page_id")
        )

    def events_of(self, visits: DataFrame) -> DataFrame:
        """Return all events that belong to the given visits."""
        return _semi_join(self.log, visits, "visit_id")


class IndexedVisitFinder(VisitFinder):
    """Looks up visits in a published log using the index table `<log name>_by_visit`.

    The index has one row per visit, cookie and log partition. It is updated incrementally on first use, from only the
    unindexed loads, and rebuilt if the log was overwritten. Writers of the log do not need to maintain it.
    """

    def __init__(self, table: AppendableTable):
        super().__init__(table.read())
        self.table = table

    def with_cookies(self, users: DataFrame) -> DataFrame:
        return _semi_join(self.index, users, "cookie_id")

    def events_of(self, visits: DataFrame) -> DataFrame:
        # Safe to collect: at most one row per log partition, all of which the catalog lists anyway.
        partitions = (
            _semi_join(self.index, visits, "visit_id")
            .select("log_partition")
            .distinct()
            .collect()
        )
        return _semi_join(
            self.log.filter(expr(LOG_PARTITION).isin([name for (name,) in partitions])),
            visits,
            "visit_id",
        )

    @cached_property
    def index(self) -> DataFrame:
        path = f"{self.table.path}_by_visit"
        index = AppendableTable(
            self.table.spark,
            path,
            INDEX_SCHEMA,
            load="log_write int",
            order=["visit_id"],
        )
        # Track write numbers: an overwritten log may reuse a load name, but never a write number.
        indexed_writes = set(map(int, index.loads()))
        for write in self.table.writes():
            if write.number not in indexed_writes:
                events = self.log.filter(col("load") == write.label)
                entries = events.selectExpr(
                    "visit_id", "cookie_id", f"{LOG_PARTITION} AS log_partition"
                ).distinct()
                write_index = index.replace if write.whole else index.append
                write_index(entries, str(write.number))
        return index.read()


def _semi_join(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    return join_dimension(df, keys_df.select(join_key), join_key, "left_semi")
