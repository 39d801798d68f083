"""The web log bucketed by visit. It is shuffled once on write, so visit reports do not have to shuffle it again."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.web.events import read_events
from tallyloom.sources.bucketed import BucketedTable
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.tables import Source

VISIT_ORDER = ("sequence_number", "event_time", "page_id")


def get_visit_log_table(
    spark: SparkSession, output_dir: str, buckets: int | None = None
) -> BucketedTable:
    return BucketedTable(
        spark,
        f"{output_dir}/web/visit_log",
        SCHEMAS["web_events"],
        "visit_id",
        VISIT_ORDER,
        buckets,
    )


def store_visit_log(
    spark: SparkSession, source: Source, *, output_dir: str, buckets: int | None = None
) -> DataFrame:
    """Overwrite the visit log table, bucketed by visit and sorted in event order, and return its rows."""
    return get_visit_log_table(spark, output_dir, buckets).replace(
        read_events(spark, source)
    )


def transform_visits(
    spark: SparkSession,
    source: Source,
    layers_dir: str | None,
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply `transform` to all visits, reading the bucketed log in `layers_dir` if given and the raw log otherwise.

    `transform` receives the events of a set of complete visits, and a flag indicating whether each visit's events
    are already co-located in one task.
    """
    if not layers_dir:
        return transform(read_events(spark, source), False)
    table = get_visit_log_table(spark, layers_dir)
    result = transform(table.ordinary(), True)
    hot_events = table.hot()
    return result.unionByName(transform(hot_events, False)) if hot_events else result
