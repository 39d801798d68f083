"""Page flow analysis. Consecutive events on one page form a run, and a transition links each run to the next."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, row_number

from tallyloom.functions.dates import seconds_between
from tallyloom.functions.numbers import percentage, ratio
from tallyloom.plans.web.visit_log import VISIT_ORDER, transform_visits, store_visit_log
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.tables import Source

OFFSITE_PAGE_ID = -1
TRANSITION_KEYS = ["from_page_id", "to_page_id"]


def page_flow(spark: SparkSession, layers_dir: str) -> DataFrame:
    """Return the transition count, visit count, share and mean dwell time per page pair, from the stored visit log.

    Dwell time is measured on the origin page. Page -1 represents off-site, where every visit starts and ends; entries
    and exits have no dwell time. `share_pct` is relative to all transitions from the same page.
    """
    by_visit = transform_visits(spark, {}, layers_dir, _aggregate_visit_transitions)
    totals = by_visit.groupBy(TRANSITION_KEYS).agg(
        F.expr("sum(moves) AS moves"),
        F.expr("count(*) AS visits"),
        ratio("sum(seconds)", "sum(timed_moves)", scale=1).alias("avg_seconds"),
    )
    # Each window partition has only one row per destination page.
    share = percentage("moves", "sum(moves) OVER (PARTITION BY from_page_id)")
    return totals.select(
        *TRANSITION_KEYS, "moves", "visits", share.alias("share_pct"), "avg_seconds"
    )


def page_flow_job(
    spark: SparkSession,
    source: Source,
    *,
    buckets: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the web log bucketed by visit, then compute each page's entries, next pages, exits and dwell time."""
    output_dir = output_dir or new_scratch_path(spark, "page-flow")
    store_visit_log(spark, source, output_dir=output_dir, buckets=buckets)
    return page_flow(spark, output_dir)


def _aggregate_visit_transitions(log: DataFrame, in_one_task: bool) -> DataFrame:
    transitions = (
        _build_transitions(_collapse_consecutive_pages(log, "visit_id"))
        if in_one_task
        else _compute_transitions_across_slices(log)
    )
    return transitions.groupBy("visit_id", *TRANSITION_KEYS).agg(
        F.expr("count(*) AS moves"),
        F.expr("sum(seconds) AS seconds"),
        F.expr("count(seconds) AS timed_moves"),
    )


def _compute_transitions_across_slices(log: DataFrame) -> DataFrame:
    """Compute transitions within each slice of a long visit, then merge only the boundary runs across slices.

    A single slice cannot determine the page after its last run, or whether its first run began in the previous slice.
    """
    position = row_number().over(
        Window.partitionBy("visit_id", "slice").orderBy(*VISIT_ORDER)
    )
    runs = _collapse_consecutive_pages(log, "visit_id", "slice").withColumn(
        "place", position
    )
    runs = runs.withColumn("unsettled", F.expr("place = 1 OR next_page IS NULL"))
    visit_window = Window.partitionBy("visit_id").orderBy("slice", "place")
    boundaries = runs.filter("unsettled OR place = 2").withColumn(
        "previous_page", lag("page_id").over(visit_window)
    )
    merged = _add_next_page_columns(
        boundaries.filter("place > 1 OR page_id IS DISTINCT FROM previous_page"),
        visit_window,
    )
    return _build_transitions(
        runs.filter("NOT unsettled").unionByName(merged.filter("unsettled"))
    )


def _collapse_consecutive_pages(log: DataFrame, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*VISIT_ORDER)
    with_previous_page = log.withColumn("previous_page", lag("page_id").over(window))
    return _add_next_page_columns(
        with_previous_page.filter("page_id IS DISTINCT FROM previous_page"), window
    )


def _add_next_page_columns(runs: DataFrame, window: WindowSpec) -> DataFrame:
    lead_exprs = {"next_page": lead("page_id"), "next_time": lead("event_time")}
    return runs.withColumns(
        {name: expr.over(window) for name, expr in lead_exprs.items()}
    )


def _build_transitions(runs: DataFrame) -> DataFrame:
    """Return each run's outgoing transition, plus the entry transition into each visit's first run."""
    stack_sql = f"""stack(2, page_id, coalesce(next_page, {OFFSITE_PAGE_ID}), length, true,
                        {OFFSITE_PAGE_ID}L, page_id, NULL, previous_page IS NULL) AS ({", ".join(TRANSITION_KEYS)}, seconds, made)"""
    with_dwell_time = runs.withColumn(
        "length", seconds_between("event_time", "next_time")
    )
    return with_dwell_time.selectExpr("visit_id", stack_sql).filter("made")
