"""Range joins between timestamps and periods. A period is a row with inclusive `start_date` and `end_date`.

A pure range join compares every timestamp with every period. To avoid that, time is binned into blocks of 2 ** level
seconds for every even level. Each period is indexed at the lowest level whose blocks are longer than the period, so it
overlaps at most two blocks, even if open-ended. Each timestamp probes its own block at every level in use, which turns
the range join into an equi-join.

The functions that return SQL are also used by views, which must express the same join as SQL text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    struct,
)

from tallyloom.functions.dates import month_start
from tallyloom.operators.running import with_running_totals
from tallyloom.operators.skew import can_broadcast, join_dimension
from tallyloom.sources.scratch import materialize

ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"
# A single block at this level covers the entire timeline, with the Unix epoch at its midpoint.
MAX_LEVEL = 46


def second_sql(time_expr: str, if_null: int = 0) -> str:
    """Return SQL for the whole seconds from the start of the timeline to a date or `timestamp_ntz`."""
    epoch_seconds = f"CAST(CAST({time_expr} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01' AS bigint)"
    return f"coalesce({epoch_seconds} + {1 << (MAX_LEVEL - 1)}L, {if_null}L)"


def block_sql(second_expr: str, level: str | int) -> str:
    """Return SQL for the ID of the block containing a given second. IDs are unique across levels."""
    return f"shiftright({second_expr}, {level}) * 64 + {level}"


def containment_sql(time_expr: str) -> str:
    """Return SQL testing whether a period contains `time_expr`. Null bounds are unbounded; a null time sorts first."""
    return f"(start_date IS NULL OR {time_expr} >= start_date) AND ({time_expr} > end_date) IS NOT TRUE"


FIRST_SECOND = second_sql("start_date")
LAST_SECOND = second_sql("end_date", (1 << MAX_LEVEL) - 1)
LEVEL_SQL = f"int((length(bin({LAST_SECOND} - {FIRST_SECOND})) + 1) div 2 * 2)"
BLOCKS_SQL = f"array_distinct(array({block_sql(FIRST_SECOND, '_level')}, {block_sql(LAST_SECOND, '_level')}))"


def join_periods(
    facts: DataFrame,
    periods: DataFrame,
    time_col: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Left join each fact to every period that contains its `time_col`.

    Gaps between periods are added as periods with null attributes. Every fact therefore has a match, so its probes of
    multiple blocks need no regrouping. `facts` may be a streaming DataFrame. `sample_from` is a cheaper DataFrame with
    the same timestamps, sampled to detect skewed blocks.
    """
    gaps = _segment_timeline(periods).filter("depth = 0").drop("depth")
    return _join_blocks(
        facts,
        _normalize_periods(periods).unionByName(gaps, allowMissingColumns=True),
        time_col,
        sample_from,
    )


def with_period_flag(
    facts: DataFrame, periods: DataFrame, time_col: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether any period contains `time_col`. No fact is dropped or duplicated."""
    return _join_blocks(
        facts,
        _segment_timeline(periods).withColumn(flag_col, col("depth") > 0).drop("depth"),
        time_col,
    )


def join_effective_period(
    daily_df: DataFrame,
    periods: DataFrame,
    key: str,
    date_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Add the `attributes` of the period in effect for each key and date, or nulls if there is none.

    `daily_df` has one row per key and date. When periods overlap, the latest start date takes precedence, then
    the highest attribute values. Periods may be open-ended because they are exploded only to the
    months present in `daily_df`. `daily_df` is read twice, so materialize it first if it is expensive.

    Periods are clipped to each month and deduplicated by date range using the same precedence. Regardless of how
    many periods a key has, at most 496 are compared with the 31 days of a month.
    """
    keyed_days = daily_df.select(
        key, month_start(date_col).alias("_month"), struct("*").alias("_day")
    )
    start_sql = "greatest(start_date, _month) AS first"
    end_sql = "least(end_date, last_day(_month)) AS last"
    clipped_periods = (
        periods.filter("start_date <= end_date")
        .withColumn("_months", keyed_days.agg(collect_set("_month")).scalar())
        .selectExpr(
            "*",
            "explode(filter(_months, m -> m BETWEEN trunc(start_date, 'month') AND end_date)) AS _month",
        )
        .groupBy(key, "_month", expr(start_sql), expr(end_sql))
        .agg(F.max(struct("start_date", *attributes)).alias("period"))
        .select(key, "_month", struct("period", "first", "last").alias("_stretch"))
    )
    monthly_df = (
        keyed_days.unionByName(clipped_periods, allowMissingColumns=True)
        .groupBy(key, "_month")
        .agg(
            collect_list("_day").alias("_days"),
            collect_list("_stretch").alias("_stretches"),
        )
    )
    effective_period = f"array_max(filter(_stretches, s -> d.{date_col} BETWEEN s.first AND s.last)).period"
    fields = [
        *(f"d.{name} AS {name}" for name in daily_df.columns),
        f"{effective_period} AS _period",
    ]
    resolved_df = monthly_df.selectExpr(
        f"inline(transform(_days, d -> struct({', '.join(fields)})))"
    )
    return resolved_df.select(
        *daily_df.columns, *(f"_period.{name}" for name in attributes)
    )


def find_overlapping_periods(periods: DataFrame, id_column: str) -> DataFrame:
    """Return the IDs of periods that overlap at least one other period."""
    period_cols = [id_column, "start_date", "end_date"]
    bounds = _normalize_periods(periods).selectExpr(
        *period_cols,
        "0 AS _all",
        "stack(2, start_date, 0, end_date, 1) AS (_at, _ends)",
    )
    counters = {"_started": 1 - col("_ends"), "_ended": col("_ends")}
    running_counts = with_running_totals(bounds, ["_all"], ["_at", "_ends"], counters)
    # A period overlaps every period that starts by its end (including itself), minus those that end before it starts.
    overlap_counts = running_counts.groupBy(period_cols).agg(
        expr("max(_started) - min(_ended) AS _met")
    )
    return overlap_counts.filter("_met > 1").select(id_column).distinct()


def explode_to_blocks(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per `_block` it overlaps at its `_level` (at most two)."""
    return periods.withColumn("_level", expr(LEVEL_SQL)).withColumn(
        "_block", explode(expr(BLOCKS_SQL))
    )


def _normalize_periods(periods: DataFrame) -> DataFrame:
    bounds = {
        name: col(name).cast("timestamp_ntz") for name in ("start_date", "end_date")
    }
    return periods.filter("start_date <= end_date").withColumns(bounds)


def _single_partition_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to one partition so it can be sorted and grouped without a shuffle."""
    return df.coalesce(1) if can_broadcast(df) else df


def _segment_timeline(periods: DataFrame) -> DataFrame:
    """Split the entire timeline at period boundaries. `depth` is the number of periods covering each segment."""
    deltas = _normalize_periods(periods).selectExpr(
        f"stack(2, start_date, 1, end_date + {ONE_MICROSECOND}, -1) AS (at, step)"
    )
    timeline_start = periods.sparkSession.range(0, 1, 1, 1).selectExpr("NULL", "0")
    bounds = _single_partition_if_small(deltas.union(timeline_start)).withColumn(
        "timeline", lit(0)
    )
    depths = with_running_totals(
        bounds, ["timeline"], ["at"], {"depth": col("step"), "number": lit(1)}
    )
    # Each boundary starts one segment and ends the previous one.
    stack_sql = f"stack(2, number, at, NULL, depth, number - 1, NULL, at - {ONE_MICROSECOND}, NULL)"
    endpoints = depths.selectExpr(
        "timeline", f"{stack_sql} AS (piece, start_date, end_date, depth)"
    ).filter("piece > 0")
    columns = ["start_date", "end_date", "depth"]
    segments = endpoints.groupBy("timeline", "piece").agg(
        *(F.max(name).alias(name) for name in columns)
    )
    return segments.filter("(start_date > end_date) IS NOT TRUE").select(columns)


def _join_blocks(
    facts: DataFrame,
    periods: DataFrame,
    time_col: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    period_blocks = materialize(explode_to_blocks(periods))
    levels = (
        _single_partition_if_small(period_blocks).agg(collect_set("_level")).first()[0]
    )
    blocks = explode(array(*(expr(block_sql("_second", level)) for level in levels)))
    probe_df, sample_df = (
        df.withColumn("_second", expr(second_sql(time_col))).withColumn(
            "_block", blocks
        )
        for df in (facts, sample_from or facts)
    )
    joined_df = join_dimension(
        probe_df,
        period_blocks,
        "_block",
        "inner",
        expr(containment_sql(time_col)),
        sample_df,
    )
    return joined_df.drop("_second", "_block", "_level", "start_date", "end_date")
