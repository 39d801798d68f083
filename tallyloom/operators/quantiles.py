"""Percentiles and quantile scores computed without moving a whole distribution into a single task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from tallyloom.operators.running import with_row_numbers, with_running_totals
from tallyloom.operators.skew import join_dimension
from tallyloom.sources.scratch import materialize


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    frequency_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles per group from value frequencies.

    Keys and values must not be null. The histogram is read more than once, so materialize it first.
    """
    cumulative = with_running_totals(
        histogram, keys, [value_col], {"_through": col(frequency_col)}
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum(frequency_col).alias("_size"))

    def percentile(fraction: float) -> Column:
        position = (col("_size") - 1) * fraction
        lower = F.min(when(col("_through") > floor(position), col(value_col)))
        upper = F.min(when(col("_through") > ceil(position), col(value_col)))
        return lower + (upper - lower) * F.max(position % 1)

    grouped = join_dimension(
        cumulative, group_sizes, keys, sample_from=histogram
    ).groupBy(*keys)
    return grouped.agg(
        *(percentile(fraction).alias(name) for name, fraction in fractions.items())
    )


def with_ntiles(
    df: DataFrame, tie_key: str, measures: Mapping[str, Column], num_tiles: int = 4
) -> DataFrame:
    """Add a global `ntile` column for each non-null measure, breaking ties by the unique `tie_key`.

    All measures share one distributed sort. Only the first row of each tile is collected to the
    driver, and every row is scored against those boundaries.
    """
    df = materialize(df)
    row_count = df.count()
    tile_size, remainder = divmod(row_count, num_tiles)
    first_ranks = [
        tile * tile_size + min(tile, remainder) + 1 for tile in range(1, num_tiles)
    ]

    unpivoted = df.select(
        posexplode(array(*measures.values())).alias("measure", "value"), tie_key
    )
    numbered = with_row_numbers(unpivoted, ["measure", "value", tie_key], "number")
    bounds = numbered.filter(
        (col("number") - col("measure").cast("bigint") * row_count).isin(first_ranks)
    ).collect()

    def score(index: int, measure: Column) -> Column:
        return _one_plus_count(
            (measure > bound.value)
            | ((measure == bound.value) & (col(tie_key) >= bound[tie_key]))
            for bound in bounds
            if bound.measure == index
        )

    return df.withColumns(
        {
            name: score(index, measure)
            for index, (name, measure) in enumerate(measures.items())
        }
    )


def with_approximate_ntiles(
    df: DataFrame,
    measures: Mapping[str, Column],
    num_tiles: int = 4,
    accuracy: int = 10_000,
) -> DataFrame:
    """Score each measure from 1 to `num_tiles` using approximate quantiles. Equal values get the same score."""
    df = materialize(df)
    fractions = [tile / num_tiles for tile in range(1, num_tiles)]
    quantiles = [
        percentile_approx(measure, fractions, accuracy).alias(name)
        for name, measure in measures.items()
    ]
    bounds = df.agg(*quantiles).first()
    return df.withColumns(
        {
            name: _one_plus_count(measure > bound for bound in bounds[name] or ())
            for name, measure in measures.items()
        }
    )


def _one_plus_count(conditions: Iterable[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(1))
