"""Sales impact analysis of a business change, by default the packaging change.

If `layers_dir` is given, each report reads the clean table stored there instead of the raw export.
"""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from tallyloom.functions.numbers import to_money, percentage
from tallyloom.operators.breakdowns import ensure_group, stack_breakdowns
from tallyloom.operators.impact import filter_event_window, compare_before_and_after
from tallyloom.plans.weekly_sales.clean import load_clean_layer, aggregate_weekly_totals
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Source

PACKAGING_CHANGE = date(2020, 6, 15)
DIMENSIONS = ("region", "platform", "age_band", "demographic", "customer_type")
DAYS_IN_YEAR = 365.25
# Prior standard deviation of the annual trend and seasonality coefficients, as a fraction of sales.
EXPECTED_SWING = 0.1


def weekly_sales_impact_job(
    spark: SparkSession,
    source: Source,
    *,
    event_date: date = PACKAGING_CHANGE,
    window_days: int = 84,
    layers_dir: str | None = None,
) -> DataFrame:
    """Compare sales before and after the event, overall and by each of five dimensions, in a single scan."""
    date_range = (
        event_date - timedelta(window_days),
        event_date + timedelta(window_days),
    )
    weekly_totals = aggregate_weekly_totals(
        load_clean_layer(spark, source, layers_dir, date_range), *DIMENSIONS
    )
    window_totals = filter_event_window(
        weekly_totals, "week_date", lit(event_date), lit(window_days)
    )
    keys = ["dimension", "dimension_value"]
    breakdowns = {dimension: [dimension] for dimension in DIMENSIONS} | {
        "total": ["'all'"]
    }
    stacked = stack_breakdowns(
        window_totals, keys, breakdowns, keep=["after_event", "sales"]
    )
    return compare_before_and_after(
        ensure_group(stacked, dimension="total", dimension_value="all"), keys, "sales"
    )


def event_impact_by_year(
    spark: SparkSession,
    source: Source,
    *,
    event_date: date = PACKAGING_CHANGE,
    windows: tuple[int, ...] = (28, 84),
    layers_dir: str | None = None,
) -> DataFrame:
    """Compare sales before and after the event's calendar date in each year, to separate impact from seasonality.

    `windows` are lengths in days, up to one year. A window that crosses a year boundary includes
    weeks from the adjacent year.
    """
    weekly_totals = (
        aggregate_weekly_totals(load_clean_layer(spark, source, layers_dir))
        .withColumn(
            "calendar_year",
            expr("explode(sequence(year(week_date) - 1, year(week_date) + 1))"),
        )
        .withColumn("window_days", explode(lit(list(windows))))
    )
    anniversary = add_months(
        lit(event_date), (col("calendar_year") - event_date.year) * 12
    )
    window_totals = filter_event_window(
        weekly_totals, "week_date", anniversary, col("window_days")
    )
    return compare_before_and_after(
        window_totals, ["calendar_year", "window_days"], "sales"
    )


def sales_counterfactual_forecast(
    spark: SparkSession,
    source: Source,
    *,
    event_date: date = PACKAGING_CHANGE,
    harmonics: int = 2,
    layers_dir: str | None = None,
) -> DataFrame:
    """Compare each region's weekly sales since the event with a forecast from its pre-event trend and seasonality.

    For each region, a linear trend plus `harmonics` pairs of annual Fourier terms is fitted to the pre-event weeks.
    Coefficients are regularized according to the noise, so a short history yields a forecast close to its mean. A
    region with no pre-event weeks gets no forecast. Every region has a row for each Monday through the last week in
    the data, with null sales and gap for missing weeks. `typical_error` is the residual standard deviation
    of the fit: a gap much larger than that is unlikely to be noise.
    """

    def forecast_region(pdf: pd.DataFrame) -> pd.DataFrame:
        years = pdf["years"].to_numpy()
        sales = pdf["actual_sales"].to_numpy(dtype=float)
        is_train = years < 0
        if not is_train.any():
            return pdf.assign(forecast=np.nan, error=np.nan)
        angles = 2 * np.pi * np.outer(years, np.arange(1, harmonics + 1))
        features = np.column_stack([years, np.sin(angles), np.cos(angles)])
        features -= features[is_train].mean(axis=0)
        x_train = features[is_train]
        intercept = sales[is_train].mean()
        prior_var = EXPECTED_SWING**2 * np.mean(sales[is_train] ** 2) or 1

        # Ridge regression with penalty = noise variance / prior variance. Each iteration re-estimates the noise.
        noise_var = sales[is_train].var()
        for _ in range(30):
            penalty = max(noise_var / prior_var, 1e-9) * np.eye(features.shape[1])
            solver = np.linalg.solve(x_train.T @ x_train + penalty, x_train.T)
            fitted = intercept + features @ solver @ (sales[is_train] - intercept)
            noise_var = np.sum((sales - fitted)[is_train] ** 2) / max(
                is_train.sum() - 1 - np.trace(solver @ x_train), 1e-9
            )
        return pdf.assign(
            forecast=fitted, error=np.sqrt(noise_var) if is_train.sum() > 1 else np.nan
        )[~is_train]

    # Aggregate outlets in Spark first, so each region's pandas group has one row per week.
    totals = aggregate_weekly_totals(
        load_clean_layer(spark, source, layers_dir), "region"
    )
    actuals = materialize(
        totals.selectExpr("region", "week_date", "sales AS actual_sales")
    )
    start = lit(event_date + timedelta(-event_date.weekday() % 7))
    end = col("last_week")
    mondays = explode(
        when(start <= end, sequence(start, end, expr("INTERVAL 7 DAYS")))
    ).alias("week_date")
    regions = (
        actuals.select("region")
        .distinct()
        .withColumn("last_week", actuals.agg(F.max("week_date")).scalar())
    )
    series = actuals.join(
        regions.select("region", mondays), ["region", "week_date"], "full"
    )
    series = series.withColumn(
        "years", datediff("week_date", lit(event_date)) / DAYS_IN_YEAR
    )
    fitted = series.groupBy("region").applyInPandas(
        forecast_region, f"{series.schema.toDDL()}, forecast double, error double"
    )
    gap = "actual_sales - forecast_sales"
    return fitted.withColumn("forecast_sales", to_money("forecast")).select(
        "region",
        "week_date",
        "actual_sales",
        "forecast_sales",
        to_money(gap).alias("gap"),
        percentage(gap, "forecast_sales").alias("gap_pct"),
        to_money(f"sum({gap}) OVER (PARTITION BY region ORDER BY week_date)").alias(
            "cumulative_gap"
        ),
        to_money("error").alias("typical_error"),
    )
