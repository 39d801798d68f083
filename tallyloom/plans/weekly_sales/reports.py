"""Weekly sales totals and shares. If `layers_dir` is given, each report reads the clean table stored there."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyloom.functions.dates import weekday_name
from tallyloom.functions.numbers import mean, to_money, percentage, ratio
from tallyloom.operators.breakdowns import percentage_of_group, stack_breakdowns
from tallyloom.plans.weekly_sales.clean import (
    UNKNOWN,
    load_clean_layer,
    aggregate_weekly_totals,
)
from tallyloom.sources.tables import Source

WEEKS_IN_YEAR = 53


def missing_week_numbers(
    spark: SparkSession, source: Source, *, layers_dir: str | None = None
) -> DataFrame:
    """Return the week numbers that have no sales records in any year."""
    all_weeks = spark.range(1, WEEKS_IN_YEAR + 1, numPartitions=1).selectExpr(
        "int(id) AS week_number"
    )
    reported_weeks = (
        load_clean_layer(spark, source, layers_dir).select("week_number").distinct()
    )
    return all_weeks.join(reported_weeks, "week_number", "left_anti")


def weekly_sales_totals(
    spark: SparkSession, source: Source, *, layers_dir: str | None = None
) -> DataFrame:
    """Sum transactions and sales by year, weekday, platform, region and month, and known retail customer group."""
    weekly_totals = aggregate_weekly_totals(
        load_clean_layer(spark, source, layers_dir),
        "region",
        "platform",
        "age_band",
        "demographic",
    )
    is_known_retail = (
        f"platform = 'Retail' AND '{UNKNOWN}' NOT IN (age_band, demographic)"
    )
    breakdowns = {
        "year": ["string(year(week_date))", "'all'"],
        "weekday": [weekday_name("week_date"), "'all'"],
        "platform": ["platform", "'all'"],
        "region_month": ["region", "string(month(week_date))"],
        "retail_group": [f"IF({is_known_retail}, age_band, NULL)", "demographic"],
    }
    keys = ["breakdown", "label", "sub_label"]
    return (
        stack_breakdowns(
            weekly_totals, keys, breakdowns, keep=["transactions", "sales"]
        )
        .filter("label IS NOT NULL")
        .groupBy(keys)
        .agg(
            F.sum("transactions").alias("total_transactions"),
            to_money("sum(sales)").alias("total_sales"),
        )
    )


def platform_share_by_month(
    spark: SparkSession,
    source: Source,
    *,
    platforms: tuple[str, ...] = ("Retail", "Online"),
    layers_dir: str | None = None,
) -> DataFrame:
    """Return each listed platform's percentage of monthly sales across all platforms, pivoted into columns."""
    shares = [
        percentage(
            F.sum(when(col("platform") == platform, col("sales")).otherwise(0)),
            "sum(sales)",
            1,
        )
        for platform in platforms
    ]
    by_month = load_clean_layer(spark, source, layers_dir).groupBy(
        "calendar_year", "month_number"
    )
    return by_month.agg(
        *(
            share.alias(f"{name.lower()}_pct")
            for name, share in zip(platforms, shares, strict=True)
        )
    )


def demographic_share_by_year(
    spark: SparkSession, source: Source, *, layers_dir: str | None = None
) -> DataFrame:
    """Return each demographic's annual sales and its percentage of that year's total."""
    return (
        load_clean_layer(spark, source, layers_dir)
        .groupBy("calendar_year", "demographic")
        .agg(to_money("sum(sales)").alias("total_sales"))
        .withColumn(
            "pct_of_sales", percentage_of_group("total_sales", ["calendar_year"], 1)
        )
    )


def average_transaction_size(
    spark: SparkSession, source: Source, *, layers_dir: str | None = None
) -> DataFrame:
    """Return sales per transaction by year and platform, plus the mean of row averages, which overweights small rows."""
    return (
        load_clean_layer(spark, source, layers_dir)
        .groupBy("calendar_year", "platform")
        .agg(
            mean("avg_transaction").alias("naive_avg_of_avg_transaction"),
            ratio("sum(sales)", "sum(transactions)").alias("correct_weighted_avg"),
        )
    )
