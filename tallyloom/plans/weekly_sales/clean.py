"""Clean layer that types and enriches the weekly sales export. All sales reports read from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, month, year

from tallyloom.functions.dates import parse_short_date, simple_week_number
from tallyloom.functions.numbers import to_money, row_ratio
from tallyloom.functions.text import decode
from tallyloom.sources.monthly import MonthlyPartitionedTable
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.stored import quarantine
from tallyloom.sources.tables import Source, read_table

UNKNOWN = "unknown"
# A segment code is a letter for the demographic followed by a digit for the age band.
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}

CLEAN_SCHEMA = """
    week_date date, week_number int, month_number int, calendar_year int, region string, platform string,
    segment string, age_band string, demographic string, customer_type string, transactions int,
    sales decimal(24,2), avg_transaction decimal(18,2)"""


def clean_sales(raw_df: DataFrame) -> DataFrame:
    """Drop rows with unparseable dates and add calendar columns and segment labels. Strings are not normalized."""
    # The explode blocks predicate pushdown, which would duplicate the date parsing in a filter at the scan.
    parsed_df = raw_df.withColumn(
        "week_date", explode(array(parse_short_date("week_date")))
    )
    return parsed_df.filter("week_date IS NOT NULL").select(
        "week_date",
        simple_week_number("week_date").alias("week_number"),
        month("week_date").alias("month_number"),
        year("week_date").alias("calendar_year"),
        "region",
        "platform",
        coalesce("segment", lit(UNKNOWN)).alias("segment"),
        decode("right(segment, 1)", AGE_BANDS, UNKNOWN).alias("age_band"),
        decode("left(segment, 1)", DEMOGRAPHICS, UNKNOWN).alias("demographic"),
        "customer_type",
        "transactions",
        to_money("sales").alias("sales"),
        row_ratio("sales", "transactions").alias("avg_transaction"),
    )


def load_clean_layer(
    spark: SparkSession,
    source: Source,
    layers_dir: str | None,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Load the clean sales rows, optionally filtered to the inclusive `date_range`.

    Reads the table persisted under `layers_dir` if given; otherwise derives the rows from the raw export.
    """
    if layers_dir:
        return get_clean_sales_table(spark, layers_dir).read(date_range)
    clean_df = clean_sales(read_table(spark, source, "weekly_sales"))
    return (
        clean_df.filter(col("week_date").between(*date_range))
        if date_range
        else clean_df
    )


def aggregate_weekly_totals(clean_df: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate outlet rows by week and `group_cols`, so that exploding them in reports is cheap."""
    grouped = clean_df.groupBy("week_date", *group_cols)
    return grouped.agg(
        F.sum("transactions").alias("transactions"),
        to_money("sum(sales)").alias("sales"),
    )


def get_clean_sales_table(
    spark: SparkSession, output_dir: str
) -> MonthlyPartitionedTable:
    path = f"{output_dir}/weekly_sales/clean_weekly_sales"
    return MonthlyPartitionedTable(
        spark, path, CLEAN_SCHEMA, "week_date", order=["week_date"]
    )


def quarantine_invalid_dates(raw_df: DataFrame, output_dir: str) -> None:
    """Write the rows that `clean_sales` drops to quarantine, unchanged."""
    invalid_df = raw_df.filter(parse_short_date("week_date").isNull())
    quarantine(invalid_df, f"{output_dir}/weekly_sales/rejected_weekly_sales")


def weekly_sales_clean_job(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the clean weekly sales table and its invalid-date quarantine, and return the clean rows."""
    output_dir = output_dir or new_scratch_path(spark, "weekly-sales")
    raw_df = read_table(spark, source, "weekly_sales")
    quarantine_invalid_dates(raw_df, output_dir)
    return get_clean_sales_table(spark, output_dir).replace(clean_sales(raw_df))
