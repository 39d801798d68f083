"""Running and month-end account balances. Accounts start at 0 and may go negative."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyloom.functions.dates import month_start
from tallyloom.functions.numbers import percentage
from tallyloom.operators.running import with_running_totals
from tallyloom.plans.bank.movements import read_signed_transactions
from tallyloom.sources.tables import Source

# Transactions have no time of day, so type and amount break ties within a date.
TRANSACTION_ORDER = ("txn_date", "txn_type", "txn_amount")


def running_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each transaction with its sequence number within the account and the resulting balance."""
    amounts = {"txn_number": lit(1), "running_balance": col("signed_amount")}
    balances = with_running_totals(
        read_signed_transactions(spark, source),
        ["customer_id"],
        TRANSACTION_ORDER,
        amounts,
    )
    return balances.select(
        "customer_id", "txn_number", *TRANSACTION_ORDER, "running_balance"
    )


def monthly_closing_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's net change and closing balance for every month in which they had transactions."""
    running_window = Window.partitionBy("customer_id").orderBy("month")
    return (
        read_signed_transactions(spark, source)
        .groupBy("customer_id", month_start("txn_date").alias("month"))
        .agg(F.sum("signed_amount").alias("net_amount"))
        .withColumn("closing_balance", F.sum("net_amount").over(running_window))
    )


def balance_growth_share(
    spark: SparkSession, source: Source, *, growth_pct: int = 5
) -> DataFrame:
    """Return one row with the share of customers whose closing balance grew by more than `growth_pct` percent.

    Only customers active in multiple months are eligible. Their first and last closing balances are
    compared using last > first * (1 + growth_pct / 100), even for zero and negative balances.
    """
    grew_sql = f"max_by(closing_balance, month) * 100BD > min_by(closing_balance, month) * {100 + growth_pct}BD"
    return (
        monthly_closing_balances(spark, source)
        .groupBy("customer_id")
        .agg(expr("count(*) AS months"), expr(grew_sql).alias("grew"))
        .filter("months > 1")
        .agg(
            expr("count(*) AS eligible_customers"),
            expr("count_if(grew) AS grown_customers"),
            percentage("count_if(grew)", "count(*)").alias(
                f"pct_customers_grew_over_{growth_pct}"
            ),
        )
    )
