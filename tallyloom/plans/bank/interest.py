"""Interest on positive balances. No interest is earned or charged on negative balances."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyloom.functions.dates import month_start, monthly_dates
from tallyloom.functions.numbers import ratio
from tallyloom.plans.bank.balances import running_balances
from tallyloom.plans.bank.movements import (
    read_daily_net_changes,
    read_signed_transactions,
)
from tallyloom.sources.tables import Source

ANNUAL_RATE = Decimal("0.06")
DAYS_IN_YEAR = 365

# Folds over an account's `entries` in date order. Inactive days before an entry compound in one step, since
# a positive balance stays positive. An entry with a null amount closes the month and emits its statement.
# Appending to an array copies it, so statements are buffered in `filed` and flushed to `bundled` in batches.
STATEMENTS_SQL = """
    aggregate(
        entries,
        struct(0D AS balance, 0D AS interest, entries[0].day AS since, {none} AS filed, array({none}) AS bundled),
        (account, entry) -> struct(
            account.balance + {accrued} + coalesce(entry.amount, 0) AS balance,
            IF(entry.amount IS NULL, 0D, account.interest + {accrued}) AS interest,
            entry.day AS since,
            IF(entry.amount IS NULL,
               concat(IF({full}, {none}, account.filed),
                      array(struct(trunc(entry.day - 1, 'month') AS month,
                                   account.interest + {accrued} AS interest_earned,
                                   account.balance + {accrued} AS closing_balance))),
               account.filed) AS filed,
            IF(entry.amount IS NULL AND {full},
               array_append(account.bundled, account.filed), account.bundled) AS bundled),
        account -> concat(flatten(account.bundled), account.filed))"""
EMPTY_STATEMENTS_SQL = "CAST(array() AS array<struct<month: date, interest_earned: double, closing_balance: double>>)"


def monthly_interest(
    spark: SparkSession, source: Source, *, annual_rate: Decimal = ANNUAL_RATE
) -> DataFrame:
    """Compute monthly interest, assuming each post-transaction balance earns one day of interest.

    Interest is reported at the simple daily rate, with a running total, and at the daily rate that
    compounds to `annual_rate`. It is not credited to the balance; see `daily_compound_interest` for that.
    """

    def simple_interest(balance_sql: str):
        return ratio(expr(balance_sql) * annual_rate, lit(DAYS_IN_YEAR), precision=24)

    monthly_totals = (
        running_balances(spark, source)
        .groupBy(month_start("txn_date").alias("month"))
        .agg(expr("sum(greatest(running_balance, 0)) AS total_positive_balance"))
    )
    return monthly_totals.withColumns(
        {
            "interest_earned_simple": simple_interest("total_positive_balance"),
            "cumulative_interest": simple_interest(
                "sum(total_positive_balance * 1BD) OVER (ORDER BY month)"
            ),
            "compound_interest_earned": col("total_positive_balance")
            * math.expm1(_daily_log_growth(annual_rate)),
        }
    )


def daily_compound_interest(
    spark: SparkSession, source: Source, *, annual_rate: Decimal = ANNUAL_RATE
) -> DataFrame:
    """Compute each customer's monthly interest and closing balance with daily compounding.

    Accounts run from their first transaction to the last date in the data. Whether a day earns interest
    depends on all prior interest, so each account is processed sequentially, with one entry per active
    day and one per month end.
    """
    last_day = read_signed_transactions(spark, source).agg(F.max("txn_date")).scalar()
    accounts = (
        read_daily_net_changes(spark, source)
        .groupBy("customer_id")
        .agg(
            expr("collect_list(struct(txn_date AS day, net_amount AS amount)) AS days")
        )
        .withColumn("last_day", last_day)
        .withColumn(
            "months", monthly_dates(month_start("array_min(days.day)"), "last_day")
        )
    )
    # A closing entry is dated the day after the month ends; its null amount sorts before that day's transactions.
    closings_sql = "transform(months, m -> struct(least(add_months(m, 1), last_day + 1) AS day, bigint(NULL) AS amount))"
    growth_sql = f"expm1({_daily_log_growth(annual_rate)!r}D * datediff(entry.day, account.since))"
    accrued_sql = f"greatest(account.balance, 0) * {growth_sql}"
    statements_sql = STATEMENTS_SQL.format(
        accrued=accrued_sql, none=EMPTY_STATEMENTS_SQL, full="size(account.filed) = 64"
    )
    ledgers = accounts.selectExpr(
        "customer_id", f"sort_array(concat(days, {closings_sql})) AS entries"
    )
    return ledgers.selectExpr("customer_id", f"inline({statements_sql})")


def _daily_log_growth(annual_rate: Decimal) -> float:
    return math.log1p(annual_rate) / DAYS_IN_YEAR
