"""Storage capacity planning. The bank allocates 1 GB of cloud storage per unit of positive balance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit

from tallyloom.functions.dates import month_start
from tallyloom.functions.numbers import ratio
from tallyloom.operators.levels import compute_monthly_running_totals
from tallyloom.plans.bank.balances import running_balances
from tallyloom.plans.bank.movements import read_signed_transactions
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Source, publish_view

ALLOCATION_OPTIONS = (
    "option_1_prev_month_end",
    "option_2_avg_30d",
    "option_3_realtime",
)
TRAILING_DAYS = 30


def bank_allocation_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly storage required by each of three policies, or null where a policy has no data.

    Option 1 allocates the previous month's closing balance, option 2 the average of the month's
    post-transaction balances, and option 3 the sum of those balances. Each includes only the
    customers who were active in the month it measures.
    """
    monthly_balances = (
        running_balances(spark, source)
        .groupBy("customer_id", month_start("txn_date").alias("month"))
        .agg(
            expr("greatest(max_by(running_balance, txn_number), 0) AS closing"),
            expr("greatest(avg(running_balance), 0) AS average"),
            expr("sum(greatest(running_balance, 0)) AS realtime"),
        )
    )
    allocations_sql = "stack(2, add_months(month, 1), closing, NULL, NULL, month, NULL, average, realtime)"
    by_month = monthly_balances.select(
        expr(allocations_sql).alias("month", *ALLOCATION_OPTIONS)
    ).groupBy("month")
    return by_month.agg(*(F.sum(option).alias(option) for option in ALLOCATION_OPTIONS))


def bank_allocation_job(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the three storage policies over the months that all of them cover.

    Also publishes each policy's full series as the views `bank_allocation_option_1` to `_3`.
    """
    series = materialize(bank_allocation_series(spark, source))
    for number, option in enumerate(ALLOCATION_OPTIONS, start=1):
        option_series = series.selectExpr(
            "month", f"{option} AS total_data_required_gb"
        ).dropna()
        publish_view(option_series, f"bank_allocation_option_{number}")
    return series.dropna()


def trailing_30_day_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the storage required per month, based on average end-of-day balances over the preceding 30 days.

    Avoids generating daily rows. A transaction affects part of the next month's 30-day window, all or
    nearly all of the following month's (February is short), and all 30 days of every later window.
    It therefore contributes just three monthly deltas to the customer's 30-day balance sum.
    """

    def days_held(month_offset: int) -> str:
        days_before_sql = (
            f"datediff(add_months(trunc(txn_date, 'month'), {month_offset}), txn_date)"
        )
        return f"greatest(least({days_before_sql}, {TRAILING_DAYS}), 0)"

    deltas = [
        expr(f"sum(signed_amount * ({days_held(offset)} - {days_held(offset - 1)}))")
        for offset in (1, 2, 3)
    ]
    running_window = (
        Window.partitionBy("customer_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    changes = (
        read_signed_transactions(spark, source)
        .groupBy("customer_id", month_start("txn_date").alias("active_month"))
        .agg(array(*deltas).alias("steps"))
        .selectExpr("customer_id", "active_month", "posexplode(steps) AS (index, step)")
        .selectExpr(
            "customer_id", "add_months(active_month, index + 1) AS month", "step"
        )
        .withColumn("total", F.sum("step").over(running_window))
        .selectExpr(
            "month",
            "int(total > 0) - int(total - step > 0) AS customers_allocated",
            "greatest(total, 0) - greatest(total - step, 0) AS balance_days",
        )
    )
    mean_balances = ratio("balance_days", lit(TRAILING_DAYS), precision=24)
    return (
        compute_monthly_running_totals(
            changes, [], ["customers_allocated", "balance_days"]
        )
        # Stop at the month after the last transaction; the final two deltas fall beyond it.
        .filter("month <= add_months(last_month, -2)").select(
            "month",
            "customers_allocated",
            mean_balances.alias("total_data_required_gb"),
        )
    )
