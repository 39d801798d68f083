"""Subscription billing: derive individual payments from the plan change log."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    day,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    when,
)

from tallyloom.functions.dates import calendar_months_between
from tallyloom.functions.text import decode
from tallyloom.plans.subscriptions.changes import (
    BASIC_MONTHLY,
    PRO_ANNUAL,
    PRO_MONTHLY,
    read_plan_changes,
    plan_name,
    add_history_columns,
)
from tallyloom.sources.monthly import MonthlyPartitionedTable
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.tables import Source

# The price of each paid plan.
PRICES = {
    BASIC_MONTHLY: Decimal("9.90"),
    PRO_MONTHLY: Decimal("19.90"),
    PRO_ANNUAL: Decimal("199.00"),
}
CUTOFF = date(2020, 12, 31)

PAYMENTS_SCHEMA = """
    customer_id bigint NOT NULL, plan_id int NOT NULL, plan_name string NOT NULL,
    payment_date date NOT NULL, amount decimal(6,2) NOT NULL, payment_order int NOT NULL"""


def payment_schedule(
    changes: DataFrame,
    cutoff: date = CUTOFF,
    credit_monthly_upgrade: bool = False,
    drift: bool = False,
) -> DataFrame:
    """Return all payments through `cutoff`, numbered per customer.

    A monthly plan is billed on the day of the month on which it began, until the next plan change. The
    annual plan is billed once, with a credit for the month already paid if it directly follows the basic plan.

    `credit_monthly_upgrade` applies the same credit to the first pro monthly payment. With `drift`, a
    billing day clamped to the end of a short month carries over to later months, as in systems that add
    a month to the previous payment date.
    """
    row_number = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("payment_date")
    )
    return compute_payments_due(
        changes, cutoff, credit_monthly_upgrade, drift
    ).withColumn("payment_order", row_number)


def compute_payments_due(
    changes: DataFrame,
    cutoff: date,
    credit_monthly_upgrade: bool = False,
    drift: bool = False,
    after: Column | None = None,
) -> DataFrame:
    """Return the same payments as `payment_schedule`, without `payment_order`.

    Where the date `after` is not null, only later payments are returned. Unless `drift` is set, rows for earlier
    months are never generated.
    """
    after = lit(None).cast("date") if after is None else after
    paid_plans = add_history_columns(
        changes.filter(col("start_date") <= cutoff)
    ).filter(col("plan_id").isin(*PRICES))
    last_billable_day = expr(
        f"IF(plan_id = {PRO_ANNUAL}, start_date, coalesce(next_start - 1, DATE '{cutoff}'))"
    )
    # Drift depends on all earlier months, and may move the last month's payment into the billable period.
    first = (
        lit(0)
        if drift
        else greatest(calendar_months_between("start_date", after), lit(0))
    )
    last = calendar_months_between("start_date", last_billable_day)
    payments = paid_plans.withColumn(
        "months", explode(when(first <= last, sequence(first, last)))
    )
    payments = payments.withColumn("payment_date", add_months("start_date", "months"))
    if drift:
        running_window = Window.partitionBy("customer_id", "step").orderBy(
            "payment_date"
        )
        drift_days = day("payment_date") - F.min(day("payment_date")).over(
            running_window
        )
        payments = payments.withColumn(
            "payment_date", date_sub("payment_date", drift_days)
        )

    credited_plans = (
        [PRO_ANNUAL, PRO_MONTHLY] if credit_monthly_upgrade else [PRO_ANNUAL]
    )
    is_upgrade = expr(f"previous_plan = {BASIC_MONTHLY} AND payment_date = start_date")
    credit = when(
        is_upgrade & col("plan_id").isin(credited_plans), PRICES[BASIC_MONTHLY]
    ).otherwise(0)
    is_due = (col("payment_date") <= last_billable_day) & (
        after.isNull() | (col("payment_date") > after)
    )
    return payments.filter(is_due).select(
        "customer_id",
        "plan_id",
        plan_name().alias("plan_name"),
        "payment_date",
        (decode("plan_id", PRICES) - credit).alias("amount"),
    )


def get_payments_table(
    spark: SparkSession, output_dir: str, cutoff: date = CUTOFF
) -> MonthlyPartitionedTable:
    path = f"{output_dir}/subscriptions/payments_{cutoff.year}"
    return MonthlyPartitionedTable(
        spark,
        path,
        PAYMENTS_SCHEMA,
        "payment_date",
        order=["customer_id", "payment_date"],
    )


def subscription_payments_job(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    credit_monthly_upgrade: bool = False,
    drift: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the payments table with all payments through `cutoff` and return its rows."""
    schedule = payment_schedule(
        read_plan_changes(spark, source), cutoff, credit_monthly_upgrade, drift
    )
    return get_payments_table(
        spark, output_dir or new_scratch_path(spark, "payments"), cutoff
    ).replace(schedule)
