"""Append-only billing ledger. Late-arriving plan changes produce adjusting entries for closed months."""

from calendar import monthrange
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tallyloom.plans.subscriptions.changes import read_plan_changes
from tallyloom.plans.subscriptions.payments import CUTOFF, compute_payments_due
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.tables import Source, read_table
from tallyloom.sources.warehouse import AppendableTable

LEDGER_SCHEMA = """
    customer_id bigint NOT NULL, payment_date date NOT NULL, entry_type string NOT NULL,
    plan_id int NOT NULL, amount decimal(6,2) NOT NULL"""
PAYMENT_COLUMNS = ["customer_id", "payment_date", "plan_id", "amount"]


def get_ledger_table(spark: SparkSession, output_dir: str) -> AppendableTable:
    return AppendableTable(
        spark,
        f"{output_dir}/subscriptions/billing_ledger",
        LEDGER_SCHEMA,
        load="run_date date",
    )


def get_reported_changes_table(spark: SparkSession, output_dir: str) -> AppendableTable:
    path = f"{output_dir}/subscriptions/reported_changes"
    return AppendableTable(spark, path, SCHEMAS["subscriptions"], load="run_date date")


def run_billing(
    spark: SparkSession,
    reported: Source,
    *,
    run_date: date,
    output_dir: str,
    last_day: date = CUTOFF,
) -> DataFrame:
    """Store the newly `reported` plan changes, then append this run's entries to the ledger and return them.

    Payments are due through `run_date`, capped at `last_day`, which must be the same across runs. Payments that have
    become due since the previous run are recorded as a 'charge'; those no longer due are recorded as a 'reversal'
    with the amount negated. Changes reported more than once are deduplicated.

    Runs must be in chronological order and are idempotent. A rerun or a retry after a failure keeps any data already
    written, so rows reported between attempts belong to the next run.
    """
    ledger = get_ledger_table(spark, output_dir)
    run_id = run_date.isoformat()
    completed_runs = ledger.loads()
    if run_id not in completed_runs and completed_runs and completed_runs[-1] > run_id:
        raise ValueError(
            f"The run of {completed_runs[-1]} is closed, so none can be added for {run_id}."
        )
    previous_run = max(
        (date.fromisoformat(load_id) for load_id in completed_runs if load_id < run_id),
        default=None,
    )

    stored_changes = get_reported_changes_table(spark, output_dir).append(
        read_plan_changes(spark, reported), run_id
    )
    entries = ledger.append(
        _compute_ledger_entries(stored_changes, previous_run, run_date, last_day),
        run_id,
    )
    return entries.filter(col("run_date") == run_date).select(
        "run_date", *ledger.schema.names
    )


def billing_ledger_job(
    spark: SparkSession,
    source: Source,
    *,
    first_run: date = date(2020, 1, 31),
    last_run: date = date(2021, 1, 31),
    days_late: int = 7,
    last_day: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run billing at each month end from `first_run` through `last_run` and return the full ledger.

    Each plan change is reported `days_late` days after it takes effect. Runs already in the ledger are not rewritten.
    """
    output_dir = output_dir or new_scratch_path(spark, "ledger")
    change_log = read_table(spark, source, "subscriptions")
    ledger = get_ledger_table(spark, output_dir)
    start_date = col("start_date")
    delay = timedelta(days_late)
    for previous_run, run_date in pairwise(
        [None, *_list_month_ends(first_run, last_run)]
    ):
        reported = change_log.filter(start_date <= run_date - delay).filter(
            start_date > previous_run - delay if previous_run else lit(True)
        )
        run_billing(
            spark,
            {"subscriptions": reported},
            run_date=run_date,
            output_dir=output_dir,
            last_day=last_day,
        )
    return ledger.read().select("run_date", *ledger.schema.names)


def _compute_ledger_entries(
    stored_changes: DataFrame, previous_run: date | None, run_date: date, last_day: date
) -> DataFrame:
    """Diff the payments due now against those due at the previous run.

    For customers with no new plan changes, only the days since the previous run are processed.
    """
    is_new = F.min("run_date") > previous_run if previous_run else lit(True)
    # An interrupted later run may already have stored its changes. Exclude them, as they belong to that run.
    changes = (
        stored_changes.filter(col("run_date") <= run_date)
        .repartition("customer_id")
        .groupBy("customer_id", "plan_id", "start_date")
        .agg(is_new.alias("is_new"))
        .withColumn("has_news", F.max("is_new").over(Window.partitionBy("customer_id")))
    )
    billed_through = previous_run and min(previous_run, last_day)
    due_payments = compute_payments_due(
        changes,
        min(run_date, last_day),
        after=when(~col("has_news"), lit(billed_through).cast("date")),
    )
    deltas = due_payments.select(*PAYMENT_COLUMNS, lit(1).alias("sign"))
    if billed_through:
        billed_payments = compute_payments_due(
            changes.filter("has_news AND NOT is_new"), billed_through
        ).select(*PAYMENT_COLUMNS, lit(-1))
        deltas = (
            deltas.union(billed_payments)
            .groupBy(PAYMENT_COLUMNS)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
    return deltas.withColumns(
        {
            "entry_type": expr("IF(sign > 0, 'charge', 'reversal')"),
            "amount": expr("amount * sign"),
        }
    )


def _list_month_ends(start: date, end: date) -> list[date]:
    months = (
        divmod(month_index, 12)
        for month_index in range(
            start.year * 12 + start.month - 1, end.year * 12 + end.month
        )
    )
    month_ends = (
        date(year, month + 1, monthrange(year, month + 1)[1]) for year, month in months
    )
    return [day for day in month_ends if day <= end]
