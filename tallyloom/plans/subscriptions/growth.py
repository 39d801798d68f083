"""Recurring revenue by month and survival analysis of paid subscriptions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lag,
    lead,
    product,
    row_number,
    struct,
    when,
)

from tallyloom.functions.dates import month_start, monthly_dates
from tallyloom.functions.numbers import to_money, percentage
from tallyloom.functions.text import decode
from tallyloom.plans.subscriptions.changes import (
    CHURN,
    PRO_ANNUAL,
    TRIAL,
    customer_history_window,
    read_plan_changes,
)
from tallyloom.plans.subscriptions.payments import PRICES
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.tables import Source
from tallyloom.sources.warehouse import CatalogTable

YEARLY_RATES = {
    plan: price * (1 if plan == PRO_ANNUAL else 12) for plan, price in PRICES.items()
}
# Conditions that classify the change in a customer's annual recurring revenue (ARR) between month ends.
REVENUE_MOVEMENT_CONDITIONS = {
    "new_revenue": "opening = 0",
    "expansion_revenue": "opening > 0 AND closing > opening",
    "contraction_revenue": "closing > 0 AND closing < opening",
    "churned_revenue": "closing = 0",
}


def compute_monthly_growth(changes: DataFrame) -> DataFrame:
    """Compute growth metrics from only the customer-months with a plan change; totals are running sums of deltas."""
    history_window = customer_history_window()
    annual_rate = decode("plan_id", YEARLY_RATES, 0)
    step = row_number().over(history_window)
    is_initial_trial = (step == 1) & (col("plan_id") == TRIAL)
    enriched_changes = changes.withColumns(
        {
            "step": step,
            "rate": annual_rate,
            "rate_before": lag(annual_rate, default=0).over(history_window),
            "trial": is_initial_trial,
            "converted": is_initial_trial
            & lead("plan_id").over(history_window).isin(*PRICES),
        }
    )
    monthly_deltas = (
        enriched_changes.groupBy(
            "customer_id", month_start("start_date").alias("month")
        )
        .agg(
            expr("min_by(rate_before, step) AS opening"),
            expr("max_by(rate, step) AS closing"),
            expr("bool_or(trial) AS trial"),
            expr("bool_or(converted) AS converted"),
        )
        .groupBy("month")
        .agg(
            *(
                expr(f"sum(IF({condition}, closing - opening, 0)) AS {name}")
                for name, condition in REVENUE_MOVEMENT_CONDITIONS.items()
            ),
            expr("count_if(opening = 0 AND closing > 0) AS won"),
            expr("count_if(opening > 0 AND closing = 0) AS lost"),
            expr("count_if(trial) AS trials"),
            expr("count_if(converted) AS conversions"),
        )
    )
    # The unpartitioned windows below are safe because there is only one row per month.
    gap_end_sql = "coalesce(add_months(lead(month) OVER (ORDER BY month), -1), month) AS quiet_until"
    expanded_months = monthly_deltas.selectExpr("*", gap_end_sql).withColumn(
        "listed", explode(monthly_dates("month", "quiet_until"))
    )
    gap_filled = expanded_months.selectExpr(
        "listed AS month",
        *(f"IF(listed = month, {c}, 0) AS {c}" for c in monthly_deltas.columns[1:]),
    )
    return gap_filled.withColumn(
        "paying_customers", expr("sum(won - lost) OVER (ORDER BY month)")
    ).select(
        "month",
        "paying_customers",
        to_money(
            f"sum({' + '.join(REVENUE_MOVEMENT_CONDITIONS)}) OVER (ORDER BY month)"
        ).alias("recurring_revenue"),
        *(to_money(name).alias(name) for name in REVENUE_MOVEMENT_CONDITIONS),
        percentage("lost", "paying_customers - won + lost", 1).alias("churn_pct"),
        percentage("conversions", "trials", 1).alias("trial_conversion_pct"),
    )


def recurring_revenue_job(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the monthly table of ARR, ARR movements, churn rate and trial conversion rate.

    ARR is measured at month end, so a plan that starts and ends within one month has no effect. A trial is
    attributed to its start month and counts as converted if the next plan is paid, regardless of when it starts.
    """
    table = CatalogTable(
        spark,
        f"{output_dir or new_scratch_path(spark, 'growth')}/subscriptions/monthly_growth",
    )
    return table.replace(compute_monthly_growth(read_plan_changes(spark, source)))


def subscriber_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Kaplan-Meier survival curves for paid subscriptions by starting plan, with durations in days.

    A subscription period (`spell`) runs from the first paid plan to the next churn, regardless of plan changes in
    between. Ongoing subscriptions are right-censored at the last date in the log and count as at risk until then.
    """
    changes = read_plan_changes(spark, source)
    preceding_window = customer_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    paid_start = when(col("plan_id").isin(*PRICES), struct("start_date", "plan_id"))
    duration_counts = (
        changes.withColumn(
            "spell", count_if(col("plan_id") == CHURN).over(preceding_window)
        )
        .groupBy("customer_id", "spell")
        .agg(
            F.min(paid_start).alias("began"),
            expr(f"max(start_date) FILTER (WHERE plan_id = {CHURN}) AS ended"),
        )
        .filter("began IS NOT NULL")
        .withColumn("last_day", changes.agg(F.max("start_date")).scalar())
        .groupBy(
            "began.plan_id",
            expr("datediff(coalesce(ended, last_day), began.start_date) AS days"),
        )
        .agg(
            expr("count(ended) AS churned"),
            expr("count_if(ended IS NULL) AS still_running"),
        )
    )
    at_risk = "sum(churned + still_running) OVER (PARTITION BY plan_id ORDER BY days DESC) AS at_risk"
    survival = product(expr("1 - churned / at_risk")).over(
        Window.partitionBy("plan_id").orderBy("days")
    )
    return duration_counts.selectExpr(
        "plan_id", "days", at_risk, "churned", "still_running"
    ).withColumn("survival", survival)
