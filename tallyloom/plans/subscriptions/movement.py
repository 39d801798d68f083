"""Reports on subscriber plan transitions and plan mix."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    expr,
    last_day,
    sort_array,
    struct,
)

from tallyloom.functions.dates import month_start
from tallyloom.functions.numbers import percentage, ratio
from tallyloom.operators.breakdowns import percentage_of_group
from tallyloom.operators.levels import compute_monthly_running_totals
from tallyloom.plans.subscriptions.changes import (
    BASIC_MONTHLY,
    CHURN,
    PRO_ANNUAL,
    PRO_MONTHLY,
    TRIAL,
    read_plan_changes,
    plan_name,
    add_history_columns,
)
from tallyloom.sources.tables import Source

YEAR_END = date(2020, 12, 31)


def subscription_journeys(spark: SparkSession, source: Source) -> DataFrame:
    """Format each subscriber's plan history as a string, e.g. 'trial on 2020-03-02 -> churn on 2020-03-09'."""
    change_label = concat_ws(" on ", plan_name(), "start_date").alias("told")
    sorted_changes = sort_array(
        collect_list(struct("start_date", "plan_id", change_label))
    )
    journey = array_join(sorted_changes["told"], " -> ").alias("journey")
    return read_plan_changes(spark, source).groupBy("customer_id").agg(journey)


def subscription_churn_summary(
    spark: SparkSession, source: Source, *, year: int = 2020
) -> DataFrame:
    """Return one row of subscriber counts: total, ever churned, churned at step 2 and upgraded to annual in `year`."""
    subscriber_flags = (
        add_history_columns(read_plan_changes(spark, source))
        .groupBy("customer_id")
        .agg(
            expr(f"bool_or(plan_id = {CHURN}) AS churned"),
            expr(f"bool_or(plan_id = {CHURN} AND step = 2) AS left_at_once"),
            expr(
                f"bool_or(plan_id = {PRO_ANNUAL} AND year(start_date) = {year}) AS went_annual"
            ),
        )
    )
    return subscriber_flags.agg(
        expr("count(*) AS total_customers"),
        expr("count_if(churned) AS churned_customers"),
        percentage("count_if(churned)", "count(*)", 1).alias("churn_pct"),
        expr("count_if(left_at_once) AS churned_after_trial"),
        percentage("count_if(left_at_once)", "count(*)", 0).alias(
            "churned_after_trial_pct"
        ),
        expr(f"count_if(went_annual) AS upgraded_to_annual_{year}"),
    )


def plan_after_trial(spark: SparkSession, source: Source) -> DataFrame:
    """Count subscribers by their second plan, with each count as a percentage of all subscribers."""
    # Keep one row per subscriber: their second change, or their only one, which counts only toward the denominator.
    second_or_only_changes = add_history_columns(
        read_plan_changes(spark, source)
    ).filter("step = 2 OR (step = 1 AND next_start IS NULL)")
    counts = second_or_only_changes.groupBy(
        expr("IF(step = 2, plan_id, NULL) AS plan_id")
    ).agg(expr("count(*) AS customer_count"))
    return _add_plan_names_and_shares(counts, []).filter("plan_id IS NOT NULL")


def plan_mix_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count subscribers per plan at the end of each month the log spans, treating churn as its own plan."""
    # Each change emits a +1 delta for the new plan and a -1 delta for the previous plan.
    delta_expr = expr(
        "stack(2, plan_id, 1, previous_plan, -1) AS (plan_id, customer_count)"
    )
    deltas = add_history_columns(read_plan_changes(spark, source)).select(
        month_start("start_date").alias("month"), delta_expr
    )
    plan_mix = compute_monthly_running_totals(
        deltas.filter("plan_id IS NOT NULL"), ["plan_id"], ["customer_count"]
    )
    month_end_counts = plan_mix.filter("customer_count > 0").withColumn(
        "as_of", last_day("month")
    )
    return _add_plan_names_and_shares(month_end_counts, ["as_of"])


def plan_mix_on_date(
    spark: SparkSession, source: Source, *, as_of: date = YEAR_END
) -> DataFrame:
    """Count subscribers per plan at the end of the `as_of` date."""
    current_plans = (
        read_plan_changes(spark, source)
        .filter(col("start_date") <= as_of)
        .groupBy("customer_id")
        .agg(expr("max(struct(start_date, plan_id)).plan_id AS plan_id"))
    )
    return _add_plan_names_and_shares(
        current_plans.groupBy("plan_id").agg(expr("count(*) AS customer_count")), []
    )


def days_to_annual_plan(
    spark: SparkSession, source: Source, *, bucket_days: int = 30
) -> DataFrame:
    """Return a histogram of days from signup to starting the annual plan, with per-bucket and overall averages."""
    buckets = (
        add_history_columns(read_plan_changes(spark, source))
        .filter(f"plan_id = {PRO_ANNUAL}")
        .selectExpr("datediff(start_date, first_seen) AS days")
        .groupBy(expr(f"days - days % {bucket_days} AS period_start_day"))
        .agg(expr("count(*) AS customer_count"), expr("sum(days) AS days"))
    )
    return buckets.select(
        "period_start_day",
        expr(f"period_start_day + {bucket_days} AS period_end_day"),
        "customer_count",
        ratio("days", "customer_count", 1).alias("avg_days_in_period"),
        ratio("sum(days) OVER ()", "sum(customer_count) OVER ()", 1).alias(
            "avg_days_to_annual"
        ),
    )


def plan_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count plan changes by month, previous plan and new plan. `from_plan` is 'none' for a subscriber's first plan."""
    return (
        add_history_columns(read_plan_changes(spark, source))
        .groupBy(month_start("start_date").alias("month"), "previous_plan", "plan_id")
        .count()
        .select(
            "month",
            plan_name("previous_plan", "none").alias("from_plan"),
            plan_name().alias("to_plan"),
            expr("count AS change_count"),
        )
    )


def trial_starts_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count trial starts per month."""
    trials = read_plan_changes(spark, source).filter(f"plan_id = {TRIAL}")
    return trials.groupBy(month_start("start_date").alias("month")).agg(
        expr("count(*) AS trial_starts")
    )


def plan_starts_after_date(
    spark: SparkSession, source: Source, *, after: date = YEAR_END
) -> DataFrame:
    """Count the starts of each plan strictly after the given date."""
    counts = (
        read_plan_changes(spark, source)
        .filter(col("start_date") > after)
        .groupBy("plan_id")
        .count()
    )
    return counts.select(
        "plan_id", plan_name().alias("plan_name"), expr("count AS event_count")
    )


def plan_downgrades(
    spark: SparkSession, source: Source, *, year: int = 2020
) -> DataFrame:
    """Return one row counting direct pro monthly to basic monthly downgrades in `year` and the subscribers involved."""
    return (
        add_history_columns(read_plan_changes(spark, source))
        .filter(
            f"previous_plan = {PRO_MONTHLY} AND plan_id = {BASIC_MONTHLY} AND year(start_date) = {year}"
        )
        .selectExpr(
            "count(*) AS downgrades", "count(DISTINCT customer_id) AS customers"
        )
    )


def _add_plan_names_and_shares(counts: DataFrame, group_keys: list[str]) -> DataFrame:
    share = percentage_of_group("customer_count", group_keys, 1).alias("pct")
    return counts.select(
        *group_keys, "plan_id", plan_name().alias("plan_name"), "customer_count", share
    )
