"""Churn prediction for paying subscribers."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tallyloom.operators.propensity import fit_logistic_regression, evaluate_predictions
from tallyloom.plans.subscriptions.changes import (
    BASIC_MONTHLY,
    CHURN,
    PRO_ANNUAL,
    PRO_MONTHLY,
    read_plan_changes,
    add_history_columns,
)
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Source

log = logging.getLogger(__name__)

FEATURES = (
    f"plan_id = {BASIC_MONTHLY}",
    f"plan_id = {PRO_ANNUAL}",
    "days_on_plan DIV 7",
    f"previous_plan <=> {CHURN}",
)


def build_subscriber_snapshots(
    changes: DataFrame, end_date: date, horizon_days: int, every_days: int | None = None
) -> DataFrame:
    """Return one row per snapshot `day` and paying subscriber, labeled `churned` if they churn within the horizon.

    Snapshots are taken on `end_date` and, if `every_days` is set, at that interval going back from it.
    """
    interval_days = every_days or 1
    end_date_sql = f"DATE '{end_date}'"
    min_steps_back = f"greatest(floor(datediff({end_date_sql}, next_start) / {interval_days}) + 1, 0)"
    max_steps_back = (
        f"datediff({end_date_sql}, start_date) div {interval_days}"
        if every_days
        else "0"
    )
    descending_window = Window.partitionBy("customer_id").orderBy(
        desc("start_date"), desc("plan_id")
    )
    next_churn = F.min(expr(f"IF(plan_id = {CHURN}, start_date, NULL)")).over(
        descending_window
    )
    return (
        add_history_columns(changes)
        .withColumn("next_churn", next_churn)
        .filter(col("plan_id").isin(BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL))
        .filter(
            f"start_date <= {end_date_sql} AND {min_steps_back} <= {max_steps_back}"
        )
        .selectExpr(
            "*", f"explode(sequence({min_steps_back}, {max_steps_back})) AS steps_back"
        )
        .selectExpr(
            f"date_sub({end_date_sql}, int(steps_back * {interval_days})) AS day",
            "customer_id",
            "plan_id",
            "previous_plan",
            "datediff(day, start_date) AS days_on_plan",
            f"IF(datediff(next_churn, day) <= {horizon_days}, 1, 0) AS churned",
        )
    )


def subscriber_churn_risk(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = date(2020, 12, 31),
    horizon_days: int = 90,
    snapshot_days: int = 30,
) -> DataFrame:
    """Return the churn probability and actual outcome within the horizon for each paying subscriber as of `cutoff`.

    The model is trained on snapshots of paying subscribers taken every `snapshot_days` days over the full
    history. The last snapshot is a full horizon before the cutoff to prevent data leakage. Evaluation
    metrics for the period after the cutoff are logged.
    """
    changes = read_plan_changes(spark, source)
    changes_to_cutoff = changes.filter(col("start_date") <= cutoff)
    training_data = build_subscriber_snapshots(
        changes_to_cutoff, cutoff - timedelta(horizon_days), horizon_days, snapshot_days
    )
    probability = fit_logistic_regression(training_data, FEATURES, "churned").alias(
        "churn_probability"
    )

    scoring_data = build_subscriber_snapshots(changes, cutoff, horizon_days)
    predictions = materialize(
        scoring_data.select(
            "customer_id", "plan_id", "days_on_plan", "churned", probability
        )
    )
    log.info(
        "Churn model after %s: %s",
        cutoff,
        evaluate_predictions(predictions, "churn_probability", "churned").first(),
    )
    return predictions
