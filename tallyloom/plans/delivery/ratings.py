"""The ratings table: one valid rating per delivered order, maintained by batch upserts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, monotonically_increasing_id

from tallyloom.functions.dates import day_start
from tallyloom.operators.constraints import Check, with_violated_rules
from tallyloom.plans.delivery import clean
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.stored import VersionedTable, quarantine
from tallyloom.sources.tables import Source

RATINGS_SCHEMA = """
    order_id bigint NOT NULL, rating_id bigint NOT NULL, rating int NOT NULL, rated_at timestamp_ntz NOT NULL"""

SUBMISSION_RULES = {
    "delivered": Check(clean.DELIVERED_CONDITION),
    "rating_range": Check("rating BETWEEN 1 AND 5"),
    "order_given": Check("order_id IS NOT NULL"),
    "time_given": Check("rated_at IS NOT NULL"),
}


def get_ratings_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_dir}/delivery/ratings", RATINGS_SCHEMA, key=["order_id"]
    )


def merge_ratings(submissions: DataFrame, batch_name: str, output_dir: str) -> None:
    """Upsert a batch of cleaned, rated runs into the ratings table and quarantine the invalid rows.

    Each order keeps its original rating ID and its latest rating, with ties broken by highest rating.
    The merge is therefore idempotent, and batches can arrive in any order.
    """
    table = get_ratings_table(submissions.sparkSession, output_dir)
    validated = with_violated_rules(submissions, SUBMISSION_RULES)
    quarantine(
        validated.filter("size(broken_rules) > 0"),
        f"{output_dir}/delivery/rejected_ratings/{batch_name}",
    )

    existing_ratings = table.read()
    valid_by_order = validated.filter("size(broken_rules) = 0").groupBy("order_id")
    updates = (
        valid_by_order.agg(expr("max(struct(rated_at, rating)) AS offer"))
        .join(existing_ratings, "order_id", "left")
        .filter("rating_id IS NULL OR offer > struct(rated_at, rating)")
    )
    # IDs need not be consecutive, so tasks can generate them without coordination.
    new_id = (
        existing_ratings.selectExpr("coalesce(max(rating_id), 0) + 1").scalar()
        + monotonically_increasing_id()
    )
    table.upsert(
        updates.select(
            "order_id", coalesce("rating_id", new_id).alias("rating_id"), "offer.*"
        )
    )


def delivery_ratings_upsert(
    spark: SparkSession,
    source: Source,
    *,
    split_date: date = date(2021, 4, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the ratings submitted before `split_date`, then the rest, and return the ratings table."""
    output_dir = output_dir or new_scratch_path(spark, "ratings")
    rated_runs = clean.read_runs(spark, source).filter("rating IS NOT NULL")
    submissions = rated_runs.select(
        "order_id", "runner_id", "cancellation", "rating", "rated_at"
    )
    is_before_split = col("rated_at") < day_start(split_date)
    merge_ratings(submissions.filter(is_before_split), "earlier", output_dir)
    merge_ratings(
        submissions.filter(~is_before_split | is_before_split.isNull()),
        "later",
        output_dir,
    )
    return get_ratings_table(spark, output_dir).read()
