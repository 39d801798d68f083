"""Customer segmentation by monthly cohort and by recency, frequency and monetary value (RFM)."""

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
)

from tallyloom.functions.dates import month_start, calendar_months_between
from tallyloom.functions.numbers import from_cents, percentage
from tallyloom.functions.text import decode
from tallyloom.operators.quantiles import with_approximate_ntiles, with_ntiles
from tallyloom.plans.restaurant.tables import (
    read_customers,
    read_order_lines,
    read_priced_lines,
)
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Source

log = logging.getLogger(__name__)

AS_OF = date(2024, 12, 31)

SEGMENT_RULE = """
    CASE WHEN least(recency_score, frequency_score, monetary_score) >= 3 THEN 'Champion'
         WHEN recency_score <= 2 AND frequency_score >= 3 THEN 'At Risk'
         WHEN greatest(frequency_score, monetary_score) <= 2 THEN 'Low Value'
         ELSE 'Regular' END"""


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers into cohorts by first order month and return the percentage who ordered in each month."""
    active_months_df = (
        read_order_lines(spark, source)
        .groupBy("customer_id")
        .agg(collect_set(month_start("order_date")).alias("months"))
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
    )
    return (
        active_months_df.groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("month_number"),
        )
        .agg(count("*").alias("active_customers"))
        # The whole cohort is active in its first month, so the maximum count is the cohort size.
        .withColumn(
            "cohort_total",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention_pct", percentage("active_customers", "cohort_total", 1))
    )


def build_rfm_profiles(spark: SparkSession, source: Source, as_of: date) -> DataFrame:
    """Return days since the last order, order count and total spend for each registered customer with a purchase."""
    totals_df = (
        read_priced_lines(spark, source)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count_distinct("order_id").alias("frequency"),
            from_cents("sum(cents)").alias("monetary"),
        )
    )
    return (
        read_customers(spark, source)
        .select("customer_id", "first_name")
        .join(totals_df, "customer_id")
    )


def rfm_segments(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's exact RFM quartiles (4 is best, ties broken by customer ID) and resulting segment."""
    scored_df = with_ntiles(
        build_rfm_profiles(spark, source, as_of), "customer_id", _rfm_measures()
    )
    return scored_df.withColumn("rfm_segment", expr(SEGMENT_RULE))


def approx_rfm_scores(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute RFM scores from approximate quartiles, which avoids a sort and gives equal values equal scores."""
    return with_approximate_ntiles(
        build_rfm_profiles(spark, source, as_of).drop("first_name"), _rfm_measures()
    )


def customer_value_clusters(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    clusters: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Segment customers with k-means, numbering the clusters from 1 in ascending order of mean spend.

    Frequency and spend are log-transformed so that a few outliers do not each form their own
    cluster. The size and mean RFM values of each cluster are logged.
    """
    profiles_df = materialize(
        build_rfm_profiles(spark, source, as_of).drop("first_name")
    )
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster", lit(None).cast("int"))

    feature_exprs = ["recency_days", "log1p(frequency)", "log1p(greatest(monetary, 0))"]
    features_df = profiles_df.withColumn(
        "features", _standardize_features(profiles_df, feature_exprs)
    )
    # The default solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=clusters,
        seed=seed,
        solver="row",
        maxIter=100,
        tol=0.005,
        predictionCol="cluster",
    ).fit(features_df)
    clustered_df = model.transform(features_df).drop("features")

    sorted_clusters = sorted(
        summarize_clusters(clustered_df).collect(),
        key=lambda row: (row.mean_monetary, row.cluster),
    )
    rank_by_cluster = {
        row.cluster: rank for rank, row in enumerate(sorted_clusters, start=1)
    }
    for row in sorted_clusters:
        log.info(
            "Customer cluster: %s",
            row.asDict() | {"cluster": rank_by_cluster[row.cluster]},
        )
    return clustered_df.withColumn("cluster", decode("cluster", rank_by_cluster))


def summarize_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return the size and mean RFM values of each cluster."""
    means = [
        avg(name).alias(f"mean_{name}")
        for name in ("recency_days", "frequency", "monetary")
    ]
    return clustered_df.groupBy("cluster").agg(count("*").alias("customers"), *means)


def _rfm_measures() -> dict[str, Column]:
    """Return the RFM measures, with recency negated so that higher is always better."""
    return {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "monetary_score": col("monetary"),
    }


def _standardize_features(df: DataFrame, feature_exprs: list[str]) -> Column:
    """Return a vector column of feature z-scores computed over `df`. Zero-variance features are set to 0."""
    stats = df.selectExpr(
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in feature_exprs)
    ).first()
    z_scores = [
        (expr(feature) - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(feature_exprs, stats, strict=True)
    ]
    return array_to_vector(array(*z_scores))
