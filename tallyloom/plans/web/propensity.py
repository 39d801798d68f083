"""Purchase propensity model for web visits."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyloom.functions.dates import day_start
from tallyloom.operators.propensity import fit_logistic_regression, evaluate_predictions
from tallyloom.operators.skew import join_dimension
from tallyloom.plans.web.events import PAGE_VIEW, event_counts, read_events
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Source

log = logging.getLogger(__name__)

# To avoid target leakage, no feature uses the scored visit's purchase events.
FEATURES = (
    "cart_adds > 0",
    "log1p(cart_adds)",
    "floor(log2(1 + page_views))",
    "impressions > 0",
    "ad_clicks > 0",
    "IF(cart_adds > 0, last_page_rate, 0)",
)
# Pseudo-count of non-purchasing visits added to every page, which shrinks the rates of rare pages toward zero.
RATE_SMOOTHING = 10


def visit_purchase_propensity(
    spark: SparkSession, source: Source, *, cutoff: date = date(2020, 5, 1)
) -> DataFrame:
    """Return the purchase probability and actual outcome of each visit that started on or after `cutoff`.

    The model is trained on earlier visits, using their browsing, cart and ad activity and the conversion
    rate of visits with the same last viewed page. Evaluation metrics for the scored visits are logged.
    """
    # Break sequence number ties by page hash, so the result does not depend on row order.
    view_order = (
        "shiftleft(bigint(sequence_number), 32) + pmod(xxhash64(page_id), 4294967296)"
    )
    visits = materialize(
        read_events(spark, source)
        .groupBy("visit_id")
        .agg(
            (F.min("event_time") < day_start(cutoff)).alias("training"),
            expr(
                f"max_by(page_id, {view_order}) FILTER (WHERE event_type = {PAGE_VIEW}) AS last_page"
            ),
            *event_counts(),
        )
        .withColumn("purchased", expr("int(purchase_events > 0)"))
    )
    smoothed_rate = expr(
        f"round(sum(purchased) / (count(*) + {RATE_SMOOTHING}), 2) AS last_page_rate"
    )
    page_rates = materialize(
        visits.filter("training").groupBy("last_page").agg(smoothed_rate)
    )
    examples = join_dimension(visits, page_rates, "last_page", "left").fillna(
        {"last_page_rate": 0}
    )

    probability = fit_logistic_regression(
        examples.filter("training"), FEATURES, "purchased"
    ).alias("purchase_probability")
    scored = examples.filter("NOT training").select(
        "visit_id", "cart_adds", "purchased", probability
    )
    metrics = evaluate_predictions(scored, "purchase_probability", "purchased")
    log.info("Purchase model on the visits since %s: %s", cutoff, metrics.first())
    return scored
