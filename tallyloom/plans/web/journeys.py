"""Customer journeys: funnel drop-off, abandoned cart recovery and identity resolution across cookies."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, struct, when

from tallyloom.functions.numbers import percentage
from tallyloom.operators.nearest import find_nearest_sources
from tallyloom.operators.skew import join_dimension, join_many_to_many, with_match_flag
from tallyloom.plans.web.events import (
    CART_ADD,
    PAGE_VIEW,
    PURCHASE,
    read_events,
    read_pages,
    read_product_pages,
    read_users,
)
from tallyloom.plans.web.visit_log import transform_visits
from tallyloom.sources.scratch import materialize, new_scratch_path
from tallyloom.sources.tables import Source
from tallyloom.sources.warehouse import CatalogTable

STEP_NAMES = ["Visit", "Product View", "Cart Add", "Checkout", "Purchase"]


def visit_funnel_dropoff(
    spark: SparkSession,
    source: Source,
    *,
    checkout_page: str = "Checkout",
    layers_dir: str | None = None,
) -> DataFrame:
    """Return visit counts and drop-off for the ordered funnel of product view, cart add, checkout and purchase.

    Events are ordered by sequence number, then time; tied events do not advance the funnel. A visit's progress is
    based on its earliest qualifying view and cart add, and its latest qualifying checkout and purchase. If `layers_dir`
    is given, the bucketed visit log stored there is read and only the five counts are shuffled.
    """
    steps = transform_visits(
        spark,
        source,
        layers_dir,
        partial(_compute_visit_steps, read_pages(spark, source), checkout_page),
    )
    step_counts_sql = """array(count(visit_id), count(first_view), count(first_add),
                       count_if(first_add < last_checkout), count_if(first_add < paid_checkout)) AS reached"""
    totals = steps.selectExpr(step_counts_sql)
    return totals.selectExpr("*", "posexplode(reached)").select(
        expr("pos + 1 AS step_number"),
        get(lit(STEP_NAMES), "pos").alias("step_name"),
        expr("col AS visits"),
        expr("get(reached, pos - 1) - col AS lost_visits"),
        percentage("get(reached, pos - 1) - col", "get(reached, pos - 1)").alias(
            "drop_off_pct"
        ),
    )


def cart_retargeting_job(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Return each user's abandoned products and recovery times; overwrite the retargeting list with unrecovered ones.

    A cart add counts as bought if its visit has a purchase at any time. A product is recovered only by a bought
    cart add strictly after the last abandoned one.
    """
    events = read_events(spark, source)
    products = read_product_pages(spark, source)
    keys = ["cookie_id", "page_id"]
    add_events = join_dimension(
        events.filter(f"event_type = {CART_ADD}"), products, "page_id", "left_semi"
    )
    flagged = with_match_flag(
        add_events, events.filter(f"event_type = {PURCHASE}"), "visit_id", "bought"
    )
    cart_adds = materialize(flagged.select(*keys, "visit_id", "event_time", "bought"))

    abandoned = materialize(
        cart_adds.filter("NOT bought")
        .groupBy(keys)
        .agg(
            expr("count(DISTINCT visit_id) AS abandoned_visits"),
            expr("max(event_time) AS last_abandoned_at"),
        )
    )
    recovered = join_dimension(cart_adds.filter("bought"), abandoned, keys).filter(
        "event_time > last_abandoned_at"
    )
    outcomes = abandoned.join(
        recovered.groupBy(keys).agg(expr("min(event_time) AS recovered_at")),
        keys,
        "left",
    )
    with_products = join_dimension(outcomes, products, "page_id", sample_from=abandoned)
    with_users = join_many_to_many(
        with_products, read_users(spark, source), "cookie_id", sample_from=abandoned
    )
    result = materialize(
        with_users.select(
            "user_id", "page_id", "product_name", *outcomes.columns[len(keys) :]
        )
    )

    table = CatalogTable(
        spark,
        f"{output_dir or new_scratch_path(spark, 'retargeting')}/web/retargeting_list",
    )
    table.replace(result.filter("recovered_at IS NULL"))
    return result


def user_cookie_bridge_job(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the bridge table that maps each cookie to a user through shared visits.

    A cookie maps to the user of the nearest registered cookie, `hops` shared visits away; ties go to the smallest
    user id. `user_id` and `hops` are null if no registered cookie is reachable.
    """
    pairs = materialize(
        read_events(spark, source).select("visit_id", "cookie_id").distinct()
    )
    shared = join_dimension(
        pairs,
        pairs.groupBy("visit_id").count().filter("count > 1"),
        "visit_id",
        "left_semi",
    )
    # Use a bipartite cookie-visit graph to avoid enumerating each visit's cookie pairs. One hop is then two edges.
    edges = shared.selectExpr("'c' || cookie_id AS a", "'v' || visit_id AS b")
    nearest = find_nearest_sources(
        edges,
        read_users(spark, source).selectExpr(
            "'c' || cookie_id AS node", "user_id AS label"
        ),
    )
    cookie_users = nearest.filter("node LIKE 'c%'").selectExpr(
        "substring(node, 2) AS cookie_id",
        "label AS user_id",
        "int(distance div 2) AS hops",
    )
    visit_counts = pairs.groupBy("cookie_id").agg(expr("count(*) AS visits"))
    bridge = cookie_users.join(visit_counts, "cookie_id", "full").fillna({"visits": 0})
    return CatalogTable(
        spark,
        f"{output_dir or new_scratch_path(spark, 'bridge')}/web/user_cookie_bridge",
    ).replace(bridge)


def _compute_visit_steps(
    site: DataFrame, checkout_page: str, log: DataFrame, in_one_task: bool
) -> DataFrame:
    """Return each visit's first view and last purchase, plus a row with a null `visit_id` for its middle steps."""
    is_product_page = col("product_id").isNotNull()
    event_type = col("event_type")
    step = (
        when(is_product_page & (event_type == PAGE_VIEW), "view")
        .when(is_product_page & (event_type == CART_ADD), "add")
        .when(event_type == PURCHASE, "purchase")
    )
    # The checkout page may also be a product page, so one event can match either step.
    is_checkout = (event_type == PAGE_VIEW) & (col("page_name") == checkout_page)
    tagged_events = join_dimension(log, site, "page_id", "left").withColumns(
        {
            "at": struct("sequence_number", "event_time"),
            "step": step,
            "checkout": is_checkout,
        }
    )
    bounds = tagged_events.groupBy("visit_id").agg(
        expr("min(at) FILTER (WHERE step = 'view') AS first_view"),
        expr("max(at) FILTER (WHERE step = 'purchase') AS last_purchase"),
    )
    middle_events = tagged_events.filter("step = 'add' OR checkout")
    if in_one_task:
        middle_events = middle_events.join(bounds.hint("merge"), "visit_id")
    else:
        bounds = materialize(bounds)
        middle_events = join_dimension(
            middle_events, bounds, "visit_id", sample_from=log
        )
    middle_steps = middle_events.groupBy("visit_id").agg(
        expr("min(at) FILTER (WHERE step = 'add' AND at > first_view) AS first_add"),
        expr("max(at) FILTER (WHERE checkout) AS last_checkout"),
        expr("max(at) FILTER (WHERE checkout AND at < last_purchase) AS paid_checkout"),
    )
    return bounds.unionByName(middle_steps.drop("visit_id"), allowMissingColumns=True)
