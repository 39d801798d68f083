"""Restaurant chain analytics: menu, stores, loyalty scheme and customer segments."""

from tallyloom.plans.restaurant.loyalty import (
    customer_spend_and_points,
    dishes_around_joining,
    loyalty_impact,
    loyalty_tier_value,
    member_order_rank,
    member_points,
    pre_membership_spend,
)
from tallyloom.plans.restaurant.menu import (
    category_margin,
    favourite_dishes,
    first_order_dishes,
    top_dishes,
)
from tallyloom.plans.restaurant.segments import (
    approx_rfm_scores,
    cohort_retention,
    customer_value_clusters,
    rfm_segments,
)
from tallyloom.plans.restaurant.trade import (
    monthly_revenue_growth,
    restaurant_order_details_job,
    store_order_value,
    store_rolling_orders,
    unmatched_order_lines,
)

__all__ = [
    "approx_rfm_scores",
    "category_margin",
    "cohort_retention",
    "customer_spend_and_points",
    "customer_value_clusters",
    "dishes_around_joining",
    "favourite_dishes",
    "first_order_dishes",
    "loyalty_impact",
    "loyalty_tier_value",
    "member_order_rank",
    "member_points",
    "monthly_revenue_growth",
    "pre_membership_spend",
    "restaurant_order_details_job",
    "rfm_segments",
    "store_order_value",
    "store_rolling_orders",
    "top_dishes",
    "unmatched_order_lines",
]
