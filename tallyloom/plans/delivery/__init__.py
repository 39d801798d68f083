"""Reports for a pizza delivery service: data cleaning, orders, kitchen, runners and ratings."""

from tallyloom.plans.delivery.clean import delivery_runs_clean, pizza_orders_clean
from tallyloom.plans.delivery.kitchen import (
    pizza_ingredient_lists,
    pizza_line_labels,
    pizza_menu_append,
    topping_usage,
)
from tallyloom.plans.delivery.orders import (
    delivered_pizzas_by_type,
    delivery_net_revenue,
    largest_delivered_order,
    pizza_changes_by_customer,
    pizza_order_volume,
    pizzas_by_customer_and_type,
)
from tallyloom.plans.delivery.ratings import delivery_ratings_upsert
from tallyloom.plans.delivery.runners import (
    customer_delivery_distance,
    delivery_duration_range,
    delivery_report_job,
    delivery_speeds,
    prep_time_by_order_size,
    prep_time_model,
    runner_scorecard,
    runner_starts_by_week,
)

__all__ = [
    "customer_delivery_distance",
    "delivered_pizzas_by_type",
    "delivery_duration_range",
    "delivery_net_revenue",
    "delivery_ratings_upsert",
    "delivery_report_job",
    "delivery_runs_clean",
    "delivery_speeds",
    "largest_delivered_order",
    "pizza_changes_by_customer",
    "pizza_ingredient_lists",
    "pizza_line_labels",
    "pizza_menu_append",
    "pizza_order_volume",
    "pizza_orders_clean",
    "pizzas_by_customer_and_type",
    "prep_time_by_order_size",
    "prep_time_model",
    "runner_scorecard",
    "runner_starts_by_week",
    "topping_usage",
]
