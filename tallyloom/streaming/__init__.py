"""Streaming jobs.

Each `start_...` function takes streaming DataFrames and returns its running queries, which resume from
checkpoints stored next to their output. Each `stream_...` function backfills a job from the source tables.
"""

from tallyloom.streaming.bank import stream_live_balances
from tallyloom.streaming.delivery import stream_order_pickups
from tallyloom.streaming.subscriptions import stream_current_plans
from tallyloom.streaming.web import stream_campaign_traffic, stream_visit_totals

__all__ = [
    "stream_campaign_traffic",
    "stream_current_plans",
    "stream_live_balances",
    "stream_order_pickups",
    "stream_visit_totals",
]
