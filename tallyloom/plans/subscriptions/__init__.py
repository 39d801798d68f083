"""Subscription analytics: plan changes, payments and churn."""

from tallyloom.plans.subscriptions.churn import subscriber_churn_risk
from tallyloom.plans.subscriptions.growth import (
    recurring_revenue_job,
    subscriber_survival,
)
from tallyloom.plans.subscriptions.ledger import billing_ledger_job
from tallyloom.plans.subscriptions.movement import (
    days_to_annual_plan,
    plan_after_trial,
    plan_downgrades,
    plan_mix_by_month,
    plan_mix_on_date,
    plan_starts_after_date,
    plan_transitions,
    subscription_churn_summary,
    subscription_journeys,
    trial_starts_by_month,
)
from tallyloom.plans.subscriptions.payments import subscription_payments_job

__all__ = [
    "billing_ledger_job",
    "days_to_annual_plan",
    "plan_after_trial",
    "plan_downgrades",
    "plan_mix_by_month",
    "plan_mix_on_date",
    "plan_starts_after_date",
    "plan_transitions",
    "recurring_revenue_job",
    "subscriber_churn_risk",
    "subscriber_survival",
    "subscription_churn_summary",
    "subscription_journeys",
    "subscription_payments_job",
    "trial_starts_by_month",
]
