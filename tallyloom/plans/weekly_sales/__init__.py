"""Weekly grocery sales: cleaning, totals and shares, and impact analysis of a business change."""

from tallyloom.plans.weekly_sales.clean import weekly_sales_clean_job
from tallyloom.plans.weekly_sales.impact import (
    event_impact_by_year,
    sales_counterfactual_forecast,
    weekly_sales_impact_job,
)
from tallyloom.plans.weekly_sales.reports import (
    average_transaction_size,
    demographic_share_by_year,
    missing_week_numbers,
    platform_share_by_month,
    weekly_sales_totals,
)

__all__ = [
    "average_transaction_size",
    "demographic_share_by_year",
    "event_impact_by_year",
    "missing_week_numbers",
    "platform_share_by_month",
    "sales_counterfactual_forecast",
    "weekly_sales_clean_job",
    "weekly_sales_impact_job",
    "weekly_sales_totals",
]
