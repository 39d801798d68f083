"""Reports for a bank that allocates storage by account balance: balances, allocation, interest and storage nodes."""

from tallyloom.plans.bank.activity import (
    bank_transaction_totals,
    engaged_customers_by_month,
)
from tallyloom.plans.bank.allocation import (
    bank_allocation_job,
    bank_allocation_series,
    trailing_30_day_allocation,
)
from tallyloom.plans.bank.balances import (
    balance_growth_share,
    monthly_closing_balances,
    running_balances,
)
from tallyloom.plans.bank.interest import daily_compound_interest, monthly_interest
from tallyloom.plans.bank.nodes import (
    bank_customer_summary_view,
    node_history_merge,
    node_period_audit,
    node_reallocation_stats,
    transactions_by_node_as_of,
)
from tallyloom.plans.bank.storage import node_storage_job

__all__ = [
    "balance_growth_share",
    "bank_allocation_job",
    "bank_allocation_series",
    "bank_customer_summary_view",
    "bank_transaction_totals",
    "daily_compound_interest",
    "engaged_customers_by_month",
    "monthly_closing_balances",
    "monthly_interest",
    "node_history_merge",
    "node_period_audit",
    "node_reallocation_stats",
    "node_storage_job",
    "running_balances",
    "trailing_30_day_allocation",
    "transactions_by_node_as_of",
]
