"""Jobs across all businesses: loading and auditing sources, refreshing derived tables, and publishing both."""

from tallyloom.plans.maintenance.audit import constraint_audit, source_rule_audit
from tallyloom.plans.maintenance.layers import (
    funnel_upkeep_job,
    monthly_tables_job,
    stored_layer_reports_job,
)
from tallyloom.plans.maintenance.load import source_files_load
from tallyloom.plans.maintenance.refresh import full_refresh_job
from tallyloom.plans.maintenance.reporting import reporting_catalog_job

__all__ = [
    "constraint_audit",
    "full_refresh_job",
    "funnel_upkeep_job",
    "monthly_tables_job",
    "reporting_catalog_job",
    "source_files_load",
    "source_rule_audit",
    "stored_layer_reports_job",
]
