"""Reports that span several business domains."""

from tallyloom.plans.overview.reports import (
    join_coverage_audit,
    page_table_cells,
    table_profile,
    user_activity_distribution,
)

__all__ = [
    "page_table_cells",
    "table_profile",
    "user_activity_distribution",
    "join_coverage_audit",
]
