"""Monthly and weekly summaries: full refreshes, backfills and incremental updates."""

from marginbook.plans.summaries.backfill import (
    monthly_summary_backfill,
    weekly_summary_backfill,
)
from marginbook.plans.summaries.refresh import refresh_both_summaries
from marginbook.plans.summaries.restatements import closed_month_restatements
from marginbook.plans.summaries.takeover import summary_tables_takeover

__all__ = [
    "closed_month_restatements",
    "monthly_summary_backfill",
    "refresh_both_summaries",
    "summary_tables_takeover",
    "weekly_summary_backfill",
]
