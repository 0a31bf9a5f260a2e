"""Data quality checks and suggested corrections for the manually entered plan and directory."""

from marginbook.plans.quality.balances import stock_balance_check
from marginbook.plans.quality.days import (
    missing_plan_days,
    period_key_mismatches,
    repeated_article_days,
)
from marginbook.plans.quality.directory import (
    article_spelling_matches,
    directory_coverage,
)
from marginbook.plans.quality.readings import (
    monthly_weekly_reconciliation,
    number_reading_conflicts,
)
from marginbook.plans.quality.repairs import number_repair_suggestions
from marginbook.plans.quality.sampling import audit_sample
from marginbook.plans.quality.unreadable import unreadable_cells

__all__ = [
    "article_spelling_matches",
    "audit_sample",
    "directory_coverage",
    "missing_plan_days",
    "monthly_weekly_reconciliation",
    "number_reading_conflicts",
    "number_repair_suggestions",
    "period_key_mismatches",
    "repeated_article_days",
    "stock_balance_check",
    "unreadable_cells",
]
