"""Change history of the plan and its articles: edits, subject assignments and renames."""

from marginbook.plans.history.edits import plan_cell_audit, plan_drift_since_freeze
from marginbook.plans.history.renames import renamed_article_totals
from marginbook.plans.history.subjects import (
    directory_history,
    revenue_by_subject_as_of,
)

__all__ = [
    "directory_history",
    "plan_cell_audit",
    "plan_drift_since_freeze",
    "renamed_article_totals",
    "revenue_by_subject_as_of",
]
