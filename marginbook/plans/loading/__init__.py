"""Data ingestion and export: spreadsheets, change logs and the typed plan."""

from marginbook.plans.loading.consolidation import plan_consolidation
from marginbook.plans.loading.merges import directory_merge, plan_changes_merge
from marginbook.plans.loading.month_grid import month_grid_export
from marginbook.plans.loading.previews import (
    edit_upload_collisions,
    sheet_upload_preview,
)
from marginbook.plans.loading.sheets import (
    sheet_import,
    sheet_import_audit,
    sheets_to_monthly_summary,
)
from marginbook.plans.loading.typed_plan import plan_typed_load

__all__ = [
    "directory_merge",
    "edit_upload_collisions",
    "month_grid_export",
    "plan_changes_merge",
    "plan_consolidation",
    "plan_typed_load",
    "sheet_import",
    "sheet_import_audit",
    "sheet_upload_preview",
    "sheets_to_monthly_summary",
]
