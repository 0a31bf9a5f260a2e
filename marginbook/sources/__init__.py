"""Declared schemas and readers for the source tables and for uploaded spreadsheets."""

from marginbook.sources.readers import (
    SourceSchemaError,
    conform,
    read_table,
    stream_table,
    table_bytes,
)
from marginbook.sources.schemas import (
    ARTICLE_RENAMES,
    DIRECTORY_CHANGES,
    PLAN_CHANGES,
    PLAN_SHEETS,
    PRODUCT_DIRECTORY,
    REPORT_RUNS,
    SALES_PLAN,
)

__all__ = [
    "ARTICLE_RENAMES",
    "DIRECTORY_CHANGES",
    "PLAN_CHANGES",
    "PLAN_SHEETS",
    "PRODUCT_DIRECTORY",
    "REPORT_RUNS",
    "SALES_PLAN",
    "SourceSchemaError",
    "conform",
    "read_table",
    "stream_table",
    "table_bytes",
]
