"""Preview pending uploads and edits before they are merged into the plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull, isnull

from marginbook.functions.aggregates import sums
from marginbook.functions.numbers import null_to_zero
from marginbook.operators.edits import CHANGE_ORDER, usable_edits
from marginbook.operators.grains import DAY_KEY, group_by_article_day
from marginbook.operators.merging import newest
from marginbook.sources import PLAN_CHANGES, PLAN_SHEETS, SALES_PLAN, read_table
from marginbook.sources.schemas import PLAN_VALUE_COLUMNS
from marginbook.sources.sheets import (
    LINE_KEY,
    UPLOAD_ORDER,
    select_accepted_lines,
    parse_sheet_lines,
)

PREVIEW_AMOUNTS = ("margin_plan", "revenue_plan", "revenue_fact")


def preview_uploads(plan: DataFrame, sheets: DataFrame) -> DataFrame:
    """Dry-run a merge of all uploads, attributing each article-day to the file with its latest line.

    A line replaces all rows of its article-day, so one line can overwrite many rows of the
    catch-all article. A stale export can also null out actuals entered since; ``facts_lost`` counts
    those days. A file that contributes no latest line is reported with zeros.
    """
    lines = select_accepted_lines(parse_sheet_lines(sheets)).select(
        *DAY_KEY, *UPLOAD_ORDER, *PREVIEW_AMOUNTS
    )
    article_days = group_by_article_day(plan).agg(
        count("*").alias("row_count"), *sums(*PREVIEW_AMOUNTS)
    )
    deltas = {
        name: null_to_zero(f"new.{name}") - null_to_zero(f"old.{name}")
        for name in PREVIEW_AMOUNTS
    }
    delta_aggs = [
        F.sum(delta).cast("double").alias(f"{name}_change")
        for name, delta in deltas.items()
    ]
    clears_actuals = isnull("new.revenue_fact") & isnotnull("old.revenue_fact")
    impact_by_file = (
        newest(lines, DAY_KEY, UPLOAD_ORDER)
        .alias("new")
        .join(article_days.alias("old"), DAY_KEY, "left")
        .groupBy("file_id")
        .agg(
            count_if(isnull("row_count")).alias("days_added"),
            count("row_count").alias("days_replaced"),
            null_to_zero(F.sum("row_count")).alias("rows_replaced"),
            count_if(clears_actuals).alias("facts_lost"),
            *delta_aggs,
        )
    )
    return (
        sheets.select("file_id")
        .distinct()
        .join(impact_by_file, "file_id", "left")
        .fillna(0)
    )


def find_merge_conflicts(changes: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the article-days where the latest edit conflicts with the latest uploaded line.

    Edits and uploads are merged separately, so whichever is merged second would silently overwrite
    the other. ``later`` indicates which is more recent. ``differing`` lists the mismatched columns,
    or is null if the edit is a delete.
    """
    edits = newest(usable_edits(changes), DAY_KEY, CHANGE_ORDER).alias("edit")
    uploads = newest(
        select_accepted_lines(parse_sheet_lines(sheets)), DAY_KEY, UPLOAD_ORDER
    ).alias("upload")
    diff_columns_sql = ", ".join(
        f"IF(edit.{name} <=> upload.{name}, NULL, '{name}')"
        for name in PLAN_VALUE_COLUMNS
    )
    return (
        edits.join(uploads, DAY_KEY)
        .selectExpr(
            *DAY_KEY,
            "change_id",
            "editor_id",
            *LINE_KEY,
            "IF(changed_at > uploaded_at, 'edit', 'upload') AS later",
            "is_deleted",
            f"IF(is_deleted, NULL, concat_ws(', ', {diff_columns_sql})) AS differing",
        )
        .where("is_deleted OR differing != ''")
    )


def sheet_upload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many days each uploaded file would add or replace, and how totals would change."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return preview_uploads(plan, read_table(spark, data_dir, PLAN_SHEETS))


def edit_upload_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the article-days where a pending edit conflicts with a pending upload."""
    changes = read_table(spark, data_dir, PLAN_CHANGES)
    return find_merge_conflicts(changes, read_table(spark, data_dir, PLAN_SHEETS))
