"""Merge the change logs into stored copies of the plan and the directory.

The first merge seeds the copy; later merges are incremental. Deletes are kept as tombstones, so
merges are idempotent and don't depend on how changes are ordered or batched.
"""

from pyspark.sql import DataFrame, SparkSession

from marginbook.functions.dates import epoch_week_sql
from marginbook.operators.edits import (
    CHANGE_ORDER,
    article_changes,
    unusable_edits,
    usable_edits,
)
from marginbook.operators.grains import with_plan_date
from marginbook.operators.merging import day_table, merge_newest, seed
from marginbook.sinks import KeyedTable, output_folder
from marginbook.sources import (
    DIRECTORY_CHANGES,
    PLAN_CHANGES,
    PRODUCT_DIRECTORY,
    SALES_PLAN,
    read_table,
)


def open_edit_quarantine(spark: SparkSession, root: str) -> KeyedTable:
    """Open the quarantine table under ``root``, which holds raw rejected edits with the reason."""
    keys = ["change_id", "changed_at"]
    return KeyedTable(spark, f"{root}/quarantine", keys, epoch_week_sql("changed_at"))


def merge_plan_changes(plan: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Apply the changes and return the full plan. Edited rows carry their ``change_id``.

    The latest edit of an article-day replaces or deletes all of that day's rows.
    """
    spark = plan.sparkSession
    open_edit_quarantine(spark, root).upsert(unusable_edits(changes))
    table = day_table(spark, f"{root}/rows")
    merged = _merge(table, with_plan_date(plan), usable_edits(changes))
    return merged.select(*SALES_PLAN.columns, "change_id")


def merge_directory_changes(
    directory: DataFrame, changes: DataFrame, root: str
) -> DataFrame:
    """Apply the changes and return the full directory. Changed rows carry their ``change_id``.

    The latest change to an article replaces or deletes all of that article's rows.
    """
    table = KeyedTable(directory.sparkSession, f"{root}/rows", ["article"])
    merged = _merge(table, directory, article_changes(changes))
    return merged.select(*PRODUCT_DIRECTORY.columns, "change_id")


def _merge(table: KeyedTable, base: DataFrame, changes: DataFrame) -> DataFrame:
    change_rows = changes.select(*base.columns, *CHANGE_ORDER, "is_deleted")
    seed(table, base, change_rows)
    merge_newest(table, change_rows, CHANGE_ORDER)
    return table.read().where("is_deleted IS NOT TRUE")


def plan_changes_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the change log into a stored copy of the plan, and return that copy."""
    return merge_plan_changes(
        read_table(spark, data_dir, SALES_PLAN),
        read_table(spark, data_dir, PLAN_CHANGES),
        f"{output_folder(spark, target)}/merged_plan",
    )


def directory_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge logged subject assignments into a stored copy of the directory, and return it."""
    return merge_directory_changes(
        read_table(spark, data_dir, PRODUCT_DIRECTORY),
        read_table(spark, data_dir, DIRECTORY_CHANGES),
        f"{output_folder(spark, target)}/merged_directory",
    )
