"""Upsert the latest version of each article-day from streams of edits and uploads.

The target table is the only state. Each micro-batch is merged by version, so an out-of-order record
never overwrites a newer one and replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marginbook.operators.edits import CHANGE_ORDER, unusable_edits, usable_edits
from marginbook.operators.grains import DAY_KEY
from marginbook.operators.merging import day_table, merge_newest
from marginbook.plans.loading.merges import open_edit_quarantine
from marginbook.plans.loading.sheets import validate_sheets
from marginbook.sinks import output_folder
from marginbook.sources import PLAN_CHANGES, PLAN_SHEETS, stream_table
from marginbook.sources.schemas import PLAN_VALUE_COLUMNS
from marginbook.sources.sheets import LINE_KEY, UPLOAD_ORDER
from marginbook.streaming.live import StreamingTable, start_table_stream


def start_plan_edits_stream(
    changes: DataFrame, root: str, interval: str | None = None
) -> StreamingTable:
    """Upsert the latest edit per article-day. Deletes are kept as tombstones with null values."""
    table = day_table(changes.sparkSession, f"{root}/rows")
    quarantine = open_edit_quarantine(changes.sparkSession, root)
    values = [
        expr(f"IF(is_deleted, NULL, {name}) AS {name}") for name in PLAN_VALUE_COLUMNS
    ]
    columns = [*DAY_KEY, "change_id", "changed_at", "is_deleted", *values]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.upsert(unusable_edits(batch_df))
        merge_newest(table, usable_edits(batch_df).select(columns), CHANGE_ORDER)

    return start_table_stream(table, changes, merge_batch, interval)


def start_sheet_uploads_stream(
    sheets: DataFrame, root: str, interval: str | None = None
) -> StreamingTable:
    """Upsert the latest uploaded line per article-day and quarantine invalid lines."""
    table = day_table(sheets.sparkSession, f"{root}/rows")
    columns = [*DAY_KEY, *LINE_KEY, "uploaded_at", *PLAN_VALUE_COLUMNS]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_newest(
            table, validate_sheets(batch_df, root).select(columns), UPLOAD_ORDER
        )

    return start_table_stream(table, sheets, merge_batch, interval)


def stream_plan_upserts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process new plan changes and return the latest edit per article-day, including deletes."""
    root = f"{output_folder(spark, target)}/live_plan_edits"
    return start_plan_edits_stream(
        stream_table(spark, data_dir, PLAN_CHANGES), root
    ).finish()


def stream_sheet_upserts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process new spreadsheet uploads and return the latest version of each article-day."""
    root = f"{output_folder(spark, target)}/live_sheet_rows"
    return start_sheet_uploads_stream(
        stream_table(spark, data_dir, PLAN_SHEETS), root
    ).finish()
