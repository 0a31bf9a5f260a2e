"""Load uploaded spreadsheets into a table, audit them, or publish a summary from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from marginbook.operators.grains import with_plan_date
from marginbook.operators.merging import day_table, merge_newest, seed
from marginbook.period import ReportPeriod
from marginbook.plans.summaries import monthly
from marginbook.plans.summaries.publishing import publish
from marginbook.sinks import KeyedTable, lasting_folder, materialize, output_folder
from marginbook.sources import PLAN_SHEETS, PRODUCT_DIRECTORY, SALES_PLAN, read_table
from marginbook.sources.sheets import (
    ACCEPTED,
    LINE_KEY,
    UPLOAD_ORDER,
    LINE_STATUSES,
    select_accepted_lines,
    select_rejected_lines,
    parse_sheet_lines,
)


def open_line_quarantine(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table of rejected lines under ``root``: file, line number, text and reason."""
    return KeyedTable(spark, f"{root}/quarantine", ["file_id"])


def validate_sheets(sheets: DataFrame, root: str) -> DataFrame:
    """Parse files once, quarantine their rejected lines and return the accepted ones."""
    text_if_rejected = when(col("verdict") != ACCEPTED, col("line_text"))
    lines = materialize(
        parse_sheet_lines(sheets).withColumn("line_text", text_if_rejected)
    )
    open_line_quarantine(sheets.sparkSession, root).upsert(
        select_rejected_lines(lines), clear=sheets
    )
    return select_accepted_lines(lines)


def import_sheets(sheets: DataFrame, root: str) -> DataFrame:
    """Upsert the files' accepted lines into the table under ``root``, and return that table.

    Re-importing a file replaces all rows previously loaded from it.
    """
    table = KeyedTable(sheets.sparkSession, f"{root}/rows", ["file_id"])
    accepted_lines = validate_sheets(sheets, root)
    table.upsert(accepted_lines.select(*LINE_KEY, *SALES_PLAN.columns), clear=sheets)
    return table.read()


def audit_sheets(sheets: DataFrame) -> DataFrame:
    """Count each file's data lines, in total and by validation status, including empty files."""
    line_counts = (
        parse_sheet_lines(sheets)
        .groupBy("file_id")
        .agg(
            count("*").alias("data_lines"),
            *(
                count_if(col("verdict") == status).alias(status)
                for status in LINE_STATUSES
            ),
        )
    )
    files = sheets.select("file_id", "file_name")
    return files.join(line_counts, "file_id", "left").fillna(
        0, ["data_lines", *LINE_STATUSES]
    )


def merge_sheets(plan: DataFrame, sheets: DataFrame, root: str) -> DataFrame:
    """Upsert the files into a copy of the plan under ``root``, and return that copy.

    The latest uploaded line for an article-day replaces all its rows, overwriting every column.
    """
    accepted_lines = validate_sheets(sheets, root)
    table = day_table(plan.sparkSession, f"{root}/rows")
    seed(table, with_plan_date(plan), accepted_lines)
    merge_newest(table, accepted_lines, UPLOAD_ORDER)
    return table.read().select(SALES_PLAN.columns)


def sheet_import(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load uploaded spreadsheets into the plan's schema and quarantine their invalid lines."""
    sheets = read_table(spark, data_dir, PLAN_SHEETS)
    return import_sheets(sheets, f"{output_folder(spark, target)}/imported_sheets")


def sheet_import_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's accepted line count and its rejected line counts by reason."""
    return audit_sheets(read_table(spark, data_dir, PLAN_SHEETS))


def sheets_to_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod | None = None,
    target: str | None = None,
    strict: bool = False,
    titled: bool = False,
) -> DataFrame:
    """Upsert uploaded spreadsheets into a copy of the plan and publish its monthly summary."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    sheets = read_table(spark, data_dir, PLAN_SHEETS)
    directory = read_table(spark, data_dir, PRODUCT_DIRECTORY)
    period = period or ReportPeriod.today()
    target = lasting_folder(spark, target)
    merged = merge_sheets(plan, sheets, f"{target}/plan_with_sheets")
    (table,) = publish(
        [monthly.draft(merged, directory, period).titled(titled)], target, strict
    )
    return table
