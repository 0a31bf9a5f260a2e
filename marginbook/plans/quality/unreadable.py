"""Find cells that would fail a strict monthly or weekly run, so they can be corrected first."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from marginbook.functions.numbers import with_amounts_per_report
from marginbook.operators.grains import with_plan_date
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.plans.summaries import monthly, weekly
from marginbook.sinks import StoredTable, output_folder
from marginbook.sources import SALES_PLAN, read_table
from marginbook.sources.schemas import TEXT_MEASURES

REPORTS = ("monthly", "weekly")

log = logging.getLogger(__name__)


def find_unparseable_cells(plan: DataFrame, year: int) -> DataFrame:
    """Return each report's unparseable cells with their raw text, location and row count.

    Reuses the summaries' own checks, so a report with no findings will pass in strict mode.
    """
    monthly_conditions = monthly.unreadable_conditions()
    stack_rows = [
        f"'{name}', IF(IF(report = 'weekly', {condition}, {monthly_conditions.get(name, 'false')}), {name}, NULL)"
        for name, condition in weekly.unreadable_conditions().items()
    ]
    stack_expr = (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, cell_text)"
    )
    return (
        with_amounts_per_report(
            with_plan_date(plan.where(col("plan_year") == year)), TEXT_MEASURES
        )
        .where("report = 'weekly' OR plan_month BETWEEN 1 AND 12")
        .selectExpr("report", "article", "date_text", stack_expr)
        .where("cell_text IS NOT NULL")
        .groupBy("report", "column_name", "article", "date_text", "cell_text")
        .agg(F.count("*").alias("row_count"))
    )


def get_report_statuses(findings: DataFrame) -> dict[str, str]:
    """Map each report to 'fail' if it has any findings, and to 'pass' otherwise."""
    counts = findings.agg(
        *(count_if(col("report") == report) for report in REPORTS)
    ).first()
    return {
        report: "fail" if count else "pass" for report, count in zip(REPORTS, counts)
    }


def unreadable_cells(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Store and return every cell that would fail a strict run.

    Each report's status from `get_report_statuses` is logged and committed with the table version.
    """
    plan = read_table(spark, data_dir, SALES_PLAN)
    table = StoredTable(spark, f"{output_folder(spark, target)}/unreadable_cells")
    version = table.stage(find_unparseable_cells(plan, period.year))
    statuses = get_report_statuses(table.rows_in(version))
    table.versions.commit(version, verdicts=statuses)
    for report, status in statuses.items():
        level = logging.INFO if status == "pass" else logging.WARNING
        log.log(level, "strict %s run for %s: %s", report, period.year, status)
    return table.read()
