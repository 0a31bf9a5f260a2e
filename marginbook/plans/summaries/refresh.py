"""Daily refresh of both summaries from the same sources, with control totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from marginbook.functions.numbers import null_to_zero
from marginbook.period import ReportPeriod
from marginbook.plans.summaries import monthly, weekly
from marginbook.plans.summaries.publishing import publish
from marginbook.sinks import lasting_folder
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table

CONTROL_AMOUNTS = ("margin_plan", "margin_forecast", "revenue_plan", "revenue_fact")


def compute_control_totals(
    summary: DataFrame, report: str, period_column: str
) -> DataFrame:
    """Compute a summary's row count, distinct article count and main totals per period.

    Amounts are summed as decimals so that results are exactly reproducible across runs.
    """
    amounts = [
        null_to_zero(F.sum(col(name).cast("decimal(28,4)"))).cast("double").alias(name)
        for name in CONTROL_AMOUNTS
    ]
    return summary.groupBy(
        lit(report).alias("report"), col(period_column).alias("period")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("article").alias("articles"),
        *amounts
    )


def refresh_summaries(
    plan: DataFrame,
    directory: DataFrame,
    period: ReportPeriod,
    target: str,
    strict: bool = False,
    use_display_names: bool = False,
) -> DataFrame:
    """Publish both summaries and return `compute_control_totals` for the published tables.

    Each table is replaced atomically, so an interrupted run can be completed by rerunning it.
    """
    summaries = [monthly.draft(plan, directory, period), weekly.draft(plan, period)]
    tables = publish(
        [summary.titled(use_display_names) for summary in summaries], target, strict
    )
    monthly_df, weekly_df = (
        table.toDF(*summary.rows.columns) for table, summary in zip(tables, summaries)
    )
    return compute_control_totals(monthly_df, "monthly", "plan_month").unionByName(
        compute_control_totals(weekly_df, "weekly", "week")
    )


def refresh_both_summaries(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod | None = None,
    target: str | None = None,
    strict: bool = False,
    use_display_names: bool = False,
) -> DataFrame:
    """Validate the sources, publish both summaries and return control totals per period."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    directory = read_table(spark, data_dir, PRODUCT_DIRECTORY)
    period = period or ReportPeriod.today()
    return refresh_summaries(
        plan,
        directory,
        period,
        lasting_folder(spark, target),
        strict,
        use_display_names,
    )
