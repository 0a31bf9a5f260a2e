"""Migrate the existing summary tables that the planners' dashboards read."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct

from marginbook.period import ReportPeriod
from marginbook.plans.summaries import monthly, weekly
from marginbook.plans.summaries.publishing import publish
from marginbook.sinks import lasting_folder
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table


def profile_columns(table: DataFrame, report: str) -> DataFrame:
    """Profile a table in a single scan, returning one row per column even if the table is empty.

    ``filled`` is the number of non-null values out of ``row_count`` rows. ``total`` is the sum for
    double columns and null for all others.
    """

    def build_profile(position: int, name: str, dtype: str) -> Column:
        total = F.sum(table[name]) if dtype == "double" else lit(None).cast("double")
        return struct(
            lit(position).alias("position"),
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count(table[name]).alias("filled"),
            total.alias("total"),
        )

    profiles = [
        build_profile(position, *column)
        for position, column in enumerate(table.dtypes, 1)
    ]
    profile_df = table.agg(array(profiles).alias("checks"))
    return profile_df.select(lit(report).alias("report"), inline("checks"))


def migrate_summaries(
    plan: DataFrame,
    directory: DataFrame,
    period: ReportPeriod,
    target: str,
    strict: bool = False,
) -> DataFrame:
    """Publish both summaries with the planners' display names and return their column profiles.

    Existing tables with the same names are replaced, including schema, format and partitioning.
    An interrupted run can be completed by rerunning it. See `profile_columns` for the output.
    """
    summaries = [monthly.draft(plan, directory, period), weekly.draft(plan, period)]
    monthly_df, weekly_df = publish(
        [summary.titled() for summary in summaries], target, strict
    )
    return profile_columns(monthly_df, "monthly").union(
        profile_columns(weekly_df, "weekly")
    )


def summary_tables_takeover(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod | None = None,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Replace the planners' summary tables, whatever their schema or layout, and profile them."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    directory = read_table(spark, data_dir, PRODUCT_DIRECTORY)
    period = period or ReportPeriod.today()
    return migrate_summaries(
        plan, directory, period, lasting_folder(spark, target), strict
    )
