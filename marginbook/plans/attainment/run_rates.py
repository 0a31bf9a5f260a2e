"""Run-rate reports comparing actuals with the plan to date, by month, day and year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, last_day, when

from marginbook.functions.aggregates import sum_where_or_zero
from marginbook.functions.numbers import clip_at_zero, cast_to_doubles
from marginbook.functions.ratios import prorate, safe_divide
from marginbook.operators.grains import (
    DAY_KEY,
    MONTH_KEY,
    article_date_window,
    group_by_article_day,
    filter_date_range,
    sum_measures,
    filter_has_article,
    filter_year,
)
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import SALES_PLAN, read_table


def compare_revenue_to_due_plan(plan: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compare each article's monthly and year-to-date revenue with the plan due to date.

    Past months are due in full, the open month is prorated by elapsed days, and future months
    are not due.
    """
    # Keep amounts due scaled by the open month's day count so that comparisons are exact.
    days_in_month = period.days_in_month
    days_due = (
        when(col("plan_month") < period.open_month, days_in_month)
        .when(col("plan_month") == period.open_month, period.as_of.day - 1)
        .otherwise(0)
    )
    status = (
        when(col("due") <= 0, "not_due")
        .when(col("revenue_fact") * days_in_month < col("due"), "behind")
        .otherwise("on_track")
    )
    ytd_window = Window.partitionBy("article").orderBy("plan_month")
    return (
        filter_year(plan, period.year)
        .groupBy(MONTH_KEY)
        .agg(*sum_measures("revenue_plan", "revenue_fact"))
        .withColumn("due", col("revenue_plan") * days_due)
        .withColumns(
            {
                "revenue_due": col("due").cast("double") / days_in_month,
                "ytd_due": F.sum("due").over(ytd_window).cast("double") / days_in_month,
                "ytd_fact": F.sum("revenue_fact").over(ytd_window),
            }
        )
        .select(
            *MONTH_KEY,
            *cast_to_doubles("revenue_plan", "revenue_fact"),
            (days_due / days_in_month).alias("elapsed"),
            "revenue_due",
            safe_divide("revenue_fact", "revenue_due").alias("tempo"),
            *cast_to_doubles("ytd_due", "ytd_fact"),
            safe_divide("ytd_fact", "ytd_due").alias("ytd_tempo"),
            status.alias("status"),
        )
    )


def margin_to_date(plan: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute month-to-date margin and the daily margin needed to meet plan, per past article-day."""
    mtd_window = article_date_window("month_end")
    full_month_window = mtd_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        group_by_article_day(plan)
        .agg(*sum_measures("margin_plan", "margin_forecast"))
        .withColumn("month_end", last_day("plan_date"))
        .withColumns(
            {
                "month_plan": F.sum("margin_plan").over(full_month_window),
                "margin_to_date": F.sum("margin_forecast").over(mtd_window),
            }
        )
        .where(col("plan_date") < period.as_of)
        .withColumns(
            {
                "runrate": prorate(
                    "month_plan", through="plan_date", month_of="plan_date"
                ),
                "needed": clip_at_zero(expr("month_plan - margin_to_date")),
                "days_left": datediff("month_end", "plan_date"),
            }
        )
        .select(
            *DAY_KEY,
            *cast_to_doubles("month_plan", "margin_to_date", "runrate"),
            safe_divide("margin_to_date", "month_plan").alias("percent_fact"),
            safe_divide("margin_to_date", "runrate").alias("tempo"),
            safe_divide("needed", "days_left", otherwise=None).alias("needed_per_day"),
        )
    )


def project_year(
    plan: DataFrame, period: ReportPeriod, pace_days: int = 28
) -> DataFrame:
    """Project each article's annual revenue as actuals plus the remaining plan scaled by ``pace``.

    ``pace`` is the actual-to-plan ratio over the last ``pace_days``, or 1 if nothing was planned.
    """
    is_past = col("plan_date") < period.as_of
    is_recent = is_past & (col("plan_date") >= period.days_ago(pace_days))
    return (
        filter_date_range(
            filter_has_article(plan), period.year_start, period.next_year_start
        )
        .groupBy("article")
        .agg(
            sum_where_or_zero(is_past, "revenue_plan").alias("past_plan"),
            sum_where_or_zero(~is_past, "revenue_plan").alias("remaining_plan"),
            sum_where_or_zero(is_past, "revenue_fact").alias("fact_to_date"),
            sum_where_or_zero(is_recent, "revenue_plan").alias("recent_plan"),
            sum_where_or_zero(is_recent, "revenue_fact").alias("recent_fact"),
        )
        .withColumn("year_plan", expr("past_plan + remaining_plan"))
        .withColumn("pace", safe_divide("recent_fact", "recent_plan", otherwise=1.0))
        .withColumn("outlook", expr("fact_to_date + pace * remaining_plan"))
        .select(
            "article",
            *cast_to_doubles(
                "year_plan", "fact_to_date", "remaining_plan", "pace", "outlook"
            ),
            safe_divide("outlook", "year_plan").alias("attainment"),
            safe_divide(
                "greatest(year_plan - fact_to_date, 0)", "remaining_plan"
            ).alias("needed_pace"),
        )
    )


def calendar_run_rate(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each month's revenue with the plan prorated by elapsed calendar days."""
    return compare_revenue_to_due_plan(read_table(spark, data_dir, SALES_PLAN), period)


def month_to_date_attainment(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Track each article's month-to-date margin against the month's run rate, day by day."""
    return margin_to_date(read_table(spark, data_dir, SALES_PLAN), period)


def year_end_outlook(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Project each article's annual revenue from its actuals and recent plan attainment."""
    return project_year(read_table(spark, data_dir, SALES_PLAN), period)
