"""Subject-level plan rollups: period totals and the month-end cash calendar."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, last_day, when

from marginbook.functions.aggregates import sums
from marginbook.functions.numbers import cast_to_doubles, null_to_zero
from marginbook.functions.ratios import safe_divide
from marginbook.operators.grains import (
    MONTH_KEY,
    filter_date_range,
    measure_value,
    sum_measures,
    filter_year,
)
from marginbook.operators.subjects import (
    SCOPE_KEY,
    group_by_scope_and_period,
    with_subject,
)
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table

ROLLUP_MEASURES = (
    "margin_plan",
    "margin_forecast",
    "revenue_plan",
    "revenue_forecast",
    "revenue_fact",
    "ads_fact",
)


def roll_up_subjects(plan: DataFrame, directory: DataFrame, year: int) -> DataFrame:
    """Compute totals and ratios per subject and overall, by month, quarter and year.

    Each article is counted only in its first month within a period. This makes the distinct count
    additive, so the six grouping sets expand subject totals rather than article-level rows.
    """
    article_months = (
        filter_year(plan, year).groupBy(MONTH_KEY).agg(*sum_measures(*ROLLUP_MEASURES))
    )
    article_window = Window.partitionBy("article").orderBy("plan_month")
    subject_months = (
        with_subject(article_months, directory)
        .withColumn("month_before", lag("plan_month", default=0).over(article_window))
        .groupBy("subject", "plan_month", "month_before")
        .agg(count("article").alias("articles"), *sums(*ROLLUP_MEASURES))
    )
    article_count = expr(
        "sum(articles) FILTER (WHERE month_before < first_month) AS articles"
    )
    return (
        group_by_scope_and_period(subject_months, year)
        .agg(article_count, *sums(*ROLLUP_MEASURES))
        .select(
            *SCOPE_KEY,
            "articles",
            *cast_to_doubles(*ROLLUP_MEASURES),
            safe_divide("margin_forecast", "margin_plan").alias("percent_fact"),
            safe_divide("margin_forecast", "revenue_forecast").alias(
                "margin_rate_forecast"
            ),
            safe_divide("ads_fact", "revenue_forecast").alias("drr_fact"),
            safe_divide("margin_forecast + ads_fact", "revenue_forecast").alias(
                "margin_before_drr_fact"
            ),
        )
    )


def cash_calendar(plan: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute planned receipts net of planned ad spend per subject and month, with a YTD balance.

    Receipts are entered as month-to-date totals, so only the last day of each month is used.
    ``articles_missing`` counts articles that have no row on that day and so contribute no receipts.
    """
    cash_at_month_end = when(
        expr("plan_date = last_day(plan_date)"), measure_value("cash_in_plan")
    )
    article_months = (
        filter_date_range(plan)
        .groupBy("article", last_day("plan_date").alias("month_end"))
        .agg(F.sum(cash_at_month_end).alias("cash_in"), *sum_measures("ads_plan"))
    )
    missing_count = count_if(expr("article IS NOT NULL AND cash_in IS NULL"))
    ytd_window = Window.partitionBy("subject", F.year("month_end")).orderBy("month_end")
    return (
        with_subject(article_months, directory)
        .groupBy("subject", "month_end")
        .agg(missing_count.alias("articles_missing"), *sums("cash_in", "ads_plan"))
        .withColumn("net_cash", null_to_zero("cash_in") - col("ads_plan"))
        .withColumn("balance", F.sum("net_cash").over(ytd_window))
        .select(
            "subject",
            "month_end",
            *cast_to_doubles("cash_in", "ads_plan", "net_cash", "balance"),
            "articles_missing",
        )
    )


def subject_period_rollup(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Report totals and ratios per subject and overall, by month, quarter and year."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return roll_up_subjects(
        plan, read_table(spark, data_dir, PRODUCT_DIRECTORY), period.year
    )


def month_end_cash_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned cash receipts with planned ad spend per subject and month."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return cash_calendar(plan, read_table(spark, data_dir, PRODUCT_DIRECTORY))
