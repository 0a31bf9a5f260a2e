"""Weekly metrics that reconcile with monthly ones: ISO weeks, signed values, parsed decimal commas."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    month,
    unix_date,
    weekofyear,
)

from marginbook.functions.aggregates import sum_where
from marginbook.functions.dates import iso_year, week_start
from marginbook.functions.numbers import cast_to_doubles
from marginbook.functions.ratios import safe_divide
from marginbook.operators.grains import (
    filter_date_range,
    measure_value,
    sum_measures,
    filter_has_article,
)
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import SALES_PLAN, read_table

WEEKLY_MEASURES = (
    "margin_plan",
    "margin_forecast",
    "revenue_plan",
    "revenue_forecast",
    "revenue_fact",
)


def _count_distinct_days() -> Column:
    """Count the distinct days with data in a week, using a weekday bitmask."""
    return expr("bit_count(bit_or(shiftleft(1, weekday(plan_date)))) AS days")


def summarize_iso_weeks(plan: DataFrame) -> DataFrame:
    """Aggregate all years by article and ISO week, with closing stock and weekly revenue change.

    Stock is summed per weekday within the weekly aggregation to avoid shuffling daily rows.
    """
    weekday = F.weekday("plan_date")
    closing_stock = coalesce(
        *(sum_where(weekday == day, "stock") for day in reversed(range(7)))
    )
    prev_week_window = (
        Window.partitionBy("article")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    revenue_change = col("revenue_fact") - first("revenue_fact").over(prev_week_window)
    return (
        filter_date_range(filter_has_article(plan))
        .withColumn("stock", measure_value("stock"))
        .groupBy("article", week_start("plan_date").alias("week_start"))
        .agg(
            _count_distinct_days(),
            *sum_measures(*WEEKLY_MEASURES, "ads_fact"),
            F.sum(measure_value("sales_units")).alias("sales"),
            closing_stock.alias("closing_stock"),
        )
        .select(
            "article",
            "week_start",
            iso_year("week_start").alias("iso_year"),
            weekofyear("week_start").alias("iso_week"),
            "days",
            *cast_to_doubles(*WEEKLY_MEASURES, "sales", "ads_fact", "closing_stock"),
            safe_divide("ads_fact", "revenue_fact").alias("drr_fact"),
            revenue_change.cast("double").alias("revenue_change"),
        )
    )


def track_month_to_date_by_week(plan: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute month-to-date plan and forecast for the year's weeks, split at month boundaries."""
    keys = ["article", "month", "week_start"]
    mtd_window = Window.partitionBy("article", "month").orderBy("week_start")
    full_month_window = mtd_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_totals = {
        "month_plan": F.sum("revenue_plan").over(full_month_window),
        "cum_plan": F.sum("revenue_plan").over(mtd_window),
        "cum_forecast": F.sum("revenue_forecast").over(mtd_window),
    }
    return (
        filter_date_range(
            filter_has_article(plan), period.year_start, period.next_year_start
        )
        .withColumns(
            {"month": month("plan_date"), "week_start": week_start("plan_date")}
        )
        .groupBy(keys)
        .agg(_count_distinct_days(), *sum_measures("revenue_plan", "revenue_forecast"))
        .withColumns(window_totals)
        .select(
            *keys,
            "days",
            *cast_to_doubles("revenue_plan", "revenue_forecast", *window_totals),
            safe_divide("cum_plan", "month_plan").alias("percent_plan"),
            safe_divide("cum_forecast", "month_plan").alias("percent_fact"),
        )
    )


def iso_week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics for full ISO weeks across years, including losses and closing stock."""
    return summarize_iso_weeks(read_table(spark, data_dir, SALES_PLAN))


def split_week_attainment(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Split weeks at month boundaries and compare the cumulative forecast with the monthly plan."""
    return track_month_to_date_by_week(read_table(spark, data_dir, SALES_PLAN), period)
