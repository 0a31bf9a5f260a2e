"""Stock availability: past stockouts, forecast runouts and dead stock.

A blank stock cell means the level is unknown, so these jobs distinguish it from an explicit 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expr,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    row_number,
    unix_date,
    when,
)

from marginbook.functions.aggregates import sums
from marginbook.functions.numbers import clip_at_zero, cast_to_doubles
from marginbook.operators.grains import (
    article_date_window,
    group_by_article_day,
    measure_or_null,
    sum_measures,
    filter_filled,
)
from marginbook.operators.subjects import with_subject
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table


def find_stockouts(plan: DataFrame, period: ReportPeriod) -> DataFrame:
    """Return each run of consecutive past days with zero stock, and its missed planned revenue.

    A run is ``restocked`` if the next calendar day has stock.
    """
    window = article_date_window()
    has_next_day = lead("plan_date").over(window).eqNullSafe(date_add("plan_date", 1))
    return (
        group_by_article_day(filter_filled(plan, "stock"), before=period.as_of)
        .agg(*sum_measures("stock", "revenue_plan", "revenue_fact"))
        .withColumn("is_followed", has_next_day)
        .where("stock = 0")
        .withColumn("run", unix_date("plan_date") - row_number().over(window))
        .groupBy("article", "run")
        .agg(
            F.min("plan_date").alias("first_day"),
            F.max("plan_date").alias("last_day"),
            count("*").cast("int").alias("days"),
            max_by("is_followed", "plan_date").alias("restocked"),
            *sums("revenue_plan", "revenue_fact"),
        )
        .withColumn("missed_revenue", clip_at_zero(expr("revenue_plan - revenue_fact")))
        .select(
            "article",
            "first_day",
            "last_day",
            "days",
            *cast_to_doubles("revenue_plan", "revenue_fact", "missed_revenue"),
            "restocked",
        )
    )


def forecast_runouts(plan: DataFrame, period: ReportPeriod) -> DataFrame:
    """Find when, if ever, cumulative forecast sales exceed each article's latest stock count."""
    is_past = col("plan_date") < period.as_of
    running_window = article_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forecast_demand = when(~is_past, clip_at_zero("sales_units"))
    return (
        group_by_article_day(plan)
        .agg(
            F.sum(when(is_past, measure_or_null("stock"))).alias("stock"),
            *sum_measures("sales_units"),
        )
        .select(
            "article",
            "plan_date",
            F.max(_stock_count_date()).over(running_window).alias("stock_date"),
            last("stock", ignorenulls=True).over(running_window).alias("stock"),
            F.sum(forecast_demand).over(running_window).alias("needed"),
        )
        .where(~is_past & isnotnull("stock_date"))
        .groupBy("article", "stock_date", "stock")
        .agg(
            F.max("needed").alias("units_needed"),
            expr("min(plan_date) FILTER (WHERE needed > stock) AS runout_date"),
        )
        .select(
            "article",
            "stock_date",
            *cast_to_doubles("stock", "units_needed"),
            "runout_date",
            datediff("runout_date", lit(period.as_of)).alias("days_of_cover"),
            clip_at_zero(expr("units_needed - stock"))
            .cast("double")
            .alias("shortfall"),
        )
    )


def find_dead_stock(
    plan: DataFrame,
    directory: DataFrame,
    period: ReportPeriod,
    max_idle_days: int = 30,
    freshness_days: int = 7,
) -> DataFrame:
    """Return in-stock articles that have had no orders for more than ``max_idle_days``.

    The stock count must date from the last ``freshness_days``. An article that was never ordered
    counts as idle since its first day.
    """
    idle_since = coalesce("last_order_date", "first_day")
    idle_articles = (
        group_by_article_day(plan, before=period.as_of)
        .agg(
            F.sum(measure_or_null("stock")).alias("stock"),
            *sum_measures("money_in_goods", "orders_fact"),
        )
        .withColumn("stock_date", _stock_count_date())
        .groupBy("article")
        .agg(
            F.min("plan_date").alias("first_day"),
            expr("max(plan_date) FILTER (WHERE orders_fact > 0) AS last_order_date"),
            *(
                max_by(name, "stock_date").alias(name)
                for name in ("stock", "money_in_goods")
            ),
            F.max("stock_date").alias("stock_date"),
        )
        .withColumn("idle_days", datediff(lit(period.as_of), idle_since))
        .where(
            (col("stock") > 0) & (col("stock_date") >= period.days_ago(freshness_days))
        )
        .where(col("idle_days") > max_idle_days)
    )
    return with_subject(idle_articles, directory).select(
        "article",
        "subject",
        "stock_date",
        *cast_to_doubles("stock", "money_in_goods"),
        "last_order_date",
        "idle_days",
    )


def _stock_count_date() -> Column:
    return when(isnotnull("stock"), col("plan_date"))


def stockout_spells(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Find each stockout period and the planned revenue missed during it."""
    return find_stockouts(read_table(spark, data_dir, SALES_PLAN), period)


def stock_runout_dates(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Report when current stock runs out under forecast sales, and the shortfall in units."""
    return forecast_runouts(read_table(spark, data_dir, SALES_PLAN), period)


def dead_stock(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """List articles that hold stock but have had no orders for more than 30 days."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return find_dead_stock(plan, read_table(spark, data_dir, PRODUCT_DIRECTORY), period)
