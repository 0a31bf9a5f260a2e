"""Ad budget overruns and regression of orders on ad spend."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    regr_intercept,
    regr_slope,
    trunc,
    var_pop,
    when,
)

from marginbook.functions.aggregates import sum_where_or_zero
from marginbook.functions.numbers import cast_to_doubles
from marginbook.functions.ratios import safe_divide
from marginbook.operators.grains import (
    article_date_window,
    group_by_article_day,
    sum_measures,
    filter_filled,
)
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import SALES_PLAN, read_table


def find_budget_overruns(plan: DataFrame) -> DataFrame:
    """Find article-months over a positive ad budget, with spend and orders after the overrun."""
    month_to_date = article_date_window("month_start")
    whole_month = month_to_date.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Spend is never negative, so once a month exceeds its budget it stays over budget.
    is_after_overrun = expr("spent - ads_fact > budget")
    return (
        group_by_article_day(plan)
        .agg(*sum_measures("ads_plan", "ads_fact", "orders_fact"))
        .withColumn("month_start", trunc("plan_date", "month"))
        .withColumns(
            {
                "budget": F.sum("ads_plan").over(whole_month),
                "spent": F.sum("ads_fact").over(month_to_date),
            }
        )
        .where("budget > 0 AND spent > budget")
        .groupBy("article", "month_start", "budget")
        .agg(
            F.min("plan_date").alias("overrun_date"),
            sum_where_or_zero(is_after_overrun, "ads_fact").alias("spent_after"),
            sum_where_or_zero(is_after_overrun, "orders_fact").alias("orders_after"),
            F.max("spent").alias("spent"),
        )
        .withColumn("overrun", expr("spent - budget"))
        .select(
            "article",
            "month_start",
            *cast_to_doubles("budget", "spent", "overrun"),
            "overrun_date",
            *cast_to_doubles("spent_after", "orders_after"),
        )
    )


def fit_ad_response(
    plan: DataFrame, period: ReportPeriod, min_days: int = 28
) -> DataFrame:
    """Fit a least-squares regression of daily orders on daily ad spend for each article.

    Only days with both measures populated and articles with non-constant spend are included. The
    slope measures association, not causation. ``r_squared`` is null where orders are constant.
    """
    x, y = col("ads_fact"), col("orders_fact")
    return (
        group_by_article_day(
            filter_filled(plan, "orders_fact", "ads_fact"), before=period.as_of
        )
        .agg(*sum_measures("ads_fact", "orders_fact"))
        .groupBy("article")
        .agg(
            count("*").cast("int").alias("days"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            when(F.min(x) < F.max(x), var_pop(x)).alias("spend_variance"),
            when(F.min(y) < F.max(y), var_pop(y)).alias("orders_variance"),
        )
        .where((col("days") >= min_days) & isnotnull("spend_variance"))
        .withColumn(
            "r_squared",
            safe_divide("slope * slope * spend_variance", "orders_variance", None),
        )
        .select("article", "days", "slope", "intercept", "r_squared")
    )


def ad_budget_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each article exceeded its monthly ad budget, and subsequent spend and orders."""
    return find_budget_overruns(read_table(spark, data_dir, SALES_PLAN))


def ad_response_fit(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the order value associated with each extra rouble of daily ad spend, per article."""
    return fit_ad_response(read_table(spark, data_dir, SALES_PLAN), period)
