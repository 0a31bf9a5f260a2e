"""Assortment growth analysis: year-over-year revenue decomposition and launch cohorts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    first,
    lead,
    lit,
    trunc,
    when,
)

from marginbook.functions.aggregates import sums, sum_where_or_zero
from marginbook.functions.dates import month_index
from marginbook.functions.numbers import clip_at_zero, cast_to_doubles
from marginbook.functions.ratios import safe_divide
from marginbook.operators.grains import (
    MONTH_KEY,
    filter_date_range,
    sum_measures,
    filter_has_article,
)
from marginbook.operators.subjects import with_subject
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table


def decompose_growth(
    plan: DataFrame, directory: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Split each closed month's year-over-year revenue change by continuing, new and lost articles.

    Only article-months with positive revenue are included.
    ``growth`` is the growth rate of continuing articles only.
    """

    def revenue_for_year(year: int, name: str) -> Column:
        return clip_at_zero(
            sum_where_or_zero(col("plan_year") == year, "revenue_fact")
        ).alias(name)

    article_months = (
        filter_has_article(plan)
        .where(col("plan_year").between(period.year - 1, period.year))
        .where(col("plan_month").between(1, period.closed_months))
        .groupBy(MONTH_KEY)
        .agg(
            revenue_for_year(period.year, "revenue"),
            revenue_for_year(period.year - 1, "revenue_before"),
        )
        .where("revenue > 0 OR revenue_before > 0")
        .withColumn("change", expr("revenue - revenue_before"))
    )
    is_continuing = expr("revenue > 0 AND revenue_before > 0")
    return (
        with_subject(article_months, directory)
        .groupBy("subject", "plan_month")
        .agg(
            count_if(is_continuing).alias("continuing"),
            sum_where_or_zero(is_continuing, "change").alias("continuing_change"),
            sum_where_or_zero(is_continuing, "revenue_before").alias(
                "continuing_before"
            ),
            sum_where_or_zero(~is_continuing, "revenue").alias("new_revenue"),
            sum_where_or_zero(~is_continuing, "revenue_before").alias("lost_revenue"),
            *sums("revenue", "revenue_before"),
        )
        .select(
            "subject",
            "plan_month",
            *cast_to_doubles("revenue", "revenue_before"),
            "continuing",
            *cast_to_doubles("continuing_change", "new_revenue", "lost_revenue"),
            safe_divide("continuing_change", "continuing_before", otherwise=None).alias(
                "growth"
            ),
        )
    )


def track_cohorts(plan: DataFrame, period: ReportPeriod) -> DataFrame:
    """Aggregate articles by cohort (first month with sales) and age, up to the last closed month.

    ``margin_per_launch`` is the cohort's cumulative margin at that age divided by the cohort size.
    """
    first_sales_month = F.min(when(col("revenue_fact") > 0, col("month")))
    cohort_window = Window.partitionBy("cohort").orderBy("age")
    open_month_age = month_index(lit(period.month_start)) - month_index("cohort")
    observed_ages = (
        filter_date_range(filter_has_article(plan), before=period.month_start)
        .groupBy("article", trunc("plan_date", "month").alias("month"))
        .agg(*sum_measures("revenue_fact", "margin_forecast"))
        .withColumn("cohort", first_sales_month.over(Window.partitionBy("article")))
        .where("month >= cohort")
        .groupBy("cohort", (month_index("month") - month_index("cohort")).alias("age"))
        .agg(
            count_if(col("revenue_fact") > 0).alias("selling"),
            *sums("revenue_fact", "margin_forecast"),
        )
        .withColumns(
            {
                "cohort_size": first("selling").over(cohort_window),
                "margin_so_far": F.sum("margin_forecast").over(cohort_window),
                "next_age": coalesce(lead("age").over(cohort_window), open_month_age),
            }
        )
    )
    # Fill gaps by expanding each observed age to cover the missing ages before the next one.
    return observed_ages.selectExpr(
        "*", "explode(sequence(0, next_age - age - 1)) idle"
    ).select(
        "cohort",
        expr("age + idle AS age"),
        "cohort_size",
        expr("IF(idle = 0, selling, 0) AS selling"),
        expr("IF(idle = 0, DOUBLE(revenue_fact), 0) AS revenue_fact"),
        expr("IF(idle = 0, DOUBLE(margin_forecast), 0) AS margin_forecast"),
        safe_divide("margin_so_far", "cohort_size").alias("margin_per_launch"),
    )


def like_for_like_growth(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute revenue growth per subject and month, split by continuing, new and lost articles."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return decompose_growth(
        plan, read_table(spark, data_dir, PRODUCT_DIRECTORY), period
    )


def launch_cohorts(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Report the monthly active article count, revenue and margin of each launch cohort."""
    return track_cohorts(read_table(spark, data_dir, SALES_PLAN), period)
