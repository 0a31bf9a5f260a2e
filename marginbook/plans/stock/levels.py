"""Stock levels and valuation: month-end snapshots, daily inventory value and cost revaluations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lag,
    last_day,
    lead,
    least,
    lit,
    max_by,
    sequence,
)

from marginbook.functions.aggregates import sums
from marginbook.functions.numbers import cast_to_doubles
from marginbook.functions.ratios import safe_divide, divide_to_cents
from marginbook.operators.grains import (
    DAY_KEY,
    article_date_window,
    group_by_article_day,
    sum_measures,
    filter_filled,
    filter_positive,
)
from marginbook.operators.subjects import with_subject
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table

CLOSING_MEASURES = ("stock_ff", "stock_wb_transit", "money_in_goods")


def compute_closing_stock(plan: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute closing stock and turnover (stock divided by sales) per article and month.

    The snapshot is the month's latest day with data before the as-of date. It is flagged
    ``is_stale`` if it predates both the month end and yesterday.
    """
    expected_date = least("month_end", lit(period.yesterday))
    return (
        group_by_article_day(plan, before=period.as_of)
        .agg(*sum_measures(*CLOSING_MEASURES, "sales_units"))
        .groupBy("article", last_day("plan_date").alias("month_end"))
        .agg(
            F.max("plan_date").alias("snapshot_date"),
            *(max_by(name, "plan_date").alias(name) for name in CLOSING_MEASURES),
            F.sum("sales_units").alias("sales"),
        )
        .select(
            "article",
            "month_end",
            "snapshot_date",
            (col("snapshot_date") < expected_date).alias("is_stale"),
            *cast_to_doubles(*CLOSING_MEASURES, "sales"),
            safe_divide("stock_wb_transit", "sales").alias("turnover"),
            safe_divide("stock_ff + stock_wb_transit", "sales").alias("turnover_mp"),
        )
    )


def compute_daily_inventory_value(
    plan: DataFrame, directory: DataFrame, period: ReportPeriod, max_fill_days: int = 7
) -> DataFrame:
    """Compute inventory value per subject for each calendar day before the as-of date.

    Each value is forward-filled until the article's next one, for at most ``max_fill_days``; after
    that the article is excluded. ``carried`` counts the articles with a forward-filled value.
    """
    valid_until = least(
        date_add("plan_date", max_fill_days),
        date_sub(lead("plan_date").over(article_date_window()), 1),
        lit(period.yesterday),
    )
    daily_values = (
        group_by_article_day(filter_filled(plan, "money_in_goods"), before=period.as_of)
        .agg(*sum_measures("money_in_goods"))
        .withColumn("greatest_age", datediff(valid_until, "plan_date"))
    )
    return (
        with_subject(daily_values, directory)
        .withColumn("age", explode(sequence(lit(0), "greatest_age")))
        .groupBy("subject", date_add("plan_date", "age").alias("plan_date"))
        .agg(
            count("*").alias("articles"),
            count_if(col("age") > 0).alias("carried"),
            F.sum("money_in_goods").cast("double").alias("money_in_goods"),
        )
    )


def find_revaluations(plan: DataFrame) -> DataFrame:
    """Find the days when an article's stock-weighted unit cost, rounded to kopecks, changes.

    Only rows with positive stock and unit cost are used. ``revaluation`` is the resulting change
    in inventory value.
    """
    window = article_date_window()
    return (
        group_by_article_day(filter_positive(plan, "stock", "unit_cost"))
        .agg(F.sum(expr("stock * unit_cost")).alias("stock_value"), *sums("stock"))
        .select(
            *DAY_KEY,
            "stock",
            divide_to_cents("stock_value", "stock").alias("unit_cost"),
        )
        .withColumns(
            {
                "previous_date": lag("plan_date").over(window),
                "previous_cost": lag("unit_cost").over(window),
            }
        )
        .where("unit_cost != previous_cost")
        .withColumn("revaluation", expr("(unit_cost - previous_cost) * stock"))
        .select(
            *DAY_KEY,
            "previous_date",
            *cast_to_doubles("previous_cost", "unit_cost", "stock", "revaluation"),
        )
    )


def month_end_stock(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return closing stock, inventory value and turnover per article and month."""
    return compute_closing_stock(read_table(spark, data_dir, SALES_PLAN), period)


def daily_money_in_goods(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return inventory value per subject and day, forward-filling short gaps."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return compute_daily_inventory_value(
        plan, read_table(spark, data_dir, PRODUCT_DIRECTORY), period
    )


def unit_cost_revaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change in an article's unit cost and its effect on inventory value."""
    return find_revaluations(read_table(spark, data_dir, SALES_PLAN))
