"""Articles in the same subject with similar monthly order patterns, for use as planning analogs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr, lit

from marginbook.functions.dates import month_index
from marginbook.operators.grains import (
    filter_closed_months,
    filter_date_range,
    filter_has_article,
)
from marginbook.operators.neighbours import nearest_neighbours
from marginbook.operators.subjects import with_subject
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table

MIN_MONTHS_WITH_ORDERS = 3


def find_analogs(
    plan: DataFrame, directory: DataFrame, period: ReportPeriod, k: int = 5
) -> DataFrame:
    """Find each article's ``k`` closest analogs in its subject over the year's closed months."""
    df = filter_closed_months(plan, period).withColumn("month", col("plan_month") - 1)
    return _find_most_similar(df, directory, period.closed_months, k)


def find_recent_analogs(
    plan: DataFrame,
    directory: DataFrame,
    period: ReportPeriod,
    num_months: int = 9,
    k: int = 5,
) -> DataFrame:
    """Like `find_analogs`, but use the last ``num_months`` closed months by date, across years."""
    month_offset = month_index(lit(period.month_start)) - 1 - month_index("plan_date")
    since = period.month_start - timedelta(days=31 * num_months)
    df = filter_date_range(plan, since, period.month_start).withColumn(
        "month", month_offset
    )
    return _find_most_similar(df, directory, num_months, k)


def _find_most_similar(
    df: DataFrame, directory: DataFrame, num_months: int, k: int
) -> DataFrame:
    """Rank analogs by the cosine similarity of their monthly order vectors.

    ``month`` is a zero-based index. Negative monthly totals are clipped to 0.
    """
    monthly_orders_sql = ", ".join(
        f"greatest(sum(orders_fact) FILTER (WHERE month = {month}), 0)"
        for month in range(num_months)
    )
    order_vectors = (
        filter_has_article(df)
        .groupBy("article")
        .agg(expr(f"array({monthly_orders_sql})").cast("array<double>").alias("curve"))
        .where(
            array_size(F.filter("curve", lambda total: total > 0))
            >= MIN_MONTHS_WITH_ORDERS
        )
    )
    matched_articles = with_subject(order_vectors, directory).where(
        "subject IS NOT NULL"
    )
    points = matched_articles.selectExpr(
        "subject AS `group`", "article AS id", "curve AS vector"
    )
    return nearest_neighbours(points, num_months, k).selectExpr(
        "id AS article",
        "place",
        "`group` AS subject",
        "neighbour AS analog",
        "similarity",
    )


def analog_articles(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """For each article, find the five in the same subject with the most similar monthly orders."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return find_analogs(plan, read_table(spark, data_dir, PRODUCT_DIRECTORY), period)
