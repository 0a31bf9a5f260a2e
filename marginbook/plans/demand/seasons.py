"""Monthly seasonal factors per subject, adjusted for assortment changes.

A subject's raw monthly totals confound seasonality with assortment size. Instead, an article's
orders per row are modelled as its own level times its subject's monthly factor. The two are fitted
alternately: each iteration updates the levels given the factors, then the factors given the levels.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, avg, col, count, expr, inline

from marginbook.functions.aggregates import sums
from marginbook.operators.grains import filter_date_range, filter_has_article
from marginbook.operators.skew import join_skewed
from marginbook.operators.subjects import with_subject
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sinks import materialize
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table

FIT_ITERATIONS = 20
MONTHS = range(1, 13)


def aggregate_monthly_orders(
    plan: DataFrame, directory: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Aggregate ``orders`` and ``row_count`` by article and month of year, over closed months.

    Rows with null or negative orders are ignored, and groups with no orders are dropped.
    """
    monthly_orders = (
        filter_date_range(
            filter_has_article(plan).where("orders_fact >= 0"),
            before=period.month_start,
        )
        .groupBy("article", F.month("plan_date").alias("month"))
        .agg(
            F.sum("orders_fact").cast("double").alias("orders"),
            count("*").alias("row_count"),
        )
        .where("orders > 0")
    )
    return with_subject(monthly_orders, directory)


def fit_seasonal_indices(
    monthly_orders: DataFrame, iterations: int = FIT_ITERATIONS
) -> DataFrame:
    """Fit a ``seasonal_index`` per subject and month, normalized to a mean of 1 per subject.

    Monthly values are packed into one row per article and materialized once. Each iteration scans
    those rows and aggregates them to twelve values per subject, so no task holds a whole subject.
    """
    articles = materialize(
        monthly_orders.groupBy("subject", "article").agg(
            *sums("orders"),
            _build_month_array("sum(orders) FILTER (WHERE month = {month})").alias(
                "month_orders"
            ),
            _build_month_array("sum(row_count) FILTER (WHERE month = {month})").alias(
                "row_counts"
            ),
        )
    )
    exposure_sql = " + ".join(
        f"coalesce(row_counts[{m - 1}] * factors[{m - 1}], 0)" for m in MONTHS
    )
    updated_factors = _build_month_array(
        "sum(month_orders[{at}]) / sum(row_counts[{at}] * level)"
    ).alias("factors")

    def run_iteration(with_factors: DataFrame, *extra_aggs: Column) -> DataFrame:
        with_levels = with_factors.withColumn(
            "level", expr(f"orders / ({exposure_sql})")
        )
        return with_levels.groupBy("subject").agg(updated_factors, *extra_aggs)

    with_factors = articles.withColumn("factors", _build_month_array("1D"))
    for _ in range(iterations - 1):
        with_factors = join_skewed(articles, run_iteration(with_factors), ["subject"])
    fitted = run_iteration(
        with_factors, _build_month_array("count(row_counts[{at}])").alias("articles")
    )
    month_factors = fitted.withColumn("month", _build_month_array("{month}")).select(
        "subject", inline(arrays_zip("month", "articles", "factors"))
    )
    seasonal_index = col("factors") / avg("factors").over(Window.partitionBy("subject"))
    return (
        month_factors.where("articles > 0")
        .withColumn("seasonal_index", seasonal_index)
        .drop("factors")
    )


def _build_month_array(sql_template: str) -> Column:
    """Build an array of one expression per month, filling ``{month}`` (1-12) and ``{at}`` (0-11)."""
    return array(
        *(expr(sql_template.format(month=month, at=month - 1)) for month in MONTHS)
    )


def seasonal_indices(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute monthly seasonal factors per subject, for phasing a plan."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return fit_seasonal_indices(
        aggregate_monthly_orders(
            plan, read_table(spark, data_dir, PRODUCT_DIRECTORY), period
        )
    )
