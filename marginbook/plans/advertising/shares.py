"""Ad spend as a share of revenue ("drr" in the reports): rolling ratios and subject benchmarks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    unix_date,
)

from marginbook.functions.numbers import cast_to_doubles, null_to_zero
from marginbook.functions.ratios import safe_divide
from marginbook.operators.grains import (
    DAY_KEY,
    MONTH_KEY,
    group_by_article_day,
    sum_measures,
    filter_positive,
    filter_year,
)
from marginbook.operators.subjects import with_subject
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table

PERCENTILES = (10, 50, 90, 99)
# The KLL sketch is exact up to this many values, with a rank error of about 0.1% beyond that.
SKETCH_SIZE = 2048


def trailing_ad_share(plan: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute the ad share over the trailing 7 and 28 calendar days for each past article-day."""
    trailing_cols = {"days_28": _trailing_sum(lit(1), 28).cast("int")}
    metric_cols = []
    for days in (7, 28):
        ads_col = f"ads_{days}"
        revenue_col = f"revenue_{days}"
        trailing_cols[ads_col] = _trailing_sum(col("ads_fact"), days)
        trailing_cols[revenue_col] = _trailing_sum(col("revenue_fact"), days)
        metric_cols += [
            *cast_to_doubles(ads_col, revenue_col),
            safe_divide(ads_col, revenue_col).alias(f"drr_{days}"),
        ]
    return (
        group_by_article_day(plan, before=period.as_of)
        .agg(*sum_measures("ads_fact", "revenue_fact"))
        .withColumn("day_number", unix_date("plan_date"))
        .withColumns(trailing_cols)
        .select(*DAY_KEY, *metric_cols, "days_28")
    )


def _trailing_sum(value: Column, days: int) -> Column:
    """Compute a trailing sum as the difference of two running totals.

    This avoids a sliding window frame, which Spark re-aggregates for every row.
    """

    def running_total(lag_days: int) -> Column:
        window = Window.partitionBy("article").orderBy("day_number")
        return F.sum(value).over(
            window.rangeBetween(Window.unboundedPreceding, -lag_days)
        )

    return running_total(0) - null_to_zero(running_total(days))


def ad_share_quantiles(plan: DataFrame, directory: DataFrame, year: int) -> DataFrame:
    """Estimate ad share percentiles per subject and month for rows with positive spend and revenue.

    Sketches are built per article-month and then merged, so raw rows are never joined to the
    directory and no task has to hold all of a subject's values.
    """
    ad_share = safe_divide("ads_fact", "revenue_fact")
    monthly_sketches = (
        filter_positive(filter_year(plan, year).where("revenue_fact > 0"), "ads_fact")
        .groupBy(MONTH_KEY)
        .agg(kll_sketch_agg_double(ad_share, SKETCH_SIZE).alias("shares"))
    )
    percentiles = [
        kll_sketch_get_quantile_double("shares", lit(percent / 100)).alias(
            f"p{percent}"
        )
        for percent in PERCENTILES
    ]
    row_count = kll_sketch_get_n_double("shares").alias("row_count")
    return (
        with_subject(monthly_sketches, directory)
        .groupBy("subject", "plan_month")
        .agg(kll_merge_agg_double("shares", SKETCH_SIZE).alias("shares"))
        .select("subject", "plan_month", row_count, *percentiles)
    )


def rolling_ad_share(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the trailing 7- and 28-day ad share of revenue per article and day."""
    return trailing_ad_share(read_table(spark, data_dir, SALES_PLAN), period)


def approx_ad_share_quantiles(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate daily ad share benchmarks (median and tail percentiles) per subject and month."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return ad_share_quantiles(
        plan, read_table(spark, data_dir, PRODUCT_DIRECTORY), period.year
    )
