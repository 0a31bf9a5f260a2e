"""Deterministic sampling of article-days, for auditing against the marketplace's statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, least, lit, month, sha2, struct

from marginbook.functions.numbers import cast_to_doubles
from marginbook.operators.grains import DAY_KEY, group_by_article_day, sum_measures
from marginbook.operators.ordering import top_n_per_group
from marginbook.operators.subjects import with_subject
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table


def draw_stratified_sample(
    plan: DataFrame, directory: DataFrame, period: ReportPeriod, sample_size: int = 20
) -> DataFrame:
    """Sample up to ``sample_size`` article-days with non-zero revenue per subject and month.

    The lowest hashes of article and date are selected, so the sample is reproducible and new rows
    change it little. A stratum's weights sum to its size, so weighted sums estimate its totals.
    """
    daily_revenue = (
        group_by_article_day(plan, period.year_start, period.next_year_start)
        .agg(*sum_measures("revenue_fact"))
        .where("revenue_fact != 0")
    )
    stratum = struct("subject", month("plan_date").alias("month"))
    population = with_subject(daily_revenue, directory).withColumn("stratum", stratum)
    key_hash = sha2(concat_ws("|", "article", col("plan_date").cast("string")), 256)
    stratum_sizes = population.groupBy("stratum").agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(sample_size))
    return (
        top_n_per_group(population, ["stratum"], [key_hash], sample_size)
        .join(stratum_sizes, "stratum")
        .withColumn("weight", weight)
        .select(
            *DAY_KEY,
            "stratum.*",
            *cast_to_doubles("revenue_fact"),
            "stratum_size",
            "weight"
        )
    )


def audit_sample(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Draw a deterministic, weighted sample of article-days, stratified by subject and month."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return draw_stratified_sample(
        plan, read_table(spark, data_dir, PRODUCT_DIRECTORY), period
    )
