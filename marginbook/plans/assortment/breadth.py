"""Approximate distinct counts of articles sold, using persisted, mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from marginbook.functions.aggregates import sums
from marginbook.operators.grains import MONTH_KEY, filter_has_article, filter_year
from marginbook.operators.subjects import group_by_scope_and_period, with_subject
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sinks import StoredTable, output_folder
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table

# 2^15 HyperLogLog buckets: at most 32 kB per sketch, with a standard error of about 0.6%.
SKETCH_BITS = 15


def sketch_selling_articles(
    plan: DataFrame, directory: DataFrame, year: int
) -> DataFrame:
    """Count rows with positive revenue and sketch their articles, per subject and month."""
    sales = filter_has_article(filter_year(plan, year)).where("revenue_fact > 0")
    article_months = sales.groupBy(MONTH_KEY).agg(count("*").alias("row_count"))
    # Hash the article code first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("article"), SKETCH_BITS).alias("sketch")
    subject_months = with_subject(article_months, directory).groupBy(
        "subject", "plan_month"
    )
    return subject_months.agg(*sums("row_count"), sketch)


def count_from_sketches(sketches: DataFrame, year: int) -> DataFrame:
    """Roll up row counts and distinct article estimates by month, quarter and year.

    The result includes both per-subject and overall totals.
    """
    article_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("articles")
    return group_by_scope_and_period(sketches, year).agg(
        *sums("row_count"), article_count
    )


def approx_selling_articles(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Persist a sketch per subject and month, then estimate the distinct articles sold."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    directory = read_table(spark, data_dir, PRODUCT_DIRECTORY)
    table = StoredTable(
        spark, f"{output_folder(spark, output_dir)}/selling_sketches/{period.year}"
    )
    table.replace(sketch_selling_articles(plan, directory, period.year))
    return count_from_sketches(table.read(), period.year)
