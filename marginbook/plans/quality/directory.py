"""Check how well the product directory covers the plan's articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from marginbook.functions.codes import normalize_code
from marginbook.functions.numbers import clip_at_zero, cast_to_doubles
from marginbook.operators.grains import sum_measures, filter_has_article, filter_year
from marginbook.operators.spelling import match_within_one_edit
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table


def measure_coverage(plan: DataFrame, directory: DataFrame, year: int) -> DataFrame:
    """Return the coverage status of every article in the year's plan or in the directory.

    ``overcounted_revenue`` is the excess that extra directory entries cause in the monthly summary.
    """
    plan_stats = (
        filter_has_article(filter_year(plan, year))
        .groupBy("article")
        .agg(count("*").alias("plan_rows"), *sum_measures("revenue_fact"))
    )
    directory_stats = (
        filter_has_article(directory)
        .groupBy("article")
        .agg(
            count("*").alias("directory_rows"),
            count_distinct("subject").alias("subjects"),
        )
    )
    status = (
        when(col("plan_rows") == 0, "unused")
        .when(col("directory_rows") == 0, "unlisted")
        .when(col("subjects") > 1, "ambiguous")
        .when(col("directory_rows") > 1, "repeated")
        .when(col("subjects") == 0, "no_subject")
        .otherwise("ok")
    )
    overcounted_revenue = col("revenue_fact") * clip_at_zero(col("directory_rows") - 1)
    count_columns = ["plan_rows", "directory_rows", "subjects"]
    return (
        plan_stats.join(directory_stats, "article", "full")
        .fillna(0)
        .withColumns({"status": status, "overcounted_revenue": overcounted_revenue})
        .select(
            "article",
            "status",
            *count_columns,
            *cast_to_doubles("revenue_fact", "overcounted_revenue")
        )
    )


def fuzzy_match_articles(plan: DataFrame, directory: DataFrame) -> DataFrame:
    """Match each unlisted plan article to the closest directory codes, after `normalize_code`.

    ``distance`` is the edit distance (0 or 1), ``candidates`` counts the codes at that distance,
    and ``matched_article`` is the first of them. Codes more than one edit away never match.
    """

    def to_match_input(codes: DataFrame) -> DataFrame:
        return codes.select(
            col("article").alias("name"), normalize_code("article").alias("form")
        )

    directory_articles = filter_has_article(directory).select("article").distinct()
    plan_articles = filter_has_article(plan).select("article").distinct()
    # Both sides are shuffled by article already, so broadcasting one would save nothing.
    directory_lookup = directory_articles.withColumn("is_listed", lit(True)).hint(
        "merge"
    )
    # Spark would push an anti join below the distinct and shuffle every plan row by article.
    joined = plan_articles.join(directory_lookup, "article", "left")
    unlisted = joined.where("is_listed IS NULL")
    matches = match_within_one_edit(
        to_match_input(unlisted), to_match_input(directory_articles)
    )
    return matches.withColumnsRenamed({"name": "article", "match": "matched_article"})


def directory_coverage(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Report articles missing from or duplicated in the directory, and the overcounted revenue."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return measure_coverage(
        plan, read_table(spark, data_dir, PRODUCT_DIRECTORY), period.year
    )


def article_spelling_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a directory code for each plan article that has no exact match."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return fuzzy_match_articles(plan, read_table(spark, data_dir, PRODUCT_DIRECTORY))
