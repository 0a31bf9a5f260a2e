"""Helpers for mapping each article to exactly one subject and rolling up subjects by period."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    format_string,
    inline,
    lit,
    struct,
)

from marginbook.operators.grains import filter_has_article

SCOPE_KEY = ["scope", "subject", "period"]


def get_article_subjects(directory: DataFrame) -> DataFrame:
    """Deduplicate the directory by article, keeping the first subject in binary sort order."""
    return (
        filter_has_article(directory)
        .groupBy("article")
        .agg(F.min("subject").alias("subject"))
    )


def with_subject(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``subject`` without duplicating rows; null for articles missing from the directory.

    ``df`` should already be aggregated by article and period. The directory grows with the
    assortment, so there is no broadcast hint: Spark broadcasts it only while it is small enough.
    """
    return df.join(get_article_subjects(directory), "article", "left")


def group_by_scope_and_period(subject_months: DataFrame, year: int) -> GroupedData:
    """Group subject-months by month, quarter and year, per subject and for the whole business.

    The grouping keys are ``scope`` ('subject' or 'all'), ``subject`` and ``period``, formatted as
    '2025-03', '2025-Q1' or '2025'. Aggregates can also use the period's ``first_month``.
    """
    quarter = expr("(plan_month + 2) DIV 3")
    periods = [
        (format_string(f"{year}-%02d", "plan_month"), col("plan_month")),
        (format_string(f"{year}-Q%d", quarter), 3 * quarter - 2),
        (lit(str(year)), lit(1)),
    ]
    period_structs = [
        struct(label.alias("period"), start.alias("first_month"))
        for label, start in periods
    ]
    return (
        subject_months.select("*", inline(array(*period_structs)))
        .withColumn("scope", explode(lit(["subject", "all"])))
        .withColumn("subject", expr("IF(scope = 'subject', subject, NULL)"))
        .groupBy(SCOPE_KEY)
    )
