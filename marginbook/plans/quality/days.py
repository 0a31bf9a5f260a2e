"""Checks that the plan has one row per article and day, with period keys that match its date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    isnull,
    lag,
    lit,
    month,
    sequence,
    trunc,
    when,
    year,
)

from marginbook.functions.dates import iso_year, month_index
from marginbook.functions.numbers import cast_to_doubles, null_to_zero
from marginbook.operators.grains import (
    DAY_KEY,
    article_date_window,
    filter_date_range,
    sum_measures,
    filter_has_article,
    with_plan_date,
)
from marginbook.sources import SALES_PLAN, read_table
from marginbook.sources.schemas import PLAN_VALUE_COLUMNS

REVENUE_COLUMNS = ("revenue_plan", "revenue_fact")


def find_period_mismatches(plan: DataFrame) -> DataFrame:
    """Aggregate rows that the two summaries assign to different periods, by first failed check."""
    mismatch_reason = (
        when(isnull("plan_date"), "no_date")
        .when(isnull("plan_year"), "no_year")
        .when(expr("(plan_month BETWEEN 1 AND 12) IS NOT TRUE"), "bad_month")
        .when(col("plan_year") != year("plan_date"), "year_differs")
        .when(col("plan_month") != month("plan_date"), "month_differs")
        .when(iso_year("plan_date") != year("plan_date"), "week_of_other_year")
    )
    group_keys = ["problem", "plan_year", "plan_month"]
    return (
        with_plan_date(plan)
        .withColumn("problem", mismatch_reason)
        .where("problem IS NOT NULL")
        .groupBy(group_keys)
        .agg(
            count("*").alias("row_count"),
            count_distinct("article").alias("articles"),
            *sum_measures(*REVENUE_COLUMNS),
        )
        .select(
            *group_keys, "row_count", "articles", *cast_to_doubles(*REVENUE_COLUMNS)
        )
    )


def find_duplicate_days(plan: DataFrame) -> DataFrame:
    """Return article-days with multiple rows, and the excess revenue from exact duplicates.

    ``versions`` counts the distinct rows. A day is 'copies' if it has one version, 'conflict' if
    all its rows are distinct, and 'mixed' otherwise. Rows are compared by a 128-bit fingerprint
    to avoid shuffling their text columns.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in PLAN_VALUE_COLUMNS)
    fingerprint = [
        expr(f"xxhash64({salt}, {hash_inputs}) AS half_{salt}") for salt in range(2)
    ]
    duplicate_kind = (
        when(col("versions") == 1, "copies")
        .when(col("versions") == col("row_count"), "conflict")
        .otherwise("mixed")
    )
    excess = {
        f"excess_{name}": F.sum(null_to_zero(name) * (col("count") - 1))
        for name in REVENUE_COLUMNS
    }
    return (
        filter_date_range(filter_has_article(plan))
        .groupBy(*DAY_KEY, *REVENUE_COLUMNS, *fingerprint)
        .count()
        .groupBy(DAY_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("versions"),
            *(total.alias(name) for name, total in excess.items()),
        )
        .where("row_count > 1")
        .select(
            *DAY_KEY,
            "row_count",
            "versions",
            duplicate_kind.alias("kind"),
            *cast_to_doubles(*excess),
        )
    )


def find_missing_days(plan: DataFrame) -> DataFrame:
    """Return each range of missing days between an article's first and last date.

    Days are packed into one bitmask per article-month, so about 30 times fewer rows are shuffled.
    """
    day_bit = expr("shiftleft(1, dayofmonth(plan_date) - 1)")
    days = (
        filter_date_range(filter_has_article(plan))
        .groupBy("article", trunc("plan_date", "month").alias("month_start"))
        .agg(bit_or(day_bit).alias("day_bits"))
        .repartition("article")
        .withColumn("offset", explode(sequence(lit(0), lit(30))))
        .where("bit_get(day_bits, offset) = 1")
        .select("article", date_add("month_start", "offset").alias("plan_date"))
    )
    return (
        days.withColumn(
            "gap_start", date_add(lag("plan_date").over(article_date_window()), 1)
        )
        .where("gap_start < plan_date")
        .select(
            "article",
            "gap_start",
            date_sub("plan_date", 1).alias("gap_end"),
            datediff("plan_date", "gap_start").alias("missing_days"),
            (month_index("plan_date") - month_index("gap_start")).alias("month_ends"),
        )
    )


def period_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose stored year or month doesn't match their date."""
    return find_period_mismatches(read_table(spark, data_dir, SALES_PLAN))


def repeated_article_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate article-days and distinguish exact duplicates from conflicting rows."""
    return find_duplicate_days(read_table(spark, data_dir, SALES_PLAN))


def missing_plan_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each article's daily rows, which understate sums and leave snapshots empty."""
    return find_missing_days(read_table(spark, data_dir, SALES_PLAN))
