"""Subject history per article (SCD Type 2) and point-in-time attribution of plan amounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    last,
    struct,
    trunc,
)

from marginbook.functions.aggregates import sums
from marginbook.functions.dates import utc_date
from marginbook.functions.numbers import cast_to_doubles
from marginbook.operators.edits import CHANGE_ORDER, article_changes
from marginbook.operators.grains import DAY_KEY, group_by_article_day, sum_measures
from marginbook.operators.merging import newest
from marginbook.operators.ordering import RangePartitionedGroups
from marginbook.operators.subjects import get_article_subjects
from marginbook.sinks import StoredTable, output_folder
from marginbook.sources import (
    DIRECTORY_CHANGES,
    PRODUCT_DIRECTORY,
    SALES_PLAN,
    read_table,
)

ATTRIBUTED_AMOUNTS = ("revenue_plan", "revenue_fact", "margin_forecast")


def build_validity_periods(changes: DataFrame) -> DataFrame:
    """Build each article's subject history as versioned ``[valid_from, valid_to)`` intervals.

    No-op changes are ignored, and only the last change per timestamp is kept. Periods are rebuilt
    from the full log in ``changed_at`` order, so late-arriving changes are handled correctly. The
    log is range-partitioned because it can be heavily skewed toward one article.
    """
    events = article_changes(changes).select(
        "article",
        *CHANGE_ORDER,
        expr("IF(is_deleted, NULL, struct(subject)) AS listing"),
    )
    deduplicated = newest(events, ["article", "changed_at"], ["change_id"])
    lagged_events = RangePartitionedGroups.of(
        deduplicated, ["article"], ["changed_at"]
    ).with_previous("was", "listing")
    transitions = lagged_events.where(expr("listing IS DISTINCT FROM was.listing"))
    is_period_start = isnotnull("listing")
    periods = transitions.with_next("until", "changed_at").with_running_total(
        "opened", is_period_start.cast("int")
    )
    return periods.rows.where(is_period_start).selectExpr(
        "article",
        "INT(opened) AS version",
        "listing.subject",
        "changed_at AS valid_from",
        "until.changed_at AS valid_to",
        "until IS NULL AS is_current",
    )


def aggregate_by_subject_as_of(
    plan: DataFrame, changes: DataFrame, directory: DataFrame
) -> DataFrame:
    """Aggregate the plan by month and by each article's subject as of the end of each day.

    The directory's subject applies until an article's first logged change. Assignments and plan
    days are unioned, with at most one row of each per article-day, and the latest assignment is
    forward-filled. This avoids joining each day to all of its article's changes.
    """
    sum_columns = ("row_count", *ATTRIBUTED_AMOUNTS)
    article_days = group_by_article_day(plan).agg(
        count("*").alias("row_count"), *sum_measures(*ATTRIBUTED_AMOUNTS)
    )
    assignments = article_changes(changes).select(
        "article",
        utc_date("changed_at").alias("plan_date"),
        *CHANGE_ORDER,
        expr("struct(IF(is_deleted, NULL, subject) AS subject) AS assigned"),
    )
    initial_assignments = get_article_subjects(directory).select(
        "article", struct("subject").alias("assigned")
    )
    forward_fill_window = (
        Window.partitionBy("article")
        .orderBy(asc_nulls_first("plan_date"), isnull("assigned"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    keys = ["subject", "month_start"]
    return (
        article_days.unionByName(
            newest(assignments, DAY_KEY, CHANGE_ORDER), allowMissingColumns=True
        )
        .unionByName(initial_assignments, allowMissingColumns=True)
        .withColumn(
            "subject",
            last("assigned", ignorenulls=True).over(forward_fill_window)["subject"],
        )
        .where("row_count IS NOT NULL")
        .withColumn("month_start", trunc("plan_date", "month"))
        .groupBy(keys)
        .agg(count_distinct("article").alias("articles"), *sums(*sum_columns))
        .select(*keys, "row_count", "articles", *cast_to_doubles(*ATTRIBUTED_AMOUNTS))
    )


def directory_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store and return the history of each article's subject as validity periods."""
    table = StoredTable(spark, f"{output_folder(spark, target)}/directory_history")
    table.replace(
        build_validity_periods(read_table(spark, data_dir, DIRECTORY_CHANGES))
    )
    return table.read()


def revenue_by_subject_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each day's amounts to the article's subject as of that day."""
    return aggregate_by_subject_as_of(
        read_table(spark, data_dir, SALES_PLAN),
        read_table(spark, data_dir, DIRECTORY_CHANGES),
        read_table(spark, data_dir, PRODUCT_DIRECTORY),
    )
