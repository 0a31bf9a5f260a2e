"""Report each product under its current code, across any number of renames and merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from marginbook.functions.aggregates import sums
from marginbook.functions.numbers import cast_to_doubles
from marginbook.operators.components import connected_components
from marginbook.operators.grains import (
    MONTH_KEY,
    sum_measures,
    filter_has_article,
    filter_year,
)
from marginbook.operators.skew import join_skewed
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sinks import StoredTable, materialize, output_folder
from marginbook.sources import ARTICLE_RENAMES, SALES_PLAN, read_table

AMOUNTS = ("margin_plan", "margin_forecast", "revenue_plan", "revenue_fact")


def resolve_current_codes(renames: DataFrame) -> DataFrame:
    """Map each ``article`` involved in a rename to its ``current_article`` and ``family_size``.

    A family is a connected component of the undirected rename graph, so cycles and merges need no
    special handling. Its current code is the target of its latest rename.
    """
    renames = renames.where("old_article != new_article")
    components = connected_components(renames, "old_article", "new_article")
    last_rename = F.max(struct("renamed_at", "rename_id", "new_article")).alias(
        "last_rename"
    )
    targets = renames.groupBy(col("new_article").alias("node")).agg(last_rename)
    families = (
        components.join(targets, "node", "left")
        .groupBy("component")
        .agg(
            F.max("last_rename")["new_article"].alias("current_article"),
            count("*").alias("family_size"),
        )
    )
    mapping = join_skewed(components, materialize(families), ["component"])
    return mapping.select(
        col("node").alias("article"), "current_article", "family_size"
    )


def aggregate_by_current_code(
    plan: DataFrame, code_mapping: DataFrame, year: int
) -> DataFrame:
    """Sum monthly amounts by current code, using the mapping from `resolve_current_codes`.

    A code that was never renamed maps to itself.
    """
    keys = ["current_article", "plan_month", "family_size"]
    return (
        filter_has_article(filter_year(plan, year))
        .groupBy(MONTH_KEY)
        .agg(*sum_measures(*AMOUNTS))
        .join(code_mapping, "article", "left")
        .withColumn("current_article", coalesce("current_article", "article"))
        .fillna(1, "family_size")
        .groupBy(keys)
        .agg(count("*").alias("codes_used"), *sums(*AMOUNTS))
        .select(*keys, "codes_used", *cast_to_doubles(*AMOUNTS))
    )


def renamed_article_totals(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Store the rename mapping and return the year's monthly totals by current code."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    codes_table = StoredTable(spark, f"{output_folder(spark, target)}/current_codes")
    codes_table.replace(
        resolve_current_codes(read_table(spark, data_dir, ARTICLE_RENAMES))
    )
    return aggregate_by_current_code(plan, codes_table.read(), period.year)
