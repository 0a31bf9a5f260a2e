"""Allocate each subject's shortfall against its annual revenue plan across the remaining days.

Allocation uses the largest remainder method with integer arithmetic, so a subject's daily amounts
sum exactly to its target. The data may be heavily skewed toward one subject, so rows are
range-partitioned for ranking.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from marginbook.functions.numbers import cast_to_doubles
from marginbook.operators.grains import (
    DAY_KEY,
    filter_date_range,
    sum_measures,
    filter_has_article,
)
from marginbook.operators.ordering import RangePartitionedGroups
from marginbook.operators.skew import join_skewed
from marginbook.operators.subjects import with_subject
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sinks import StoredTable, materialize, output_folder, scratch_scope
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table

_INTEGER_DECIMAL_TYPE = "DECIMAL(38, 0)"
_IS_ELIGIBLE_SQL = "plan_date IS NOT NULL AND revenue_plan > 0"
_WEIGHT_SQL = f"CAST(revenue_plan * 10000 AS {_INTEGER_DECIMAL_TYPE})"

log = logging.getLogger(__name__)


def get_open_days(
    plan: DataFrame, directory: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return the year's article-days, merging those before ``as_of`` into a null-date row per article."""
    article_days = (
        filter_date_range(
            filter_has_article(plan), period.year_start, period.next_year_start
        )
        .withColumn(
            "plan_date", when(col("plan_date") >= period.as_of, col("plan_date"))
        )
        .groupBy(DAY_KEY)
        .agg(*sum_measures("revenue_plan", "revenue_fact", "margin_plan"))
    )
    return with_subject(article_days, directory)


def compute_subject_targets(open_days: DataFrame) -> DataFrame:
    """Compute each subject's ``target`` and eligible ``total_weight`` from `get_open_days` rows."""
    shortfall_sql = "sum(revenue_plan) - sum(IF(plan_date IS NULL, revenue_fact, 0))"
    return open_days.groupBy("subject").agg(
        expr(f"CAST(greatest({shortfall_sql}, 0) AS DECIMAL(28, 2)) AS target"),
        expr(f"sum({_WEIGHT_SQL}) FILTER (WHERE {_IS_ELIGIBLE_SQL}) AS total_weight"),
    )


def allocate_targets(open_days: DataFrame, targets: DataFrame) -> DataFrame:
    """Allocate each target across open days with a positive revenue plan, pro rata to that plan.

    Shares are rounded down to kopecks. Leftover kopecks go to the largest remainders, with ties
    broken by article, then by earliest date. Each day's margin is scaled with its revenue.
    """
    numerator_sql = f"CAST(target * 100 AS {_INTEGER_DECIMAL_TYPE}) * {_WEIGHT_SQL}"
    shares = (
        join_skewed(
            open_days.where(_IS_ELIGIBLE_SQL).drop("revenue_fact"), targets, ["subject"]
        )
        .withColumn("remainder", expr(f"({numerator_sql}) % total_weight"))
        .withColumn(
            "kopecks",
            expr(f"({numerator_sql} - remainder) / total_weight").cast(
                _INTEGER_DECIMAL_TYPE
            ),
        )
        # RangePartitionedGroups needs ascending order and a non-null key, even for a null subject.
        .withColumns({"precedence": -col("remainder"), "pool": struct("subject")})
    )
    partitioned = RangePartitionedGroups.of(shares, ["pool"], ["precedence", *DAY_KEY])
    leftover_kopecks = partitioned.rows.groupBy("subject").agg(
        expr("sum(remainder) / max(total_weight) spare")
    )
    ranked = join_skewed(
        partitioned.with_row_number("place").rows,
        materialize(leftover_kopecks),
        ["subject"],
    )
    rephased_revenue = expr(
        "CAST((kopecks + INT(place <= spare)) / 100 AS DECIMAL(28, 2))"
    )
    rephased_margin = expr(
        "DOUBLE(margin_plan) * DOUBLE(revenue_rephased) / DOUBLE(revenue_plan)"
    )
    return ranked.withColumn("revenue_rephased", rephased_revenue).select(
        *DAY_KEY,
        "subject",
        *cast_to_doubles("revenue_plan"),
        "revenue_rephased",
        rephased_margin.alias("margin_rephased"),
    )


def rephase_plan(
    plan: DataFrame, directory: DataFrame, period: ReportPeriod, root: str
) -> DataFrame:
    """Write the rephased plan to the ``rows`` table under ``root`` and return it.

    Subjects with a shortfall but no eligible days left are written to the ``stranded`` table.
    """
    rephased_table, unallocated_table = (
        StoredTable(plan.sparkSession, f"{root}/{name}")
        for name in ("rows", "stranded")
    )
    with scratch_scope():
        open_days = materialize(get_open_days(plan, directory, period))
        targets = materialize(compute_subject_targets(open_days))
        unallocated_table.replace(
            targets.where("target > 0 AND total_weight IS NULL").drop("total_weight")
        )
        rephased_table.replace(allocate_targets(open_days, targets))
    subject_count, shortfall = (
        unallocated_table.read().agg(count("*"), F.sum("target")).first()
    )
    if subject_count:
        log.warning(
            "%s subjects have no day left for %s; see %s",
            subject_count,
            shortfall,
            unallocated_table.root,
        )
    return rephased_table.read()


def plan_rephasing(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Allocate each subject's annual plan shortfall to its remaining days, exact to the kopeck."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    directory = read_table(spark, data_dir, PRODUCT_DIRECTORY)
    return rephase_plan(
        plan, directory, period, f"{output_folder(spark, target)}/rephased_plan"
    )
