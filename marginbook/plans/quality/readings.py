"""Reconcile the monthly and weekly summaries of the same plan and explain their differences."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from marginbook.functions.aggregates import sum_where_or_zero
from marginbook.functions.numbers import (
    cast_to_doubles,
    null_to_zero,
    percent_of,
    parse_amount_or_zero,
    abs_or_zero,
    parse_weekly_amount,
)
from marginbook.operators.grains import measure_value
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import SALES_PLAN, read_table
from marginbook.sources.schemas import DECIMAL_MEASURES, TEXT_MEASURES

RECONCILED_AMOUNTS = ("margin_plan", "margin_forecast", "revenue_plan", "revenue_fact")

_MINUS_BEFORE_FIRST_DIGIT = r"\A[^0-9-]*+-[^0-9]*+[0-9]"


def compare_parsed_values(plan: DataFrame, year: int) -> DataFrame:
    """Count non-null, differently parsed and negative cells per measure, with both totals."""
    text_columns = [f"{name}_text" for name in TEXT_MEASURES]
    stack_rows = [f"'{name}', {name}, NULL" for name in DECIMAL_MEASURES]
    stack_rows += [f"'{name}', NULL, {name}" for name in text_columns]

    def choose_by_type(decimal_expr: Column, text_expr: Column) -> Column:
        return when(isnull("text"), decimal_expr).otherwise(text_expr)

    has_minus = col("text").contains("-") & col("text").rlike(_MINUS_BEFORE_FIRST_DIGIT)
    parsed_columns = {
        "monthly": choose_by_type(col("amount"), parse_amount_or_zero("text")),
        "weekly": choose_by_type(
            abs_or_zero("amount"), null_to_zero(parse_weekly_amount("text"))
        ),
        "signed": choose_by_type(col("amount") < 0, has_minus),
    }
    column_stats = (
        plan.where(col("plan_year") == year)
        .selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, amount, text)"
        )
        .where("amount IS NOT NULL OR text IS NOT NULL")
        .withColumns(parsed_columns)
        .groupBy("column_name")
        .agg(
            count("*").alias("filled"),
            count_if(col("monthly") != col("weekly")).alias("differing"),
            count_if("signed").alias("signed"),
            F.sum("monthly").cast("double").alias("monthly_total"),
            F.sum("weekly").cast("double").alias("weekly_total"),
        )
    )
    column_names = explode(lit(DECIMAL_MEASURES + text_columns)).alias("column_name")
    all_columns = plan.sparkSession.range(1, numPartitions=1).select(column_names)
    return all_columns.join(column_stats, "column_name", "left").fillna(0)


def reconcile_summaries(plan: DataFrame, year: int) -> DataFrame:
    """Return the articles and measures whose yearly totals differ between the summaries.

    The difference has two causes. ``from_bad_month`` is the amount the monthly summary excludes
    because the month is null or outside 1 to 12. ``from_reading`` is the amount the weekly summary
    adds by dropping signs and commas when parsing.
    """
    weekly_exprs = {name: abs_or_zero(name) for name in RECONCILED_AMOUNTS}
    weekly_exprs["revenue_forecast"] = percent_of(
        abs_or_zero("orders_fact"), null_to_zero(parse_weekly_amount("buyout_text"))
    )

    def sum_monthly_and_weekly(name: str) -> Column:
        totals = struct(F.sum(measure_value(name)), F.sum(weekly_exprs[name]))
        return totals.cast(
            "struct<monthly: decimal(37,10), weekly: decimal(37,10)>"
        ).alias(name)

    has_valid_month = col("has_month")
    return (
        plan.where(col("plan_year") == year)
        .groupBy("article", expr("(plan_month BETWEEN 1 AND 12) IS TRUE AS has_month"))
        .agg(*(sum_monthly_and_weekly(name) for name in weekly_exprs))
        .unpivot(["article", "has_month"], list(weekly_exprs), "measure", "sums")
        .select("*", "sums.*", expr("sums.weekly - sums.monthly AS difference"))
        .groupBy("article", "measure")
        .agg(
            sum_where_or_zero(has_valid_month, "monthly").alias("monthly_total"),
            F.sum("weekly").alias("weekly_total"),
            sum_where_or_zero(~has_valid_month, "weekly").alias("from_bad_month"),
            sum_where_or_zero(has_valid_month, "difference").alias("from_reading"),
        )
        .where("from_bad_month != 0 OR from_reading != 0")
        .select(
            "article",
            "measure",
            *cast_to_doubles(
                "monthly_total", "weekly_total", "from_bad_month", "from_reading"
            ),
        )
    )


def number_reading_conflicts(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Report per column how often and by how much the two summaries' parsed values differ."""
    return compare_parsed_values(read_table(spark, data_dir, SALES_PLAN), period.year)


def monthly_weekly_reconciliation(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Find articles whose yearly totals differ between the summaries, with a breakdown by cause."""
    return reconcile_summaries(read_table(spark, data_dir, SALES_PLAN), period.year)
