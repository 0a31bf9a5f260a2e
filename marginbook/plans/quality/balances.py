"""Consistency checks on the stock figures within each plan row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from marginbook.functions.aggregates import sum_where_or_zero
from marginbook.operators.grains import MONTH_KEY, measure_or_null, filter_year
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import SALES_PLAN, read_table

MONEY_TOLERANCE_PERCENT = 1

_BALANCE_COLUMNS = (
    "stock",
    "stock_ff",
    "stock_wb_transit",
    "unit_cost",
    "money_in_goods",
)


def check_stock_balances(plan: DataFrame, year: int) -> DataFrame:
    """Return article-months where a row fails a balance check, with counts and total discrepancies.

    Total stock must equal the sum of its two locations, and inventory value must be within the
    tolerance of stock times unit cost. Each check skips rows that lack any of its three inputs.
    """
    measures = {name: measure_or_null(name) for name in _BALANCE_COLUMNS}
    discrepancies = {
        "stock_gap": expr("abs(stock - stock_ff - stock_wb_transit)"),
        "money_gap": expr("abs(money_in_goods - stock * unit_cost)"),
    }
    # Narrower decimals keep the comparison exact. A value that overflows them counts as a failure.
    exceeds_tolerance = expr(
        "coalesce(100 * try_cast(money_gap AS DECIMAL(30,8))"
        f" > {MONEY_TOLERANCE_PERCENT} * try_cast(stock * unit_cost AS DECIMAL(30,8)),"
        " money_gap IS NOT NULL)"
    )
    return (
        filter_year(plan, year)
        .withColumns(measures)
        .withColumns(discrepancies)
        .groupBy(MONTH_KEY)
        .agg(
            *_check_metrics("stock", col("stock_gap") > 0),
            *_check_metrics("money", exceeds_tolerance),
        )
        .where("stock_failed > 0 OR money_failed > 0")
    )


def _check_metrics(check: str, is_failure: Column) -> list[Column]:
    return [
        count(f"{check}_gap").alias(f"{check}_checked"),
        count_if(is_failure).alias(f"{check}_failed"),
        sum_where_or_zero(is_failure, f"{check}_gap")
        .cast("double")
        .alias(f"{check}_gap"),
    ]


def stock_balance_check(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Check stock against its locations' sum, and inventory value against stock times unit cost."""
    return check_stock_balances(read_table(spark, data_dir, SALES_PLAN), period.year)
