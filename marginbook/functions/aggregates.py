"""Additive aggregates whose partial results can be stored, streamed and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from marginbook.functions.numbers import null_to_zero
from marginbook.functions.ratios import safe_divide


def sums(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [expr(f"sum({column}) AS {column}") for column in columns]


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over matching rows, treating nulls as 0. Return null only if no rows match."""
    return F.sum(when(condition, null_to_zero(column)))


def sum_where_or_zero(condition: Column, column: str) -> Column:
    """Sum a column over matching rows. Return 0 if no rows match."""
    return null_to_zero(sum_where(condition, column))


def positive_sums_and_counts(*columns: str) -> list[Column]:
    """Return the sum and count of each column's positive values, for use by `positive_mean`."""
    return [
        expr(agg_sql)
        for column in columns
        for agg_sql in (
            f"sum({column}) FILTER (WHERE {column} > 0) AS {column}_positive_sum",
            f"count(*) FILTER (WHERE {column} > 0) AS {column}_positive_count",
        )
    ]


def positive_mean(column: str) -> Column:
    """Return the mean of positive values from `positive_sums_and_counts`, or null if none exist."""
    return safe_divide(
        f"{column}_positive_sum", f"{column}_positive_count", otherwise=None
    )
