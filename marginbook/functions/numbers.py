"""Parsing of numbers entered manually in spreadsheet cells.

The monthly and weekly parsers keep only ASCII digits and separators, discarding units, spaces and
signs. A blank cell parses as 0. If the cleaned text is not a valid number or overflows, the cell is
unparseable and the result is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    regexp_like,
    when,
)

AMOUNT_TYPE = "decimal(18,4)"
SPACES = " \N{NO-BREAK SPACE}"

# The characters to keep from a cell, and how each parser normalizes the remaining text.
_NUMERIC_CHARS = "0-9.,"
_MONTHLY_CLEANUP_SQL = "trim(TRAILING '.' FROM replace({rest}, ',', '.'))"
_WEEKLY_CLEANUP_SQL = "replace({rest}, ',', '')"
_SINGLE_NUMBER_PATTERN = r"\A[^0-9#]*+[0-9][0-9.,\pZ]*+[^0-9]*+\z"


def parse_monthly_amount(column: str) -> Column:
    """Parse an amount, treating commas as decimal points and stripping trailing dots.

    For example, ``'1 234,5 руб.'`` parses as 1234.5.
    """
    return _cast_amount(
        _MONTHLY_CLEANUP_SQL, f"regexp_replace({column}, '[^{_NUMERIC_CHARS}]+', '')"
    )


def parse_weekly_amount(column: str) -> Column:
    """Parse an amount, removing commas and keeping all dots.

    For example, ``'12,5'`` parses as 125 and ``'1.5 шт.'`` is unparseable.
    """
    return _cast_amount(
        _WEEKLY_CLEANUP_SQL, f"regexp_replace({column}, '[^{_NUMERIC_CHARS}]+', '')"
    )


def with_monthly_amounts(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add a column per measure, parsed from ``<measure>_text`` as in `parse_monthly_amount`."""
    return _parse_cleaned_cells(
        _with_cleaned_cells(df, measures), measures, _MONTHLY_CLEANUP_SQL
    )


def with_weekly_amounts(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add a column per measure, parsed from ``<measure>_text`` as in `parse_weekly_amount`."""
    return _parse_cleaned_cells(
        _with_cleaned_cells(df, measures), measures, _WEEKLY_CLEANUP_SQL
    )


def with_amounts_per_report(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Explode rows by ``report`` ('monthly', 'weekly') and parse measures with its rules."""
    cleanup_template = (
        f"IF(report = 'monthly', {_MONTHLY_CLEANUP_SQL}, {_WEEKLY_CLEANUP_SQL})"
    )
    report = explode(lit(["monthly", "weekly"]))
    exploded_df = _with_cleaned_cells(df, measures).withColumn("report", report)
    return _parse_cleaned_cells(exploded_df, measures, cleanup_template)


def _with_cleaned_cells(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Strip non-numeric characters from all measure cells in a single regex pass per row.

    With a separate regex for each of a dozen cells, Spark's generated code exceeds the JVM's JIT
    compilation limit and the scan runs at half speed.
    """
    cells_sql = ", ".join(
        f"replace(coalesce({name}_text, ''), ';', '')" for name in measures
    )
    cleaned_cells = expr(
        f"split(regexp_replace(concat_ws(';', {cells_sql}), '[^{_NUMERIC_CHARS};]+', ''), ';')"
    )
    return df.withColumn("_rests", cleaned_cells)


def _parse_cleaned_cells(
    df: DataFrame, measures: Sequence[str], cleanup_template: str
) -> DataFrame:
    amounts = {
        name: _cast_amount(cleanup_template, f"get(_rests, {i})")
        for i, name in enumerate(measures)
    }
    return df.withColumns(amounts).drop("_rests")


def _cast_amount(cleanup_template: str, cell_sql: str) -> Column:
    return expr(
        f"try_cast(coalesce(nullif({cleanup_template.format(rest=cell_sql)}, ''), '0') AS {AMOUNT_TYPE})"
    )


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def clip_at_zero(value: Column | str) -> Column:
    return greatest(value, lit(0))


def parse_amount_or_zero(column: str) -> Column:
    """Parse with the monthly rules, defaulting unparseable cells to 0. Used by all analyses."""
    return null_to_zero(parse_monthly_amount(column))


def parse_single_number(column: str) -> Column:
    """Parse a cell containing exactly one number, using the monthly rules.

    Returns null for blanks, spreadsheet errors and dates.
    """
    return when(col(column).rlike(_SINGLE_NUMBER_PATTERN), parse_monthly_amount(column))


def abs_or_zero(amount: Column | str) -> Column:
    """Return the absolute value, or 0 for null, matching the weekly rules for numeric cells."""
    return null_to_zero(F.abs(amount))


def has_digit(text: Column | str) -> Column:
    """Check whether a cell has a digit, to distinguish an explicit 0 from a blank parsed as 0."""
    return coalesce(regexp_like(text, lit("[0-9]")), lit(False))


def percent_of(amount: Column, percent: Column) -> Column:
    """Compute ``amount * percent / 100`` exactly, avoiding the rounding of decimal division."""
    return amount * (percent * expr("0.01BD")).cast("decimal(18,6)")


def cast_to_doubles(*columns: str) -> list[Column]:
    """Cast decimal columns to double for report output."""
    return [expr(f"CAST({column} AS DOUBLE) AS {column}") for column in columns]


def cast_decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double once, so downstream formulas don't repeat the casts."""
    decimal_columns = {name for name, dtype in df.dtypes if dtype.startswith("decimal")}
    return df.selectExpr(
        *(
            f"DOUBLE({name}) AS {name}" if name in decimal_columns else name
            for name in df.columns
        )
    )
