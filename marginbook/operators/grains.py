"""Helpers for aggregating plan rows to the article-day and article-month grains.

A single catch-all article can account for a large share of all rows. Map-side partial aggregation
removes this skew, so downstream steps see at most one row per article and calendar day. That bound
makes it safe to partition windows by article and to join on it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when
from pyspark.sql.window import WindowSpec

from marginbook.functions.dates import parse_date
from marginbook.functions.evaluation import evaluate_once
from marginbook.functions.numbers import (
    has_digit,
    null_to_zero,
    percent_of,
    parse_amount_or_zero,
)
from marginbook.period import ReportPeriod
from marginbook.sources.schemas import DECIMAL_MEASURES

DAY_KEY = ["article", "plan_date"]
MONTH_KEY = ["article", "plan_month"]


def measure_value(name: str) -> Column:
    """Return a measure's exact value for a plan row, or 0 if it is blank or unparseable.

    Measures stored as text are named without the ``_text`` suffix. ``revenue_forecast`` is the part
    of the day's orders that customers are expected to keep, based on the planned buyout rate.
    """
    if name == "revenue_forecast":
        return percent_of(measure_value("orders_fact"), measure_value("buyout"))
    return (
        null_to_zero(name)
        if name in DECIMAL_MEASURES
        else parse_amount_or_zero(f"{name}_text")
    )


def is_filled(name: str) -> Column:
    """Check whether a measure is populated. Blanks and notes parse as 0 but count as missing."""
    return isnotnull(name) if name in DECIMAL_MEASURES else has_digit(f"{name}_text")


def measure_or_null(name: str) -> Column:
    """Like `measure_value`, but return null where the measure is not populated."""
    return when(is_filled(name), measure_value(name))


def sum_measures(*names: str) -> list[Column]:
    """Return the exact sum of each `measure_value`, aliased to the measure name."""
    return [F.sum(measure_value(name)).alias(name) for name in names]


def filter_year(plan: DataFrame, year: int, last_month: int = 12) -> DataFrame:
    """Filter on the stored ``plan_year`` and ``plan_month`` keys, regardless of the row's date."""
    return plan.where(
        (col("plan_year") == year) & col("plan_month").between(1, last_month)
    )


def filter_closed_months(plan: DataFrame, period: ReportPeriod) -> DataFrame:
    """Keep rows booked to the closed months of the report year."""
    return filter_year(plan, period.year, period.closed_months)


def filter_filled(df: DataFrame, *names: str) -> DataFrame:
    """Keep rows where all the given measures are populated."""
    for name in names:
        df = df.where(is_filled(name))
    return df


def filter_positive(df: DataFrame, *names: str) -> DataFrame:
    """Keep rows where all given measures are positive, adding each `measure_value` as a column."""
    for name in names:
        df = df.withColumn(name, evaluate_once(measure_value(name))).where(
            col(name) > 0
        )
    return df


def with_plan_date(df: DataFrame) -> DataFrame:
    """Add ``plan_date``, which is null where ``date_text`` is not a valid date."""
    return df.withColumn("plan_date", evaluate_once(parse_date("date_text")))


def filter_date_range(
    plan: DataFrame, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Keep rows with a valid ``plan_date`` from ``since`` (inclusive) to ``before`` (exclusive)."""
    condition = isnotnull("plan_date")
    if since is not None:
        condition &= col("plan_date") >= since
    if before is not None:
        condition &= col("plan_date") < before
    if since is not None and before is not None and 0 < (before - since).days <= 366:
        plan = plan.where(_date_suffix_prefilter(since, before))
    return with_plan_date(plan).where(condition)


def _date_suffix_prefilter(since: date, before: date) -> Column:
    """Build a coarse predicate on the month and year suffix of ``date_text``.

    Unlike a predicate on the parsed date, it can be pushed down to the scan.
    """
    days = map(date.fromordinal, range(since.toordinal(), before.toordinal()))
    suffixes = sorted({f"{day.month}.{day.year:04}" for day in days})
    return expr(" OR ".join(f"endswith(date_text, '{suffix}')" for suffix in suffixes))


def filter_has_article(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null article."""
    return df.where("article IS NOT NULL")


def group_by_article_day(
    plan: DataFrame, since: date | None = None, before: date | None = None
) -> GroupedData:
    """Apply `filter_date_range` to rows with a non-null article and group by article and day."""
    return filter_date_range(filter_has_article(plan), since, before).groupBy(DAY_KEY)


def article_date_window(*partition_cols: Column | str) -> WindowSpec:
    """Return a date-ordered window partitioned by article and any ``partition_cols``.

    Range frames are measured in calendar days.
    """
    return Window.partitionBy("article", *partition_cols).orderBy("plan_date")
