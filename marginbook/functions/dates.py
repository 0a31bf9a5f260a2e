"""Date parsing and calendar keys. All functions are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    floor,
    last_day,
    lit,
    regexp_like,
    substring_index,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

# Day, month and year in ASCII digits, with no surrounding characters. Year 0 is invalid.
DATE_PATTERN = r"\A[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}\z"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 604_800


def parse_date(text: Column | str) -> Column:
    """Parse a ``d.M.yyyy`` date with optional zero padding. Return null for any other input."""
    day = substring_index(text, ".", 1)
    month = substring_index(substring_index(text, ".", 2), ".", -1)
    year = substring_index(text, ".", -1)
    is_well_formed = regexp_like(text, lit(DATE_PATTERN))
    return when(is_well_formed, concat_ws("-", year, month, day).try_cast("date"))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date, weekday(date))


def iso_year(date: Column | str) -> Column:
    """Return the ISO week-numbering year, which is the year of that week's Thursday."""
    return F.year(date_add(week_start(date), 3))


def days_in_month(date: Column | str) -> Column:
    return dayofmonth(last_day(date))


def month_index(date: Column | str) -> Column:
    """Return a sequential month index, for computing month differences across years."""
    return F.year(date) * 12 + F.month(date)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing the timestamp."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def epoch_week_sql(timestamp: str) -> str:
    """Return SQL for the number of whole weeks from the epoch to the timestamp."""
    return f"floor(unix_seconds({timestamp}) / {SECONDS_PER_WEEK})"


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)
