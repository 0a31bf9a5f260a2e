"""Incrementally update the monthly and weekly summaries from a stream of plan rows.

The streams use the same aggregations as the batch jobs. They have no watermark because late rows
must always be included. State holds one entry per article and sub-period ("piece") of a single
year. It is independent of the report date, so a stream resumed on a later date only reads new
files.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators.grains import filter_year
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.plans.summaries import monthly, weekly
from marginbook.plans.summaries.stored import StoredMonths, StoredWeeks
from marginbook.session import SETTINGS, temporary_settings
from marginbook.sinks import output_folder
from marginbook.sizing import small_tasks
from marginbook.sources import (
    PRODUCT_DIRECTORY,
    SALES_PLAN,
    read_table,
    stream_table,
    table_bytes,
)
from marginbook.streaming.live import StreamingTable, start_report_stream

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"


def start_monthly_summary_stream(
    plan_rows: DataFrame,
    directory: DataFrame,
    period: ReportPeriod,
    root: str,
    interval: str | None = None,
) -> StreamingTable:
    """Upsert the article-months affected by each micro-batch into the table under ``root``."""
    store = StoredMonths(directory, root, period)
    measures = monthly.with_readings(filter_year(plan_rows, period.year))
    partial_aggregates = store.by_piece(measures).agg(*monthly.piece_sums())
    return start_report_stream(store, partial_aggregates, interval)


def start_weekly_summary_stream(
    plan_rows: DataFrame, period: ReportPeriod, root: str, interval: str | None = None
) -> StreamingTable:
    """Upsert the weeks affected by each micro-batch, including those whose monthly plan changed."""
    store = StoredWeeks(plan_rows.sparkSession, root, period)
    partial_aggregates = weekly.week_pieces(
        weekly.year_readings(plan_rows, period.year)
    )
    return start_report_stream(store, partial_aggregates, interval)


def stream_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Process new plan files and return the updated monthly summary."""
    with _backlog_settings(spark, data_dir):
        return start_monthly_summary_stream(
            stream_table(spark, data_dir, SALES_PLAN),
            read_table(spark, data_dir, PRODUCT_DIRECTORY),
            period,
            f"{output_folder(spark, target)}/live_monthly_summary/{period.year}",
        ).finish()


def stream_weekly_summary(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Process new plan files and return the updated weekly summary."""
    plan_rows = stream_table(spark, data_dir, SALES_PLAN)
    root = f"{output_folder(spark, target)}/live_weekly_summary/{period.year}"
    with _backlog_settings(spark, data_dir):
        return start_weekly_summary_stream(plan_rows, period, root).finish()


@contextmanager
def _backlog_settings(spark: SparkSession, data_dir: str) -> Iterator[None]:
    """Use small tasks and, unless the session configures its own provider, off-heap state.

    A single micro-batch may contain the entire plan, and the state may hold an aggregate for each
    of its future dates.
    """
    provider = (
        spark.conf.get(_STATE_STORE_SETTING, None) or SETTINGS[_STATE_STORE_SETTING]
    )
    with (
        small_tasks(spark, table_bytes(spark, data_dir, SALES_PLAN)),
        temporary_settings(spark, {_STATE_STORE_SETTING: provider}),
    ):
        yield
