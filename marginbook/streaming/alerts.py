"""Streaming alerts for articles with under two weeks of stock at the past week's sales rate."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from marginbook.functions.numbers import cast_to_doubles
from marginbook.functions.ratios import safe_divide
from marginbook.operators.grains import (
    DAY_KEY,
    group_by_article_day,
    sum_measures,
    filter_filled,
)
from marginbook.operators.stored_reports import StoredReport, first_report_day
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sinks import output_folder
from marginbook.sources import SALES_PLAN, stream_table
from marginbook.streaming.live import StreamingTable, start_report_stream

WEEKS_OF_COVER = 2


class AlertStore(StoredReport):
    """Stored alerts and the article-day stock and sales aggregates they are derived from."""

    SUMS = DAY_KEY, "year(plan_date) * 100 + month(plan_date)"
    REPORT = ["article"], "0"

    def _derive(self, aggregates: DataFrame) -> DataFrame:
        """Compare sales units in the 7 days before ``as_of`` with that window's latest stock."""
        return (
            aggregates.where(
                col("plan_date").between(self.period.days_ago(7), self.period.yesterday)
            )
            .groupBy("article")
            .agg(
                F.max("plan_date").alias("stock_date"),
                max_by("stock", "plan_date").alias("stock"),
                F.sum("sales_units").alias("week_units"),
            )
            .where(col("stock") < WEEKS_OF_COVER * col("week_units"))
            .select(
                "article",
                "stock_date",
                *cast_to_doubles("stock", "week_units"),
                safe_divide("7 * stock", "week_units").alias("days_of_cover"),
                expr("IF(stock = 0, 'out', 'low') AS severity"),
            )
        )

    def _derive_affected(self, updates: DataFrame) -> DataFrame:
        month_partitions = [f"{self.period.days_ago(days):%Y%m}" for days in (1, 7)]
        return self._derive(
            self.sums.look_up(updates.select("article"), month_partitions)
        )


def start_low_stock_stream(
    plan_rows: DataFrame, period: ReportPeriod, root: str, interval: str | None = None
) -> StreamingTable:
    """Create, update or clear the alert for every article in each micro-batch.

    Rows without a stock value are ignored. State covers all dates starting one week before the
    first run, so a stream resumed on a later date only reads new files.
    """
    spark = plan_rows.sparkSession
    start_date = first_report_day(spark, root, period) - timedelta(days=7)
    grouped = group_by_article_day(filter_filled(plan_rows, "stock"), start_date)
    daily_totals = grouped.agg(*sum_measures("stock", "sales_units"))
    return start_report_stream(AlertStore(spark, root, period), daily_totals, interval)


def stream_low_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Process new plan files and return the updated low-stock alerts."""
    root = f"{output_folder(spark, target)}/live_low_stock"
    return start_low_stock_stream(
        stream_table(spark, data_dir, SALES_PLAN), period, root
    ).finish()
