"""Summaries as of the morning of the latest plan snapshot.

The publishing jobs report as of their run date. These wrappers pin them to `DEFAULT_PERIOD`, the
period used by the analyses, so the results are reproducible on any date.
"""

from pyspark.sql import DataFrame, SparkSession

from marginbook.period import DEFAULT_PERIOD
from marginbook.plans import loading, summaries


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_summary(spark, data_dir, DEFAULT_PERIOD)


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.weekly_summary(spark, data_dir, DEFAULT_PERIOD)


def refresh_both_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.refresh_both_summaries(spark, data_dir, DEFAULT_PERIOD)


def summary_tables_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.summary_tables_takeover(spark, data_dir, DEFAULT_PERIOD)


def sheets_to_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.sheets_to_monthly_summary(spark, data_dir, DEFAULT_PERIOD)
