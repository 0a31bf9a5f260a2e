"""Export the year's plan and actuals as CSV files with one column per month."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nullif

from marginbook.files import SharedPath
from marginbook.functions.aggregates import sums
from marginbook.operators.grains import MONTH_KEY, filter_year
from marginbook.operators.subjects import with_subject
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sinks import output_folder
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table

MEASURES = ["margin_plan", "margin_forecast", "revenue_plan", "revenue_fact"]
MONTH_COLUMNS = {month: f"m{month:02d}" for month in range(1, 13)}
LABEL_COLUMNS = ["article", "measure", "subject"]
AMOUNT_COLUMNS = [*MONTH_COLUMNS.values(), "year_total"]

# Spreadsheet-compatible CSV dialect. Whitespace is significant in article codes, so don't trim it.
CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_month_grid(plan: DataFrame, directory: DataFrame, year: int) -> DataFrame:
    """Pivot to one row per article and measure, with exact monthly sums; empty months are null."""
    article_months = (
        filter_year(plan, year)
        .where("article != ''")
        .groupBy(MONTH_KEY)
        .agg(*sums(*MEASURES))
    )
    pivot_aggs = [
        expr(f"sum(amount) FILTER (WHERE plan_month = {month}) AS {name}")
        for month, name in MONTH_COLUMNS.items()
    ]
    return (
        with_subject(article_months.repartition("article"), directory)
        .withColumn("subject", nullif("subject", lit("")))
        .unpivot([*MONTH_KEY, "subject"], MEASURES, "measure", "amount")
        .groupBy(LABEL_COLUMNS)
        .agg(*pivot_aggs, F.sum("amount").alias("year_total"))
    )


def export_grid(grid: DataFrame, root: str) -> str:
    """Write the output of `build_month_grid` to ``current`` under ``root`` and return that path.

    Files are staged and published only once all are written. The previous export is archived in
    ``_earlier``.
    """
    spark = grid.sparkSession
    current_path = f"{root}/current"
    export_id = uuid4().hex
    staging_path = f"{root}/_writing/{export_id}"
    grid.sortWithinPartitions("article", "measure").write.csv(
        staging_path, **CSV_OPTIONS
    )
    if SharedPath(spark, current_path).is_folder():
        SharedPath(spark, current_path).move_to(f"{root}/_earlier/{export_id}")
    SharedPath(spark, staging_path).move_to(current_path)
    return current_path


def read_grid(spark: SparkSession, root: str) -> DataFrame:
    """Read the current export under ``root``."""
    schema = ", ".join(
        [
            *(f"{name} string" for name in LABEL_COLUMNS),
            *(f"{name} double" for name in AMOUNT_COLUMNS),
        ]
    )
    current_path = f"{root}/current"
    return spark.read.csv(
        current_path, schema, multiLine=True, mode="FAILFAST", **CSV_OPTIONS
    )


def month_grid_export(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Export the year as CSV files with one column per month, and return the exported rows."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    directory = read_table(spark, data_dir, PRODUCT_DIRECTORY)
    root = f"{output_folder(spark, target)}/month_grid"
    export_grid(build_month_grid(plan, directory, period.year), root)
    return read_grid(spark, root)
