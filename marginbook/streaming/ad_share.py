"""Streaming ad spend as a share of revenue per subject, over sliding four-week windows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, date_sub, explode, when

from marginbook.functions.aggregates import sums
from marginbook.functions.dates import week_start
from marginbook.functions.numbers import cast_to_doubles
from marginbook.functions.ratios import safe_divide
from marginbook.operators.grains import filter_date_range, sum_measures
from marginbook.operators.stored_reports import first_report_day
from marginbook.operators.subjects import with_subject
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sinks import KeyedTable, materialize, output_folder
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table, stream_table
from marginbook.streaming.live import StreamingTable, start_table_stream

WINDOW_WEEKS = 4

_DAY_KEY = ["subject", "day"]
_WINDOW_KEY = ["subject", "window_start"]
_TOTALS = ("row_count", "ads_fact", "revenue_fact")
# Selected up front because Spark doesn't push column pruning through foreachBatch.
_INPUT_COLUMNS = ["article", "date_text", "ads_fact_text", "revenue_fact"]


def compute_subject_totals(
    plan: DataFrame, directory: DataFrame, daily_from: date
) -> DataFrame:
    """Compute exact totals per subject and ``day``.

    Dates before ``daily_from`` are rolled up to the Monday of their week.
    """
    before_cutoff = col("plan_date") < daily_from
    day = when(before_cutoff, week_start("plan_date")).otherwise(col("plan_date"))
    article_totals = (
        filter_date_range(plan)
        .groupBy("article", day.alias("day"))
        .agg(count("*").alias("row_count"), *sum_measures("ads_fact", "revenue_fact"))
    )
    return (
        with_subject(article_totals, directory).groupBy(_DAY_KEY).agg(*sums(*_TOTALS))
    )


def compute_ad_shares(totals: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute the ratio of ad spend to revenue over sliding windows that start every Monday.

    Uses the `compute_subject_totals` rows dated before ``period.as_of``.
    """
    window_starts = array(
        *(date_sub(week_start("day"), 7 * i) for i in range(WINDOW_WEEKS))
    )
    ad_share = safe_divide("ads_fact", "revenue_fact").alias("drr_fact")
    return (
        totals.where(col("day") < period.as_of)
        .withColumn("window_start", explode(window_starts))
        .groupBy(_WINDOW_KEY)
        .agg(*sums(*_TOTALS))
        .select(
            *_WINDOW_KEY,
            "row_count",
            *cast_to_doubles("ads_fact", "revenue_fact"),
            ad_share,
        )
    )


def start_subject_totals_stream(
    plan_rows: DataFrame,
    directory: DataFrame,
    period: ReportPeriod,
    root: str,
    interval: str | None = None,
) -> StreamingTable:
    """Add each micro-batch's `compute_subject_totals` to the running totals under ``root``.

    The stored totals can be reused for any later report date.

    A streaming aggregation would have to join individual rows to the product directory first,
    sending every row of the skewed catch-all article to one task. Each batch is aggregated
    separately instead. The table records the last committed batch ID, so a replayed batch is not
    double-counted.
    """
    table = KeyedTable(plan_rows.sparkSession, root, _DAY_KEY, "year(day)")
    first_day = first_report_day(plan_rows.sparkSession, root, period)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = compute_subject_totals(batch_df, directory, first_day)
        if table.exists():
            if table.versions.newest().details["batch"] >= batch_id:
                return
            batch_totals = materialize(totals)
            combined = batch_totals.union(table.look_up(batch_totals.select(_DAY_KEY)))
            totals = combined.groupBy(_DAY_KEY).agg(*sums(*_TOTALS))
        table.upsert(totals, batch=batch_id)

    return start_table_stream(
        table, plan_rows.select(_INPUT_COLUMNS), merge_batch, interval
    )


def stream_subject_ad_share(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Process new plan files and return the updated four-week ad shares per subject."""
    stream = start_subject_totals_stream(
        stream_table(spark, data_dir, SALES_PLAN),
        read_table(spark, data_dir, PRODUCT_DIRECTORY),
        period,
        f"{output_folder(spark, target)}/live_ad_share",
    )
    return compute_ad_shares(stream.finish(), period)
