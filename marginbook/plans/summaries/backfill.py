"""Backfill the summaries for requested years and as-of dates, retaining each run's output.

One scan of the plan serves many runs: it is pre-aggregated per year, and only the aggregates are
replicated per run. Each run has its own partition, so it can be overwritten independently. Runs
already stored with the same year and as-of date are skipped.
"""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from itertools import batched
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, when

from marginbook.operators.grains import MONTH_KEY
from marginbook.period import ReportPeriod
from marginbook.plans.summaries import monthly, weekly
from marginbook.sinks import PartitionedTable, output_folder
from marginbook.sizing import small_tasks
from marginbook.sources import (
    PRODUCT_DIRECTORY,
    REPORT_RUNS,
    SALES_PLAN,
    read_table,
    table_bytes,
)

# Requests are inlined in the query as literals, so they are processed in batches of this size.
RUNS_PER_PASS = 100
# This many weekly summaries of a year use about as much memory as that year's plan rows.
RUNS_PER_PLAN = 4

log = logging.getLogger(__name__)


class BackfillRun(NamedTuple):
    run_id: int
    period: ReportPeriod

    @property
    def request(self) -> str:
        return f"{self.period.year} as of {self.period.as_of}"


def summarize_monthly_runs(
    plan: DataFrame, directory: DataFrame, runs: Sequence[BackfillRun]
) -> DataFrame:
    """Compute the monthly summary for each run, tagged with its ``run_id``."""
    in_years = col("plan_year").isin(*{run.period.year for run in runs})
    is_snapshot_day = col("plan_date").isin(*{run.period.yesterday for run in runs})
    # Aggregate each run's snapshot day separately from the rest of its month.
    partial_totals = (
        monthly.with_readings(plan.where(in_years & col("plan_month").between(1, 12)))
        .withColumn("snapshot_day", when(is_snapshot_day, col("plan_date")))
        .groupBy("plan_year", "snapshot_day", *MONTH_KEY)
        .agg(*monthly.month_sums(is_snapshot_day))
    )
    partials_by_run = _expand_by_run(partial_totals.repartition("article"), runs)
    totals = monthly.add_up_pieces(partials_by_run, "run_id")
    return monthly.report_rows(totals, directory, "run_id")


def summarize_weekly_runs(plan: DataFrame, runs: Sequence[BackfillRun]) -> DataFrame:
    """Compute the weekly summary for each run, tagged with its ``run_id``."""
    parsed_plan = weekly.year_readings(plan, *{run.period.year for run in runs})
    totals = weekly.week_totals(weekly.week_pieces(parsed_plan))
    return weekly.report_rows(_expand_by_run(totals, runs), "run_id")


def backfill(
    table: PartitionedTable,
    requests: DataFrame,
    summarize: Callable[[Sequence[BackfillRun]], DataFrame],
    redo: Collection[int] = (),
    plan_bytes: int = 0,
) -> DataFrame:
    """Write the requested runs that are missing, changed or in ``redo``, and return the table.

    Each task replicates its aggregates for every run of their year and sorts them by run before
    writing, so the task count scales with both the runs per year and ``plan_bytes``.
    """
    stored_requests = dict(
        run
        for version in table.versions.current()
        for run in version.details.get("runs", [])
    )
    pending_runs = [
        run
        for run in _collect_valid_runs(requests)
        if run.run_id in redo or stored_requests.get(run.run_id) != run.request
    ]
    for runs in batched(pending_runs, RUNS_PER_PASS):
        run_metadata = [(run.run_id, run.request) for run in runs]
        max_runs_per_year = max(Counter(run.period.year for run in runs).values())
        with small_tasks(
            table.spark, plan_bytes, ceil(max_runs_per_year / RUNS_PER_PLAN)
        ):
            table.replace_partitions(
                summarize(runs), [run.run_id for run in runs], runs=run_metadata
            )
    if not table.exists():
        table.replace(summarize([]))
    return table.read()


def _collect_valid_runs(requests: DataFrame) -> list[BackfillRun]:
    """Collect the requests (job parameters) to the driver, logging and skipping incomplete ones."""
    runs = []
    for run_id, year, as_of in requests.select(
        "run_id", "report_year", "as_of"
    ).collect():
        if year is None or as_of is None:
            log.warning(
                "run %s is skipped: report_year=%s, as_of=%s", run_id, year, as_of
            )
        else:
            runs.append(BackfillRun(run_id, ReportPeriod(year, as_of)))
    return sorted(runs, key=lambda run: (run.period.year, run.run_id))


def _expand_by_run(totals: DataFrame, runs: Sequence[BackfillRun]) -> DataFrame:
    """Replicate each row for every run of its ``plan_year``, adding ``run_id`` and ``as_of``."""
    run_literals = ", ".join(
        f"({run_id}L, {period.year}, DATE '{period.as_of}')" for run_id, period in runs
    )
    requests = expr(f"array({run_literals})").cast(
        "array<struct<run_id: bigint, report_year: int, as_of: date>>"
    )
    exploded = totals.select("*", inline(requests))
    return exploded.where("plan_year = report_year").drop("report_year")


def monthly_summary_backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    redo: Collection[int] = (),
) -> DataFrame:
    """Backfill the monthly summary for every request in ``report_runs`` and return all runs."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    directory = read_table(spark, data_dir, PRODUCT_DIRECTORY)
    root = f"{output_folder(spark, target)}/monthly_summary_runs"
    return backfill(
        PartitionedTable(spark, root, "run_id"),
        read_table(spark, data_dir, REPORT_RUNS),
        lambda runs: summarize_monthly_runs(plan, directory, runs),
        redo,
        table_bytes(spark, data_dir, SALES_PLAN),
    )


def weekly_summary_backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    redo: Collection[int] = (),
) -> DataFrame:
    """Backfill the weekly summary for every request in ``report_runs`` and return all runs."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    root = f"{output_folder(spark, target)}/weekly_summary_runs"
    return backfill(
        PartitionedTable(spark, root, "run_id"),
        read_table(spark, data_dir, REPORT_RUNS),
        lambda runs: summarize_weekly_runs(plan, runs),
        redo,
        table_bytes(spark, data_dir, SALES_PLAN),
    )
