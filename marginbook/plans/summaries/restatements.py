"""Preview the impact of pending edits on closed months that have already been reported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, posexplode

from marginbook.operators.edits import CHANGE_ORDER, usable_edits
from marginbook.operators.grains import (
    DAY_KEY,
    MONTH_KEY,
    filter_closed_months,
    with_plan_date,
)
from marginbook.operators.merging import newest
from marginbook.operators.skew import join_skewed
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.plans.summaries import monthly
from marginbook.plans.summaries.touched import (
    find_booked_months,
    apply_edits_to_groups,
    find_affected_groups,
)
from marginbook.sinks import materialize
from marginbook.sources import PLAN_CHANGES, SALES_PLAN, read_table


def find_restatements(
    plan: DataFrame, changes: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Find the monthly summary metrics that the changes would restate in closed months.

    Nothing is published, and only affected months are aggregated. ``published`` is null for a month
    that the changes create, and ``restated`` is null for one that they leave without rows.
    """
    edits = materialize(newest(usable_edits(changes), DAY_KEY, CHANGE_ORDER))
    closed_rows = with_plan_date(filter_closed_months(plan, period))
    booked_months = find_booked_months(
        edits.select(DAY_KEY), closed_rows, edits, period.year
    )
    affected_groups = find_affected_groups(
        filter_closed_months(booked_months, period), MONTH_KEY, edits
    )

    def compute_metrics(df: DataFrame, alias: str) -> DataFrame:
        parsed_plan = monthly.with_readings(filter_closed_months(df, period))
        monthly_metrics = monthly.with_figures(
            monthly.month_totals(parsed_plan, period)
        )
        return monthly_metrics.select(*MONTH_KEY, array(monthly.FIGURES).alias(alias))

    return (
        compute_metrics(
            join_skewed(closed_rows, affected_groups, MONTH_KEY, "left_semi"),
            "published",
        )
        .join(
            compute_metrics(
                apply_edits_to_groups(closed_rows, edits, affected_groups, MONTH_KEY),
                "restated",
            ),
            MONTH_KEY,
            "full",
        )
        .select("*", posexplode(lit(monthly.FIGURES)).alias("place", "figure"))
        .selectExpr(
            *MONTH_KEY,
            "figure",
            "published[place] published",
            "restated[place] restated"
        )
        .where("published IS DISTINCT FROM restated")
        # Mathematically equal ratios may still differ by floating-point rounding error.
        .where("(abs(restated - published) < 1e-12 * abs(published)) IS NOT TRUE")
    )


def closed_month_restatements(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """List the metrics of closed months that the pending edits would change."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return find_restatements(plan, read_table(spark, data_dir, PLAN_CHANGES), period)
