"""Reports on the plan's change log: drift since a freeze and a cell-level audit trail."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, inline, lit, when

from marginbook.functions.aggregates import sums, sum_where_or_zero
from marginbook.functions.numbers import cast_to_doubles
from marginbook.operators.edits import CHANGE_ORDER, usable_edits
from marginbook.operators.grains import (
    DAY_KEY,
    MONTH_KEY,
    filter_has_article,
    with_plan_date,
    filter_year,
)
from marginbook.operators.merging import newest
from marginbook.operators.ordering import RangePartitionedGroups
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import PLAN_CHANGES, SALES_PLAN, read_table

DEFAULT_FREEZE = datetime(2025, 11, 1, tzinfo=UTC)
AUDITED_CELLS = (
    "margin_plan",
    "revenue_plan",
    "ads_plan_text",
    "buyout_text",
    "unit_cost_text",
)

_VERSIONS = ("frozen", "current")


def measure_drift(
    plan: DataFrame, changes: DataFrame, year: int, freeze: datetime
) -> DataFrame:
    """Return the article-months whose planned margin or revenue has changed since the freeze.

    The frozen version includes edits logged before the freeze, regardless of their event time.
    Both versions are computed in one scan of the plan, which is aggregated by day before the join.
    """
    edit_versions = when(col("logged_at") < freeze, lit(list(_VERSIONS)))
    edits = usable_edits(changes).select(
        *DAY_KEY,
        *CHANGE_ORDER,
        "is_deleted",
        "plan_year",
        "plan_month",
        "margin_plan",
        "revenue_plan",
        explode(edit_versions.otherwise(lit(["current"]))).alias("version"),
    )
    version_flags = {name: col("version") == name for name in _VERSIONS}
    unedited_flags = [
        (~F.max(flag)).alias(name) for name, flag in version_flags.items()
    ]
    base_rows = (
        with_plan_date(filter_has_article(filter_year(plan, year)))
        .groupBy(*DAY_KEY, "plan_month")
        .agg(*sums("margin_plan", "revenue_plan"))
        .join(edits.groupBy(DAY_KEY).agg(*unedited_flags), DAY_KEY, "left")
        .fillna(True, _VERSIONS)
    )
    latest_upserts = newest(edits, [*DAY_KEY, "version"], CHANGE_ORDER).where(
        "NOT is_deleted"
    )
    upserted_rows = (
        filter_year(latest_upserts, year)
        .withColumns(version_flags)
        .select(base_rows.columns)
    )
    totals = {
        f"{amount}_{version}": sum_where_or_zero(col(f"`{version}`"), f"{amount}_plan")
        for amount in ("margin", "revenue")
        for version in _VERSIONS
    }
    return (
        base_rows.union(upserted_rows)
        .groupBy(MONTH_KEY)
        .agg(*(total.alias(name) for name, total in totals.items()))
        .where("margin_frozen != margin_current OR revenue_frozen != revenue_current")
        .select(*MONTH_KEY, *cast_to_doubles(*totals))
    )


def audit_cells(changes: DataFrame) -> DataFrame:
    """Return each audited cell that changed between consecutive upserts of an article-day.

    Edits can be heavily skewed toward one article-day, so they are compared in range partitions.
    """
    edits = usable_edits(changes).select(
        *DAY_KEY, *CHANGE_ORDER, "editor_id", "is_deleted", *AUDITED_CELLS
    )
    lagged_edits = RangePartitionedGroups.of(
        edits.distinct(), DAY_KEY, CHANGE_ORDER
    ).with_previous("previous", "change_id", "editor_id", "is_deleted", *AUDITED_CELLS)

    def build_cell_diff(name: str) -> Column:
        return expr(
            f"struct('{name}' AS column_name,"
            f" STRING(previous.{name}) AS old_value, STRING({name}) AS new_value)"
        )

    return (
        lagged_edits.rows.where("NOT is_deleted AND NOT previous.is_deleted")
        .select("*", inline(array(*map(build_cell_diff, AUDITED_CELLS))))
        .where("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            "change_id",
            "column_name",
            *DAY_KEY,
            "changed_at",
            "editor_id",
            "previous.change_id AS previous_change_id",
            "previous.editor_id AS previous_editor_id",
            "old_value",
            "new_value",
        )
    )


def plan_drift_since_freeze(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod = DEFAULT_PERIOD,
    freeze: datetime = DEFAULT_FREEZE,
) -> DataFrame:
    """Compare the plan as of a freeze with the current plan, per article and month."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return measure_drift(
        plan, read_table(spark, data_dir, PLAN_CHANGES), period.year, freeze
    )


def plan_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show who overwrote which planning cell, with the old and new values."""
    return audit_cells(read_table(spark, data_dir, PLAN_CHANGES))
