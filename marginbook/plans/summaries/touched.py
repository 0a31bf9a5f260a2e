"""Find the summary groups affected by edits and apply the edits to those groups' rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, month

from marginbook.operators.edits import CHANGE_ORDER
from marginbook.operators.grains import DAY_KEY, filter_year
from marginbook.operators.merging import newest
from marginbook.operators.skew import join_skewed
from marginbook.sinks import materialize
from marginbook.sources import SALES_PLAN


def find_booked_months(
    day_keys: DataFrame, plan: DataFrame, edits: DataFrame, year: int
) -> DataFrame:
    """Find every month of ``year`` that the given days are, or ever were, booked to.

    The calendar month is derived from the date, so only the few misbooked rows need a join.
    """
    calendar_columns = {
        "plan_year": F.year("plan_date"),
        "plan_month": month("plan_date"),
    }
    booking_columns = [*DAY_KEY, *calendar_columns]
    misbooked = (
        plan.select(booking_columns)
        .union(edits.select(booking_columns))
        .where("plan_year != year(plan_date) OR plan_month != month(plan_date)")
        .join(day_keys, DAY_KEY, "left_semi")
    )
    return filter_year(day_keys.withColumns(calendar_columns).union(misbooked), year)


def find_affected_groups(
    affected_rows: DataFrame, keys: list[str], edits: DataFrame
) -> DataFrame:
    """Return the distinct group ``keys``, each with all ``edited_days`` of its article."""
    edited_days = edits.groupBy("article").agg(
        collect_set("plan_date").alias("edited_days")
    )
    return materialize(
        affected_rows.select(keys).distinct().join(edited_days, "article")
    )


def apply_edits_to_groups(
    plan: DataFrame, edits: DataFrame, affected_groups: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the plan rows of the groups from `find_affected_groups`, with the edits applied.

    A single join both selects the groups' plan rows and excludes their edited days.
    """
    candidates = join_skewed(plan, affected_groups, keys)
    unchanged_rows = candidates.where(
        "array_contains(edited_days, plan_date) IS NOT TRUE"
    )
    upserts = newest(edits, DAY_KEY, CHANGE_ORDER).where("NOT is_deleted")
    group_upserts = upserts.join(affected_groups, keys, "left_semi")
    return unchanged_rows.select(SALES_PLAN.columns).union(
        group_upserts.select(SALES_PLAN.columns)
    )
