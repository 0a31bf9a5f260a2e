"""Plan attainment and plan-versus-actual variance reports."""

from marginbook.plans.attainment.rephasing import plan_rephasing
from marginbook.plans.attainment.rollups import (
    month_end_cash_calendar,
    subject_period_rollup,
)
from marginbook.plans.attainment.run_rates import (
    calendar_run_rate,
    month_to_date_attainment,
    year_end_outlook,
)
from marginbook.plans.attainment.weeks import iso_week_summary, split_week_attainment

__all__ = [
    "calendar_run_rate",
    "iso_week_summary",
    "month_end_cash_calendar",
    "month_to_date_attainment",
    "plan_rephasing",
    "split_week_attainment",
    "subject_period_rollup",
    "year_end_outlook",
]
