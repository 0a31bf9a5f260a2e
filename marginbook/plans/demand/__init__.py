"""Demand levels, seasonality and demand-based plan drafts."""

from marginbook.plans.demand.buyout_lags import buyout_lag_curves
from marginbook.plans.demand.daily_orders import (
    baseline_demand,
    daily_order_anomalies,
    smoothed_demand,
)
from marginbook.plans.demand.plan_draft import next_quarter_plan_draft
from marginbook.plans.demand.seasons import seasonal_indices

__all__ = [
    "baseline_demand",
    "buyout_lag_curves",
    "daily_order_anomalies",
    "next_quarter_plan_draft",
    "seasonal_indices",
    "smoothed_demand",
]
