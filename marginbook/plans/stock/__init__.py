"""Reports on stock levels and inventory value."""

from marginbook.plans.stock.availability import (
    dead_stock,
    stock_runout_dates,
    stockout_spells,
)
from marginbook.plans.stock.levels import (
    daily_money_in_goods,
    month_end_stock,
    unit_cost_revaluations,
)
from marginbook.plans.stock.supply import replenishment_orders, stock_aging

__all__ = [
    "daily_money_in_goods",
    "dead_stock",
    "month_end_stock",
    "replenishment_orders",
    "stock_aging",
    "stock_runout_dates",
    "stockout_spells",
    "unit_cost_revaluations",
]
