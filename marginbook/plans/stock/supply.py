"""Inventory planning: replenishment orders, warehouse transfers and stock aging."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    desc,
    expr,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    stddev_pop,
    struct,
    when,
)

from marginbook.functions.aggregates import sum_where_or_zero
from marginbook.functions.numbers import (
    clip_at_zero,
    cast_to_doubles,
    parse_single_number,
    null_to_zero,
)
from marginbook.functions.ratios import safe_divide
from marginbook.operators.grains import article_date_window, group_by_article_day
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import SALES_PLAN, read_table

# Stock counts older than this are too unreliable to act on.
MAX_STALENESS_DAYS = 7
# Inclusive (min, max) age in days for each band; the oldest has no upper bound.
AGE_BANDS = {
    "units_to_30": (0, 30),
    "units_to_90": (31, 90),
    "units_over_90": (91, None),
}
STOCK_COLUMNS = ("stock", "stock_ff", "stock_wb_transit")


@dataclass(frozen=True)
class SupplyPolicy:
    """Replenishment parameters: lead time, order interval and service level."""

    lead_days: int = 21
    days_between_orders: int = 14
    # Safety stock in standard deviations of demand; 1.65 gives a 95% service level.
    safety_factor: float = 1.65
    history_days: int = 28
    # Target days of cover at the marketplace's own warehouse.
    marketplace_days: int = 14


def clean_daily_measures(
    plan: DataFrame, since: date | None, before: date
) -> DataFrame:
    """Deduplicate to one row per article and day, limiting the impact of data entry errors.

    Cells that don't parse as a single number are treated as null. A day with conflicting stock
    values is flagged ``disputed`` and resolved to its lowest or highest entry, whichever is closer
    to the previous undisputed count (or the next, if there is no previous one). The default is the
    highest. ``units`` is the midpoint of the day's minimum and maximum sales, and ``unit_cost`` is
    its maximum cost.
    """
    stock_entry = when(isnotnull("stock"), struct(*STOCK_COLUMNS))
    is_disputed = col("low.stock") != col("high.stock")
    undisputed_stock = when(~is_disputed, col("low.stock"))
    reverse_window = Window.partitionBy("article").orderBy(desc("plan_date"))
    last_undisputed = last(undisputed_stock, ignorenulls=True)
    reference_stock = coalesce(
        last_undisputed.over(article_date_window()),
        last_undisputed.over(reverse_window),
    )
    is_low_closer = 2 * reference_stock < col("low.stock") + col("high.stock")
    parsed_plan = plan.withColumns(
        {name: parse_single_number(f"{name}_text") for name in STOCK_COLUMNS}
    )
    return (
        group_by_article_day(parsed_plan, since, before)
        .agg(
            F.min(stock_entry).alias("low"),
            F.max(stock_entry).alias("high"),
            F.max(parse_single_number("unit_cost_text")).alias("unit_cost"),
            clip_at_zero(expr("(min(sales_units) + max(sales_units)) * 0.5")).alias(
                "units"
            ),
        )
        .withColumn("entry", when(is_low_closer, col("low")).otherwise(col("high")))
        .select(
            "article",
            "plan_date",
            "entry.*",
            is_disputed.alias("disputed"),
            "unit_cost",
            "units",
        )
    )


def plan_replenishment(
    plan: DataFrame, period: ReportPeriod, policy: SupplyPolicy = SupplyPolicy()
) -> DataFrame:
    """Compute supplier orders and marketplace transfers for the articles that need them.

    An order must cover demand until the next order arrives, so it raises stock to the forecast for
    that horizon plus ``safety_stock`` for demand variability. ``transfer_units`` is capped at the
    fulfilment warehouse's stock, and is 0 if either location's stock is missing.
    Inputs come from `clean_daily_measures`; ``disputed`` flags stock that should be recounted.
    """
    horizon = policy.lead_days + policy.days_between_orders
    day_offset = datediff("plan_date", lit(period.as_of))
    stock_date = when((day_offset < 0) & isnotnull("stock"), col("plan_date"))
    cost_date = when((day_offset < 0) & (col("unit_cost") > 0), col("plan_date"))
    # Exclude out-of-stock days, which would otherwise look like zero demand.
    is_demand_sample = day_offset.between(-policy.history_days, -1) & (col("stock") > 0)
    safety_stock = null_to_zero("scatter") * policy.safety_factor * horizon**0.5
    can_transfer = isnotnull("stock_ff") & isnotnull("stock_wb_transit")
    transfer_units = expr(
        "least(floor(stock_ff), ceil(marketplace_demand - stock_wb_transit))"
    )
    return (
        clean_daily_measures(
            plan, period.days_ago(policy.history_days), period.days_ago(-horizon)
        )
        .groupBy("article")
        .agg(
            F.max(stock_date).alias("stock_date"),
            stddev_pop(when(is_demand_sample, col("units"))).alias("scatter"),
            sum_where_or_zero(day_offset >= 0, "units").alias("demand"),
            sum_where_or_zero(
                day_offset.between(0, policy.marketplace_days - 1), "units"
            ).alias("marketplace_demand"),
            *(
                max_by(name, stock_date).alias(name)
                for name in (*STOCK_COLUMNS, "disputed")
            ),
            max_by("unit_cost", cost_date).alias("unit_cost"),
        )
        .where(
            (col("stock_date") >= period.days_ago(MAX_STALENESS_DAYS))
            & (col("demand") > 0)
        )
        .withColumn("safety_stock", _ceil_units(safety_stock))
        .withColumn("order_units", _ceil_units(expr("demand + safety_stock - stock")))
        .withColumn("transfer_units", _ceil_units(when(can_transfer, transfer_units)))
        .where("order_units > 0 OR transfer_units > 0")
        .select(
            "article",
            "stock_date",
            *cast_to_doubles("stock", "demand"),
            "safety_stock",
            "order_units",
            expr("DOUBLE(order_units * unit_cost) AS order_cost"),
            "transfer_units",
            "disputed",
        )
    )


def _ceil_units(units: Column) -> Column:
    return clip_at_zero(ceil(units)).cast("bigint")


def compute_stock_aging(plan: DataFrame, period: ReportPeriod) -> DataFrame:
    """Split each article's current stock into age bands, assuming first in, first out (FIFO).

    The plan records no deliveries, so an article's first count and every stock increase in
    `clean_daily_measures` are treated as receipts. Current stock is allocated to the latest ones.
    """
    window = article_date_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    later_receipts = F.sum("arrived").over(unbounded_window) - F.sum("arrived").over(
        window
    )
    age = col("age")
    band_totals = [
        sum_where_or_zero(
            age >= min_age if max_age is None else age.between(min_age, max_age),
            "lying",
        ).alias(name)
        for name, (min_age, max_age) in AGE_BANDS.items()
    ]
    return (
        clean_daily_measures(plan, None, period.as_of)
        .where("stock IS NOT NULL")
        .withColumn(
            "arrived", clip_at_zero(col("stock") - lag("stock", 1, 0).over(window))
        )
        .select(
            "article",
            "arrived",
            datediff(lit(period.as_of), "plan_date").alias("age"),
            later_receipts.alias("arrived_later"),
            last("plan_date").over(unbounded_window).alias("stock_date"),
            last("stock").over(unbounded_window).alias("stock"),
        )
        .withColumn("lying", expr("least(arrived, stock - arrived_later)"))
        .where(
            (col("lying") > 0)
            & (col("stock_date") >= period.days_ago(MAX_STALENESS_DAYS))
        )
        .groupBy("article", "stock_date", "stock")
        .agg(
            *band_totals,
            expr("sum(age * lying) AS unit_days"),
            F.max(age).alias("oldest_days"),
        )
        .select(
            "article",
            "stock_date",
            *cast_to_doubles("stock", *AGE_BANDS),
            safe_divide("unit_days", "stock").alias("mean_age_days"),
            "oldest_days",
        )
    )


def replenishment_orders(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the units of each article to order and to transfer to the marketplace now."""
    return plan_replenishment(read_table(spark, data_dir, SALES_PLAN), period)


def stock_aging(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return each article's current stock by age band, assuming FIFO."""
    return compute_stock_aging(read_table(spark, data_dir, SALES_PLAN), period)
