"""Draft the next quarter's daily plan for the planners to review.

Daily revenue is the article's baseline level times its subject's month and weekday factors.
The level, margin rate and ad share are estimated from recent history. The shorter the history,
the more they shrink toward the article's peers: its analogs if it has any, otherwise its subject.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from marginbook.functions.aggregates import sums
from marginbook.operators.grains import (
    group_by_article_day,
    measure_or_null,
    sum_measures,
)
from marginbook.operators.skew import join_skewed
from marginbook.operators.subjects import with_subject
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.plans.assortment.analogs import find_recent_analogs
from marginbook.plans.demand.seasons import (
    fit_seasonal_indices,
    aggregate_monthly_orders,
)
from marginbook.sinks import materialize
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table

HISTORY_DAYS = 56
# An article counts as withdrawn if it has no rows in this many past days and no future rows.
WITHDRAWN_AFTER_DAYS = 14
# A code with no subject and fewer days than this may be a new product or a typo.
MIN_DAYS_IF_UNLISTED = 7
# Sample sizes at which an estimate and its prior get equal weight.
SHRINKAGE_DAYS = 14
SHRINKAGE_ARTICLES = 5
SHRINKAGE_WEEKDAYS = 30

# Rate name -> (numerator, denominator, lower bound, upper bound).
RATES = {
    "pace": ("revenue_fact", "revenue_plan", 0.2, 3.0),
    "margin_rate": ("margin_forecast", "revenue_fact", -1.0, 1.0),
    "ad_share": ("ads_fact", "revenue_fact", 0.0, 1.0),
}
_AMOUNTS = ("revenue_plan", "revenue_fact", "margin_forecast", "ads_fact")


def next_quarter_bounds(day: date) -> tuple[date, date]:
    """Return the first and last dates of the calendar quarter after the one containing ``day``."""
    next_quarter = 4 * day.year + (day.month - 1) // 3 + 1
    start, end_exclusive = (
        date(index // 4, index % 4 * 3 + 1, 1)
        for index in (next_quarter, next_quarter + 1)
    )
    return start, end_exclusive - timedelta(days=1)


def draft_quarterly_plan(
    plan: DataFrame, directory: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Forecast daily revenue, margin and ad spend for each active article in the next quarter.

    ``history_days`` and ``analogs`` give the sample sizes behind an article's estimates, and
    ``is_doubtful`` flags codes with so little data that they may be typos. Actuals dated on or
    after ``as_of`` are excluded.
    """
    article_days = materialize(_aggregate_recent_days(plan, directory, period))
    seasonal_factors = materialize(
        _compute_seasonal_factors(
            article_days, aggregate_monthly_orders(plan, directory, period)
        )
    )
    baselines = materialize(_compute_article_baselines(article_days, seasonal_factors))
    analogs = find_recent_analogs(plan, directory, period)
    with_peers = _with_peer_rates(baselines, analogs)

    weight = col("history_days") / (col("history_days") + SHRINKAGE_DAYS)

    def shrink_toward_peers(own: Column, peer: Column) -> Column:
        return coalesce(weight * own + (1 - weight) * peer, own, peer, lit(0.0))

    pace_adjusted_level = col("planned_level") * coalesce("peer_pace", lit(1.0))
    estimates = {
        "level": greatest(
            shrink_toward_peers(col("own_level"), pace_adjusted_level), lit(0.0)
        )
    } | {
        name: shrink_toward_peers(col(name), col(f"peer_{name}"))
        for name in ("margin_rate", "ad_share")
    }
    start_date, end_date = next_quarter_bounds(period.as_of)
    weekday_factor = coalesce(
        try_element_at("weekdays", weekday("plan_date")), lit(1.0)
    )
    is_active = col("last_day") >= period.days_ago(WITHDRAWN_AFTER_DAYS)
    return (
        join_skewed(with_peers.where(is_active), seasonal_factors, ["subject"], "left")
        .withColumns(estimates)
        .withColumn("plan_date", explode(sequence(lit(start_date), lit(end_date))))
        .withColumn(
            "revenue",
            col("level") * _seasonal_factor(F.month("plan_date")) * weekday_factor,
        )
        .selectExpr(
            "article",
            "plan_date",
            "subject",
            "round(revenue, 2) AS revenue_plan",
            "round(revenue * margin_rate, 2) AS margin_plan",
            "round(revenue * ad_share, 2) AS ads_plan",
            "INT(history_days) AS history_days",
            "INT(analogs) AS analogs",
            f"subject IS NULL AND days < {MIN_DAYS_IF_UNLISTED} AS is_doubtful",
        )
    )


def _aggregate_recent_days(
    plan: DataFrame, directory: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Aggregate by article and day from the start of the lookback window onward.

    ``revenue_fact`` is null unless it is populated and dated before ``as_of``.
    """
    actual_revenue = when(
        col("plan_date") < period.as_of, measure_or_null("revenue_fact")
    )
    article_days = group_by_article_day(plan, since=period.days_ago(HISTORY_DAYS)).agg(
        F.sum(actual_revenue).alias("revenue_fact"),
        *sum_measures("revenue_plan", "margin_forecast", "ads_fact"),
    )
    return with_subject(article_days, directory)


def _compute_seasonal_factors(
    article_days: DataFrame, monthly_orders: DataFrame
) -> DataFrame:
    """Build each subject's factor maps by month (``seasons``) and by weekday (``weekdays``).

    Factors shrink toward 1 where data is sparse. ``ordinary_season`` is the fallback for months
    without history; it uses the median so that peak months don't inflate it.
    """
    month_factors = (
        fit_seasonal_indices(monthly_orders)
        .withColumn(
            "factor",
            _shrink_toward_one("seasonal_index", "articles", SHRINKAGE_ARTICLES),
        )
        .groupBy("subject")
        .agg(
            _collect_factor_map("month").alias("seasons"),
            median("factor").alias("ordinary_season"),
        )
    )
    mean_weekday_revenue = avg("revenue").over(Window.partitionBy("subject"))
    weekday_factors = (
        article_days.where("revenue_fact >= 0")
        .groupBy("subject", weekday("plan_date").alias("weekday"))
        .agg(
            avg("revenue_fact").cast("double").alias("revenue"),
            count("*").alias("days"),
        )
        .withColumn("factor", try_divide("revenue", mean_weekday_revenue))
        .withColumn("factor", _shrink_toward_one("factor", "days", SHRINKAGE_WEEKDAYS))
        .groupBy("subject")
        .agg(_collect_factor_map("weekday").alias("weekdays"))
    )
    by_subject = month_factors.unionByName(
        weekday_factors, allowMissingColumns=True
    ).groupBy("subject")
    factor_columns = ("seasons", "ordinary_season", "weekdays")
    return by_subject.agg(
        *(first(name, ignorenulls=True).alias(name) for name in factor_columns)
    )


def _shrink_toward_one(factor_col: str, count_col: str, prior_weight: int) -> Column:
    return 1 + (col(factor_col) - 1) * col(count_col) / (col(count_col) + prior_weight)


def _collect_factor_map(key: str) -> Column:
    return map_from_entries(collect_list(struct(key, "factor")))


def _seasonal_factor(month: Column | str) -> Column:
    return coalesce(try_element_at("seasons", month), "ordinary_season", lit(1.0))


def _compute_article_baselines(
    article_days: DataFrame, seasonal_factors: DataFrame
) -> DataFrame:
    """Compute each article's rates and its deseasonalized actual and planned daily revenue."""
    has_actuals = isnotnull("revenue_fact")
    article_months = article_days.groupBy(
        "article", "subject", F.month("plan_date").alias("month")
    ).agg(
        count("*").alias("days"),
        count_if(has_actuals).alias("history_days"),
        F.max("plan_date").alias("last_day"),
        expr("count_if(revenue_plan > 0) AS planned_days"),
        expr("sum(greatest(revenue_plan, 0)) AS planned"),
        *(F.sum(when(has_actuals, col(name))).alias(name) for name in _AMOUNTS),
    )

    def deseasonalize(amount_col: str, days_col: str) -> Column:
        return try_divide(
            F.sum(amount_col), F.sum(col(days_col) * _seasonal_factor("month"))
        )

    return (
        join_skewed(article_months, seasonal_factors, ["subject"], "left")
        .groupBy("article", "subject")
        .agg(
            F.max("last_day").alias("last_day"),
            deseasonalize("revenue_fact", "history_days").alias("own_level"),
            deseasonalize("planned", "planned_days").alias("planned_level"),
            *sums("days", "history_days"),
            *_pooled_rates(),
            *sums(*_AMOUNTS),
        )
    )


def _pooled_rates(prefix: str = "") -> list[Column]:
    """Return the `RATES` as clamped ratios of sums; null where the denominator isn't positive."""
    return [
        expr(
            f"IF(sum({denominator}) > 0,"
            f" least(greatest(DOUBLE(sum({numerator})) / sum({denominator}), {low}), {high}),"
            f" NULL) AS {prefix}{name}"
        )
        for name, (numerator, denominator, low, high) in RATES.items()
    ]


def _with_peer_rates(baselines: DataFrame, analogs: DataFrame) -> DataFrame:
    """Add the pooled rates of analogs with recent sales, falling back to the subject's rates."""
    analog_sales = baselines.where("revenue_fact > 0").select(
        col("article").alias("analog"), *_AMOUNTS
    )
    analog_rates = (
        analogs.join(analog_sales, "analog")
        .groupBy("article")
        .agg(count("*").alias("analogs"), *_pooled_rates("analog_"))
    )
    subject_rates = materialize(
        baselines.groupBy("subject").agg(*_pooled_rates("subject_"))
    )
    peer_rates = {
        f"peer_{name}": coalesce(f"analog_{name}", f"subject_{name}") for name in RATES
    }
    return (
        join_skewed(baselines, subject_rates, ["subject"], "left")
        .join(analog_rates, "article", "left")
        .withColumns(peer_rates)
        .fillna(0, "analogs")
    )


def next_quarter_plan_draft(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Draft the next quarter's daily revenue, margin and ad plan for every active article."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return draft_quarterly_plan(
        plan, read_table(spark, data_dir, PRODUCT_DIRECTORY), period
    )
