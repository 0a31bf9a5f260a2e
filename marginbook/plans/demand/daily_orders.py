"""Daily order analysis per article: anomaly detection, baseline demand and exponential smoothing.

All three start from one value per article and day, so the size of a collected array is bounded by
the number of calendar days, regardless of how many input rows the article has.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    expr,
    inline,
    pandas_udf,
    sort_array,
    struct,
    transform,
    trunc,
)

from marginbook.functions.evaluation import evaluate_once
from marginbook.functions.numbers import cast_to_doubles
from marginbook.functions.ratios import safe_divide
from marginbook.operators.grains import DAY_KEY, group_by_article_day, filter_filled
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import SALES_PLAN, read_table

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 10))


def aggregate_daily_orders(plan: DataFrame, period: ReportPeriod) -> DataFrame:
    """Return the exact ``orders`` total for each past article-day with recorded orders."""
    grouped = group_by_article_day(
        filter_filled(plan, "orders_fact"), before=period.as_of
    )
    return grouped.agg(F.sum("orders_fact").alias("orders"))


def find_anomalies(
    daily_orders: DataFrame, mad_threshold: int = 5, min_days: int = 14
) -> DataFrame:
    """Return days whose orders are more than ``mad_threshold`` MADs from the article-month median.

    The month's median absolute deviation (MAD) is used because it is robust to outliers.
    """
    abs_deviations = transform(
        "days.orders", lambda orders: F.abs(orders - col("median_orders"))
    )
    return (
        daily_orders.groupBy("article", trunc("plan_date", "month"))
        .agg(collect_list(struct("plan_date", "orders")).alias("days"))
        .where(array_size("days") >= min_days)
        .withColumn("sorted", sort_array("days.orders"))
        .withColumn("median_orders", evaluate_once(_exact_median("sorted")))
        .withColumn("sorted", sort_array(abs_deviations))
        .withColumn("deviation", evaluate_once(_exact_median("sorted")))
        .where("deviation > 0")
        .select("article", "median_orders", "deviation", inline("days"))
        .where(expr("abs(orders - median_orders)") > mad_threshold * col("deviation"))
        .withColumn("score", safe_divide("orders - median_orders", "deviation"))
        .select(
            *DAY_KEY, *cast_to_doubles("orders", "median_orders", "deviation", "score")
        )
    )


def _exact_median(values: str) -> Column:
    """Return the exact median of a sorted decimal array; Spark's built-in median is a double."""
    size = f"array_size({values})"
    return expr(
        f"({values}[INT(({size} - 1) DIV 2)] + {values}[INT({size} DIV 2)]) * 0.5BD"
    )


def compute_sigma_clipped_baseline(
    daily_orders: DataFrame, sigma_threshold: float = 3.0
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of each article's daily orders.

    Days more than ``sigma_threshold`` standard deviations from the mean are dropped and the
    statistics recomputed until no outliers remain. ``rounds`` counts iterations that dropped a day.
    """
    abs_tolerance = 1e-6

    def sigma_clip(orders: np.ndarray) -> tuple[int, int, float, float]:
        iterations = 0
        while True:
            # Shift by one of the values so that a constant series has exactly zero variance.
            offsets = orders - orders[len(orders) // 2]
            abs_deviations = np.abs(offsets - offsets.mean())
            stddev = np.sqrt(abs_deviations @ abs_deviations / len(orders))
            inliers = orders[abs_deviations <= sigma_threshold * stddev + abs_tolerance]
            if len(inliers) == len(orders):
                return len(orders), iterations, orders.mean(), stddev
            orders, iterations = inliers, iterations + 1

    @pandas_udf("days_kept int, rounds int, baseline double, spread double")
    def sigma_clip_udf(series: pd.Series) -> pd.DataFrame:
        columns = ["days_kept", "rounds", "baseline", "spread"]
        return pd.DataFrame([sigma_clip(orders) for orders in series], columns=columns)

    fitted = _collect_order_series(daily_orders).withColumn(
        "fit", sigma_clip_udf("orders")
    )
    return fitted.select("article", "days", "fit.*")


def fit_exponential_smoothing(
    daily_orders: DataFrame,
    weights: Sequence[float] = SMOOTHING_WEIGHTS,
    min_days: int = 14,
) -> DataFrame:
    """Fit simple exponential smoothing to each article's daily orders, grid-searching ``weights``.

    ``alpha`` is the weight that minimizes the one-step-ahead squared error, with ties going to the
    smallest weight. Days without a value are skipped.
    """
    alphas = np.sort(weights)
    rel_tolerance = 1e-9

    @pandas_udf("alpha double, level double, rmse double")
    def fit_smoothing_udf(series: pd.Series) -> pd.DataFrame:
        # Each time step is vectorized across all articles in the batch and all weights.
        lengths = series.map(len).to_numpy()
        starts = np.cumsum(lengths) - lengths
        orders = np.concatenate(series.to_numpy())
        levels = np.repeat(orders[starts, None], len(alphas), axis=1)
        sse = np.zeros_like(levels)
        for step in range(1, lengths.max()):
            active = np.flatnonzero(lengths > step)
            errors = orders[starts[active] + step, None] - levels[active]
            sse[active] += errors**2
            levels[active] += alphas * errors
        is_best = sse <= sse.min(axis=1, keepdims=True) * (1 + rel_tolerance)
        best = np.arange(len(series)), is_best.argmax(axis=1)
        rmse = np.sqrt(sse[best] / (lengths - 1))
        return pd.DataFrame(
            {"alpha": alphas[best[1]], "level": levels[best], "rmse": rmse}
        )

    fitted = (
        _collect_order_series(daily_orders)
        .where(col("days") >= min_days)
        .withColumn("fit", fit_smoothing_udf("orders"))
    )
    return fitted.select("article", "days", "last_date", "fit.*")


def _collect_order_series(daily_orders: DataFrame) -> DataFrame:
    sorted_by_date = sort_array(
        collect_list(struct("plan_date", *cast_to_doubles("orders")))
    )
    return daily_orders.groupBy("article").agg(
        count("*").cast("int").alias("days"),
        F.max("plan_date").alias("last_date"),
        sorted_by_date["orders"].alias("orders"),
    )


def daily_order_anomalies(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Flag days whose orders are outliers relative to the article's monthly median."""
    return find_anomalies(
        aggregate_daily_orders(read_table(spark, data_dir, SALES_PLAN), period)
    )


def baseline_demand(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate baseline daily orders per article, excluding promotion and data entry outliers."""
    return compute_sigma_clipped_baseline(
        aggregate_daily_orders(read_table(spark, data_dir, SALES_PLAN), period)
    )


def smoothed_demand(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate each article's recent daily order run rate using exponential smoothing."""
    return fit_exponential_smoothing(
        aggregate_daily_orders(read_table(spark, data_dir, SALES_PLAN), period)
    )
