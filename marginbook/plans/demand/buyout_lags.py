"""Estimate the order-to-buyout lag distribution and the pending revenue from placed orders.

Daily revenue is a distributed lag model: a weighted sum of the preceding days' orders. The weights
are fitted per subject by non-negative least squares. The normal equations are additive, so they are
summed per article and then per subject, giving the solver one row per lag for any subject size.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    md5,
    sequence,
    struct,
    to_json,
    unhex,
    when,
)

from marginbook.functions.aggregates import sums, sum_where_or_zero
from marginbook.operators.grains import (
    DAY_KEY,
    article_date_window,
    filter_date_range,
    filter_has_article,
)
from marginbook.operators.subjects import with_subject
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table

FACT_COLUMNS = ("orders_fact", "revenue_fact")
# Gradients below this fraction of the largest initial gradient are treated as rounding error.
TOLERANCE = 1e-12


def fit_lag_curves(
    plan: DataFrame,
    directory: DataFrame,
    as_of: date,
    longest_lag: int = 14,
    min_observations: int = 100,
) -> DataFrame:
    """Fit the ``share`` of orders bought out at each value of ``lag_days``, per subject.

    ``observations`` counts article-days before ``as_of`` with non-null revenue and non-null orders
    on all ``longest_lag`` preceding days. Subjects with fewer than ``min_observations`` are
    excluded. Input rows are deduplicated. ``pending_revenue`` is ``share`` times the orders for
    which the lag has not yet elapsed.
    """
    gram_columns = [f"with_lag_{lag}" for lag in range(1, longest_lag + 1)]

    def fit_subject_curve(equations: pd.DataFrame) -> pd.DataFrame:
        curve = equations.sort_values("lag_days")
        share = nonnegative_least_squares(
            curve[gram_columns].to_numpy(), curve["moment"].to_numpy()
        )
        keys = curve[["subject", "lag_days", "observations"]]
        return keys.assign(
            share=share, pending_revenue=share * curve["open_orders"].astype(float)
        )

    article_days = _with_lagged_orders(_aggregate_daily_facts(plan, as_of), longest_lag)
    lagged_orders = expr("earlier[lag_days - 1]")
    is_pending = datediff(lit(as_of), "plan_date") <= col("lag_days")
    per_article = (
        article_days.withColumn("lag_days", explode(sequence(lit(1), lit(longest_lag))))
        .groupBy("article", "lag_days")
        .agg(
            count("earlier").alias("observations"),
            sum_where_or_zero(is_pending, "orders_fact").alias("open_orders"),
            F.sum(lagged_orders * col("revenue_fact")).alias("moment"),
            *(
                F.sum(lagged_orders * col("earlier")[i]).alias(name)
                for i, name in enumerate(gram_columns)
            ),
        )
    )
    schema = "subject string, lag_days int, observations long, share double, pending_revenue double"
    return (
        with_subject(per_article, directory)
        .groupBy("subject", "lag_days")
        .agg(*sums("observations", "open_orders", "moment", *gram_columns))
        .where(col("observations") >= max(min_observations, 1))
        .groupBy("subject")
        .applyInPandas(fit_subject_curve, schema)
    )


def nonnegative_least_squares(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Minimize |Ax - y| subject to x >= 0, given A'A and A'y (Lawson-Hanson active set method).

    Columns of A may be zero or linearly dependent. They are scaled to unit norm first so that a
    data entry error of many orders of magnitude in one column doesn't dominate the others.
    """
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    gram = gram / np.outer(norms, norms)
    moments = moments / norms
    solution = np.zeros(len(moments))
    # Each iteration reduces the error; the limit only guards against cycling caused by rounding.
    for _ in range(30 * len(moments)):
        neg_gradient = np.where(solution > 0, 0, moments - gram @ solution)
        if neg_gradient.max() <= TOLERANCE * np.abs(moments).max():
            break
        free = np.append(np.flatnonzero(solution), neg_gradient.argmax())
        while True:
            candidate = np.linalg.lstsq(
                gram[np.ix_(free, free)], moments[free], rcond=None
            )[0]
            negative = np.flatnonzero(candidate < 0)
            if not len(negative):
                break
            step_sizes = solution[free[negative]] / (
                solution[free[negative]] - candidate[negative]
            )
            solution[free] += step_sizes.min() * (candidate - solution[free])
            blocking = negative[step_sizes.argmin()]
            solution[free[blocking]] = 0
            free = np.delete(free, blocking)
        solution[free] = candidate
    return solution / norms


def buyout_lag_curves(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Fit an order-to-buyout lag curve per subject and estimate pending revenue."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return fit_lag_curves(
        plan, read_table(spark, data_dir, PRODUCT_DIRECTORY), period.as_of
    )


def _aggregate_daily_facts(plan: DataFrame, as_of: date) -> DataFrame:
    """Sum actuals per article-day, deduplicating by row hash to avoid shuffling the raw columns."""
    row_hash = unhex(md5(to_json(struct(*SALES_PLAN.columns)))).alias("digest")
    rows = filter_date_range(filter_has_article(plan), before=as_of).select(
        *DAY_KEY, *FACT_COLUMNS, row_hash
    )
    return rows.distinct().groupBy(DAY_KEY).agg(*sums(*FACT_COLUMNS))


def _with_lagged_orders(article_days: DataFrame, num_lags: int) -> DataFrame:
    """Add ``earlier``: orders at lags 1 to ``num_lags``, or null if revenue or a lag is missing."""
    window = article_date_window()
    orders = array(
        *(F.lag("orders", lag).over(window) for lag in range(1, num_lags + 1))
    )
    is_contiguous = (
        datediff("plan_date", F.lag("plan_date", num_lags).over(window)) == num_lags
    )
    has_all_lags = count("orders").over(window.rowsBetween(-num_lags, -1)) == num_lags
    lagged_orders = when(
        is_contiguous & has_all_lags & isnotnull("revenue_fact"), orders
    )
    return (
        article_days.withColumn("orders", col("orders_fact").cast("double"))
        .withColumn("revenue_fact", col("revenue_fact").cast("double"))
        .withColumn("earlier", lagged_orders)
    )
