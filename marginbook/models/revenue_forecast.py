"""Two-week revenue forecasts per article that improve on the manual plan.

Several baseline forecasts are computed per article and Monday from the plan, recent revenue and
recent orders, which lead revenue by a few days. A weighted linear regression learns how to blend
them. Training takes a single pass over the examples, and the result is independent of
partitioning.
"""

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, expr, lit, sequence

from marginbook.functions.aggregates import sum_where_or_zero
from marginbook.functions.dates import week_start
from marginbook.functions.numbers import clip_at_zero, cast_to_doubles
from marginbook.models.training import (
    HORIZON_DAYS,
    BacktestPeriod,
    feature_vector,
    save_and_load,
)
from marginbook.operators.grains import (
    filter_date_range,
    sum_measures,
    filter_has_article,
)
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sinks import materialize, output_folder
from marginbook.sources import SALES_PLAN, read_table

HORIZON_WEEKS = HORIZON_DAYS // 7
HISTORY_WEEKS = 4

# Each baseline estimates the revenue of one plan row in the horizon. Trends and orders are clipped
# so that a single data entry error can't distort the forecast.
BASELINE_FORECASTS = (
    "planned",
    "usual",
    "usual * least(greatest(coalesce(try_divide(planned, past_planned), 1), 0.5), 2)",
    "usual * least(coalesce(try_divide(recent_ordered, past_ordered), 1), 2)",
    "least(greatest(coalesce(recent_earned, usual), 0), ceiling)",
    "least(coalesce(recent_ordered, past_ordered, usual), ceiling)",
    "least(coalesce(past_ordered, usual), ceiling)",
)

log = logging.getLogger(__name__)


def build_forecast_examples(plan: DataFrame, backtest: BacktestPeriod) -> DataFrame:
    """Build one example per article and Monday ``origin`` that has both horizon and history rows.

    ``revenue_fact`` is the label. The only data from the origin onward used in ``features`` is the
    horizon's plan and row count.
    """
    # Only refunds are legitimately negative; negative plan or order amounts are data entry errors.
    amounts = {
        "planned": "abs(revenue_plan)",
        "earned": "revenue_fact",
        "ordered": "abs(orders_fact)",
    }
    weekly = (
        filter_date_range(filter_has_article(plan), before=backtest.end)
        .groupBy("article", week_start("plan_date").alias("week_start"))
        .agg(
            count("*").alias("row_count"),
            *sum_measures("revenue_plan", "revenue_fact"),
            *(
                expr(f"DOUBLE(sum({value})) AS {name}")
                for name, value in amounts.items()
            ),
            *(
                expr(f"count({value}) AS {name}_cells")
                for name, value in amounts.items()
            ),
        )
    )
    # Explode each week across nearby origins. It is in an origin's horizon when ``back`` <= 0.
    lag_weeks = explode(sequence(lit(1 - HORIZON_WEEKS), lit(HISTORY_WEEKS)))
    in_horizon = col("back") <= 0
    examples = (
        weekly.repartition("article")
        .withColumn("back", lag_weeks)
        .groupBy("article", date_add("week_start", 7 * col("back")).alias("origin"))
        .agg(
            F.max("back").alias("weeks_known"),
            *(
                sum_where_or_zero(in_horizon, name).alias(name)
                for name in ("row_count", "revenue_plan", "revenue_fact")
            ),
            _mean_of_filled_cells("planned", "back <= 0").alias("coming_planned"),
            *(
                _mean_of_filled_cells(name, "back > 0").alias(f"past_{name}")
                for name in amounts
            ),
            *(
                _mean_of_filled_cells(name, "back = 1").alias(f"recent_{name}")
                for name in amounts
            ),
        )
        .where("row_count > 0 AND weeks_known > 0")
        .withColumn("planned", expr("coalesce(coming_planned, past_planned, 0)"))
        .withColumn("usual", expr("greatest(coalesce(past_earned, planned), 0)"))
        .withColumn("ceiling", expr("3 * greatest(planned, usual)"))
    )
    return examples.select(
        "article",
        "origin",
        *cast_to_doubles("revenue_plan", "revenue_fact"),
        expr("row_count * usual AS run_rate"),
        # Errors scale with revenue, so without weights the largest articles would dominate the fit.
        expr(
            "1 / (1 + row_count * (planned + usual) / 2 + abs(revenue_fact) / 10) AS weight"
        ),
        feature_vector(
            [f"row_count * {baseline}" for baseline in BASELINE_FORECASTS]
        ).alias("features"),
    )


def _mean_of_filled_cells(name: str, week_predicate: str) -> Column:
    """Average an amount's non-null values over the matching weeks; null if there are none."""
    filter_clause = f"FILTER (WHERE {week_predicate})"
    return expr(
        f"try_divide(sum({name}) {filter_clause}, sum({name}_cells) {filter_clause})"
    )


def forecast_revenue(
    plan: DataFrame, backtest: BacktestPeriod, model_root: str
) -> DataFrame:
    """Train on data before the backtest, save the model, and forecast each backtest origin.

    Falls back to the recent run rate if there is no training data.
    """
    examples = materialize(build_forecast_examples(plan, backtest))
    training = backtest.training_rows(examples, last_day=HORIZON_DAYS - 1)
    scored = backtest.trial_rows(examples)
    if training.isEmpty():
        log.warning("no revenue history before %s to learn from", backtest.first_origin)
        scored = scored.withColumn("prediction", col("run_rate"))
    else:
        estimator = LinearRegression(
            labelCol="revenue_fact",
            weightCol="weight",
            fitIntercept=False,
            solver="normal",
        )
        model = save_and_load(plan.sparkSession, estimator.fit(training), model_root)
        scored = model.transform(scored)
    predicted = clip_at_zero("prediction").alias("predicted")
    return scored.select("article", "origin", "revenue_plan", "revenue_fact", predicted)


def absolute_errors(forecasts: DataFrame) -> dict[str, float]:
    """Return the total absolute errors, keyed by 'model' and 'plan'."""
    errors = forecasts.selectExpr(
        "coalesce(sum(abs(predicted - revenue_fact)), 0) AS model",
        "coalesce(sum(abs(revenue_plan - revenue_fact)), 0) AS plan",
    )
    return errors.first().asDict()


def revenue_forecast_model(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Train and save the revenue model, backtest it on the last nine Mondays and log its error."""
    model_root = f"{output_folder(spark, target)}/revenue_forecast_model"
    plan = read_table(spark, data_dir, SALES_PLAN)
    forecasts = forecast_revenue(plan, BacktestPeriod.ending(period), model_root)
    log.info(
        "absolute error: model %(model).0f, plan %(plan).0f", absolute_errors(forecasts)
    )
    return forecasts
