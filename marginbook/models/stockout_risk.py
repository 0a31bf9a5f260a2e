"""Predict which articles in stock on a Monday will go out of stock within two weeks."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    expm1,
    expr,
    try_divide,
    unix_date,
    weekday,
    when,
)

from marginbook.functions.dates import week_start
from marginbook.functions.numbers import cast_to_doubles
from marginbook.models.training import (
    HORIZON_DAYS,
    BacktestPeriod,
    feature_vector,
    save_and_load,
)
from marginbook.operators.grains import (
    group_by_article_day,
    sum_measures,
    filter_filled,
)
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sinks import materialize, output_folder
from marginbook.sources import SALES_PLAN, read_table

# ``cover`` is log days of cover at the recent sales rate. Risk decreases with cover, modelled as a
# linear spline with knots at one, two and four weeks. The other features describe replenishment.
FEATURES = [
    "cover",
    *(f"greatest(cover - log1p({days}), 0)" for days in (7, 14, 28)),
    "least(log1p(stock / (units / days_in_stock + 0.05)), 6)",
    "log1p(stock)",
    "stock / recent_peak",
    "least(stock_ff / stock, 1)",
    "recent_share_out",
    "sqrt(days_ever_out / days_ever)",
    "log1p(days_ever)",
    "IF(days_ever_out = 0, log1p(days_ever), 0)",
]

log = logging.getLogger(__name__)


def build_stockout_examples(plan: DataFrame, backtest: BacktestPeriod) -> DataFrame:
    """Build one example per in-stock article and Monday ``origin`` with stock data in the horizon.

    Daily rows are aggregated into weeks ending on Monday. ``features`` uses the origin's week and
    earlier weeks, and the ``ran_out`` label uses the following two.
    """
    is_stockout = col("stock") == 0
    is_origin = weekday("plan_date") == 0
    weekly = (
        group_by_article_day(filter_filled(plan, "stock"), before=backtest.end)
        .agg(*sum_measures("stock", "stock_ff", "sales_units"))
        .groupBy("article", week_start(date_add("plan_date", 6)).alias("origin"))
        .agg(
            count("*").alias("days"),
            count_if(is_stockout).alias("days_out"),
            F.sum(when(~is_stockout, F.abs("sales_units"))).alias("units"),
            F.max("stock").alias("peak"),
            *(
                F.max(when(is_origin, col(name))).alias(name)
                for name in ("stock", "stock_ff")
            ),
        )
        .select(
            "article",
            "origin",
            "days",
            "days_out",
            *cast_to_doubles("units", "peak", "stock", "stock_ff"),
        )
        .withColumns(
            {"days_in_stock": expr("days - days_out"), "day": unix_date("origin")}
        )
    )
    article_window = Window.partitionBy("article").orderBy("day")
    lookback = article_window.rangeBetween(-21, 0)
    window_columns = {
        "ran_out": F.max("days_out").over(article_window.rangeBetween(1, HORIZON_DAYS))
        > 0,
        "pace": try_divide(
            F.sum("units").over(lookback), F.sum("days_in_stock").over(lookback)
        ),
        "recent_peak": F.max("peak").over(lookback),
        "recent_share_out": F.sum("days_out").over(lookback)
        / F.sum("days").over(lookback),
        "days_ever": F.sum("days").over(article_window),
        "days_ever_out": F.sum("days_out").over(article_window),
    }
    return (
        weekly.withColumns(window_columns)
        .where("stock > 0 AND ran_out IS NOT NULL")
        .withColumn("cover", expr("least(log1p(stock / (pace + 0.05)), 6)"))
        .withColumn("features", feature_vector(FEATURES))
        .select("article", "origin", "stock", "ran_out", "cover", "features")
    )


def predict_stockout_risk(
    plan: DataFrame, backtest: BacktestPeriod, model_root: str
) -> DataFrame:
    """Train on data before the backtest, save the model, and score each backtest origin.

    If the training data lacks either class, risk falls back to horizon / (horizon + days of cover).
    """
    examples = materialize(build_stockout_examples(plan, backtest))
    training = backtest.training_rows(examples, last_day=HORIZON_DAYS)
    scored = backtest.trial_rows(examples)
    if _has_both_classes(training):
        estimator = LogisticRegression(regParam=0.002, maxIter=50, tol=1e-4)
        model = estimator.fit(
            training.withColumn("label", col("ran_out").cast("double"))
        )
        scored = save_and_load(plan.sparkSession, model, model_root).transform(scored)
        risk = vector_to_array(col("probability"))[1]
    else:
        log.warning(
            "too little stock history before %s to learn from", backtest.first_origin
        )
        risk = HORIZON_DAYS / (HORIZON_DAYS + expm1("cover"))
    return scored.select("article", "origin", "stock", "ran_out", risk.alias("risk"))


def area_under_curve(scores: DataFrame) -> float | None:
    """Return the ROC AUC of ``risk``, or None if either class is missing."""
    if not _has_both_classes(scores):
        return None
    labelled = scores.selectExpr("risk AS rawPrediction", "DOUBLE(ran_out) AS label")
    return BinaryClassificationEvaluator().evaluate(labelled)


def _has_both_classes(df: DataFrame) -> bool:
    return bool(df.selectExpr("min(ran_out) < max(ran_out)").first()[0])


def stockout_risk_model(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Train and save the stockout model, backtest it on the last nine Mondays and log its AUC."""
    model_root = f"{output_folder(spark, target)}/stockout_risk_model"
    scores = predict_stockout_risk(
        read_table(spark, data_dir, SALES_PLAN),
        BacktestPeriod.ending(period),
        model_root,
    )
    log.info("area under the ROC curve: %s", area_under_curve(scores))
    return scores
