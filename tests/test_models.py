"""Tests that the models beat their baselines on held-out data, without data leakage."""

from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, expr, when

from marginbook import DEFAULT_PERIOD
from marginbook.functions.dates import parse_date
from marginbook.models import article_segments, subject_classifier
from marginbook.models.revenue_forecast import absolute_errors, forecast_revenue
from marginbook.models.segments import RATES, assign_segments
from marginbook.models.stockout_risk import area_under_curve, predict_stockout_risk
from marginbook.models.subjects import held_out_accuracy, predict_subjects
from marginbook.models.training import BacktestPeriod, load_model
from marginbook.sinks import StoredTable
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table
from tests.support import (
    collect_by_key,
    date_range,
    make_directory_df,
    make_plan_df,
    plan_row,
    query,
    collect_values,
)

TRIAL = BacktestPeriod.ending(DEFAULT_PERIOD)
ORIGINS = "unnest([DATE '2025-08-04' + 7 * week::INT FOR week IN range(9)]) AS origin"


@pytest.fixture(scope="module")
def plan(spark, sample_dir):
    return read_table(spark, sample_dir, SALES_PLAN)


def overwrite_since(plan_df, start_date, **overrides):
    """Return the plan with the given columns overwritten on and after `start_date`."""
    is_in_range = parse_date("date_text") >= start_date
    return plan_df.withColumns(
        {
            name: when(is_in_range, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def at_first_origin(scores_df, column):
    return dict(
        collect_values(
            scores_df.where(col("origin") == TRIAL.first_origin), "article", column
        )
    )


def test_backtest_ends_at_last_origin_with_known_outcomes():
    assert TRIAL == BacktestPeriod(date(2025, 8, 4), date(2025, 9, 29))


def test_forecast_beats_plan_baseline_without_leakage(spark, plan, target):
    forecasts_df = forecast_revenue(plan, TRIAL, target)
    errors = absolute_errors(forecasts_df)
    assert errors["model"] <= 0.7 * errors["plan"]
    assert any(load_model(spark, LinearRegressionModel, target).coefficients)
    altered_df = overwrite_since(
        plan, TRIAL.first_origin, revenue_fact=7, orders_fact=None, sales_units=1
    )
    assert at_first_origin(
        forecast_revenue(altered_df, TRIAL, target), "predicted"
    ) == pytest.approx(at_first_origin(forecasts_df, "predicted"))


def test_forecast_covers_all_articles_with_history_and_horizon_data(
    spark, awkward_dir, target
):
    expected = query(
        awkward_dir,
        f"""
        -- uses: day_rows
        SELECT article, origin, (sum(revenue_plan) FILTER (plan_date >= origin))::DOUBLE,
            (sum(revenue_fact) FILTER (plan_date >= origin))::DOUBLE
        FROM (SELECT *, {ORIGINS} FROM day_rows) WHERE plan_date - origin BETWEEN -28 AND 13
        GROUP BY 1, 2 HAVING min(plan_date) < origin AND max(plan_date) >= origin ORDER BY 1, 2
        """,
    )
    forecasts_df = forecast_revenue(
        read_table(spark, awkward_dir, SALES_PLAN), TRIAL, target
    )
    assert collect_values(forecasts_df.drop("predicted"), "*") == expected
    assert all(
        0 <= predicted < 1e6
        for (predicted,) in collect_values(forecasts_df, "predicted")
    )


def test_risk_ranks_stockouts_without_leakage(plan, target):
    scores_df = predict_stockout_risk(plan, TRIAL, target)
    is_stockout, risk = map(
        np.array, zip(*collect_values(scores_df, "ran_out", "risk"))
    )
    auc = np.mean(np.sign(risk[is_stockout, None] - risk[~is_stockout]) + 1) / 2
    assert auc >= 0.82
    assert area_under_curve(scores_df) == pytest.approx(auc, abs=0.005)
    altered_df = overwrite_since(
        plan, date(2025, 8, 5), sales_units=900, stock_ff_text="1"
    )
    assert at_first_origin(
        predict_stockout_risk(altered_df, TRIAL, target), "risk"
    ) == pytest.approx(at_first_origin(scores_df, "risk"))


def test_risk_covers_all_articles_in_stock_at_origin(spark, awkward_dir, target):
    expected = query(
        awkward_dir,
        f"""
        -- uses: day_rows
        SELECT article, origin, max(held) FILTER (plan_date = origin) AS stock,
            bool_or(held = 0) FILTER (plan_date - origin BETWEEN 1 AND 14) AS ran_out
        FROM (
            SELECT article, plan_date, sum(stock)::DOUBLE AS held, {ORIGINS}
            FROM day_rows WHERE has_stock GROUP BY 1, 2)
        GROUP BY 1, 2 HAVING stock > 0 AND ran_out IS NOT NULL ORDER BY 1, 2
        """,
    )
    scores_df = predict_stockout_risk(
        read_table(spark, awkward_dir, SALES_PLAN), TRIAL, target
    )
    assert (
        collect_values(scores_df.where("risk BETWEEN 0 AND 1").drop("risk"), "*")
        == expected
    )


@pytest.mark.parametrize("first_day", [date(2025, 6, 2), date(2025, 7, 28)])
def test_models_score_plan_with_limited_training_data(spark, target, first_day):
    values = {"revenue_fact": 10, "stock_text": "28", "sales_units": 2}
    plan_df = make_plan_df(
        spark, [plan_row("A", day, **values) for day in date_range(first_day, 90)]
    )
    predicted = at_first_origin(forecast_revenue(plan_df, TRIAL, target), "predicted")
    assert predicted == pytest.approx({"A": 140})
    risk = at_first_origin(predict_stockout_risk(plan_df, TRIAL, target), "risk")
    assert risk == pytest.approx({"A": 0.5}, rel=0.1)


def test_subject_classifier_beats_baseline_without_label_leakage(
    spark, plan, sample_dir
):
    articles = query(
        sample_dir,
        """
        SELECT article, CASE WHEN min(subject) IS NULL THEN 'unlabelled'
            WHEN sha256(article) < '3' THEN 'test' ELSE 'train' END, min(subject)
        FROM (
            FROM product_directory WHERE subject <> '' UNION SELECT article, NULL FROM sales_plan)
        WHERE article IS NOT NULL GROUP BY article ORDER BY article
        """,
    )
    predictions_df = subject_classifier(spark, sample_dir)
    assert collect_values(predictions_df, "article", "role", "label") == [
        row for row in articles if row[1] != "train"
    ]
    train_counts = Counter(label for _, role, label in articles if role == "train")
    test_labels = [label for _, role, label in articles if role == "test"]
    majority_baseline = test_labels.count(
        max(train_counts, key=train_counts.get)
    ) / len(test_labels)
    assert held_out_accuracy(predictions_df) >= majority_baseline + 0.3
    predictions = collect_values(predictions_df, "article", "predicted", "confidence")
    assert all(
        subject in train_counts and 0 <= confidence <= 1
        for _, subject, confidence in predictions
    )

    relabelled_df = read_table(spark, sample_dir, PRODUCT_DIRECTORY).withColumn(
        "subject",
        expr("IF(sha2(article, 256) < '3' AND subject != '', 'other', subject)"),
    )
    rerun_df = predict_subjects(plan, relabelled_df)
    assert collect_values(rerun_df, "article", "predicted") == [
        row[:2] for row in predictions
    ]


@pytest.mark.parametrize(("subject", "guess"), [("Mugs", ("Mugs", 1)), ("", (None, 0))])
def test_subject_classifier_handles_zero_or_one_class(spark, subject, guess):
    plan_df = make_plan_df(
        spark, [plan_row(code, None) for code in ("", "123", "new-1", None)]
    )
    directory_df = make_directory_df(spark, *((f"mug-{i}", subject) for i in range(9)))
    unlabelled_df = predict_subjects(plan_df, directory_df).where("role = 'unlabelled'")
    assert collect_values(unlabelled_df, "predicted", "confidence") == [guess] * 3


def test_subject_classifier_handles_many_classes(spark):
    prefixes = list(map("".join, product("dfgjlqrsuvw", repeat=3)))[:1200]
    entries = [(f"{prefix}-{i}", prefix) for prefix in prefixes for i in range(8)]
    plan_df = make_plan_df(
        spark, [plan_row(f"{prefix}-99", None) for prefix in prefixes]
    )
    predictions_df = predict_subjects(
        plan_df, make_directory_df(spark, *entries)
    ).where("role = 'unlabelled'")
    assert collect_values(predictions_df, "article", "predicted") == [
        (f"{p}-99", p) for p in prefixes
    ]


def test_segmentation_converges_to_compact_clusters(spark, sample_dir, target):
    expected = query(
        sample_dir,
        """
        -- uses: year_rows
        SELECT greatest(least(sum(margin_forecast) / sum(revenue_fact), 1), -1),
            least(sum(ads_fact) / sum(revenue_fact), 1),
            least(sum(revenue_fact) / sum(orders_fact), 1)
        FROM year_rows WHERE plan_month <= 9 AND article IS NOT NULL GROUP BY article
        HAVING sum(revenue_fact) > 0 AND sum(orders_fact) > 0 ORDER BY article
        """,
    )
    segmented_df = article_segments(spark, sample_dir, target=target)
    rows = collect_values(segmented_df, "article", *RATES, "segment")
    points, segments = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    assert points == pytest.approx(np.array(expected))
    points /= points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * points.var(
        axis=0
    ).sum() * len(points)
    profiles = collect_by_key(
        StoredTable(spark, f"{target}/segment_profiles").read(), "segment"
    )
    assert {segment: row["articles"] for segment, row in profiles.items()} == Counter(
        segments
    )


@pytest.mark.parametrize("margins", [[0.1], [0.1, 0.1], [0.1, 0.1, 0.7]])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, margins):
    rows = [("A", margin, 0.0, 1.0) for margin in margins]
    rates_df = spark.createDataFrame(rows, ["article", *RATES])
    assert len(set(collect_values(assign_segments(rates_df), "segment"))) == len(
        set(margins)
    )
