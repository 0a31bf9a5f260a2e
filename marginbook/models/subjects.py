"""Suggest subjects for articles that have none in the product directory.

A naive Bayes classifier uses a few tokens per article: the alphabetic prefix of its code, which
often abbreviates the subject, and price and buyout rate buckets, which help when it doesn't.
The model is a table of counts applied through joins, so it retains every subject and token.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    product,
    regexp_extract,
    sha2,
    size,
    substring,
    when,
)

from marginbook.functions.codes import normalize_code
from marginbook.functions.numbers import null_to_zero
from marginbook.operators.grains import measure_value, filter_has_article
from marginbook.operators.skew import join_skewed
from marginbook.sinks import StoredTable, materialize, output_folder
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table

# Labelled articles whose SHA-256 starts with one of these digits are held out as the test set.
HELD_OUT_DIGITS = ("0", "1", "2")
SMOOTHING = 0.02

log = logging.getLogger(__name__)


def build_article_profiles(plan: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the ``role``, ``label`` and ``tokens`` of every labelled or planned article.

    The role is 'train', 'test' or 'unlabelled'.
    """
    labels = (
        filter_has_article(directory)
        .where("subject != ''")
        .groupBy("article")
        .agg(F.min("subject").alias("label"))
    )
    # Average in log space to limit the effect of occasional data entry errors.
    has_sales = "orders_fact > 0 AND sales_units > 0 AND buyout BETWEEN 1 AND 100"
    features = (
        filter_has_article(plan)
        .withColumn("buyout", measure_value("buyout").cast("double"))
        .groupBy("article")
        .agg(
            expr(
                f"avg(IF({has_sales}, ln(orders_fact * buyout / 100 / sales_units), NULL)) price"
            ),
            expr("avg(buyout) FILTER (WHERE buyout BETWEEN 1 AND 100) AS buyout"),
        )
    )
    role = (
        when(isnull("label"), "unlabelled")
        .when(substring(sha2("article", 256), 1, 1).isin(*HELD_OUT_DIGITS), "test")
        .otherwise("train")
    )
    return (
        labels.join(features, "article", "full")
        .withColumn("prefix", regexp_extract(normalize_code("article"), r"\A\p{L}*", 0))
        .select(
            "article", role.alias("role"), "label", _feature_tokens().alias("tokens")
        )
    )


def _feature_tokens() -> Column:
    """Build tokens from the code prefix and from price/buyout buckets on two offset grids.

    The first two and last two letters of the prefix are also included, to tolerate typos.
    """
    tokens = [
        "'code ' || prefix",
        "'head ' || left(prefix, 2)",
        "'tail ' || right(prefix, 2)",
    ]
    for offset in (0.25, 0.75):
        price_bucket = f"floor(price / 0.6 + {offset})"
        buyout_bucket = f"floor(buyout / 12.5 + {offset})"
        tokens.append(f"'trade {offset} ' || {price_bucket} || ' ' || {buyout_bucket}")
    return array_compact(expr(f"array({', '.join(tokens)})"))


def predict_subjects(plan: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the ``predicted`` subject and its ``confidence`` for test and unlabelled articles."""
    articles = materialize(build_article_profiles(plan, directory))
    training = articles.where("role = 'train'")
    to_score = articles.where("role != 'train'")
    predictions = materialize(_classify(to_score.select("tokens").distinct(), training))
    suggestions = join_skewed(to_score, predictions, ["tokens"], "left").fillna(
        0.0, "confidence"
    )
    return suggestions.select("article", "role", "label", "predicted", "confidence")


def _classify(profiles: DataFrame, training: DataFrame) -> DataFrame:
    """Predict the most likely label for each distinct ``tokens`` array; ties go to the smallest.

    A label's score is the product of a base score, which depends only on the number of
    in-vocabulary tokens (``known``), and a gain from the tokens seen with that label in training.
    Each profile is therefore joined only to labels it shares a token with; all other labels are
    accounted for by the sum and maximum of the base scores.
    """
    token = explode("tokens").alias("token")
    counts = materialize(
        training.select("label", token).groupBy("label", "token").count()
    )
    vocabulary = counts.select("token").distinct()
    known_tokens = join_skewed(
        profiles.select("tokens", token), vocabulary, ["token"], "left_semi"
    )
    known_counts = known_tokens.groupBy("tokens").agg(count("*").alias("known"))
    profiles = materialize(
        profiles.join(known_counts, "tokens", "left").fillna(0, "known")
    )

    lengths = lit(profiles.agg(collect_set("known")).first()[0]).cast("array<bigint>")
    unseen_prob = SMOOTHING / (F.sum(size("tokens")) + SMOOTHING * vocabulary.count())
    base_scores = materialize(
        training.groupBy("label")
        .agg(count("*").alias("articles"), unseen_prob.alias("unseen"))
        .withColumn("known", explode(lengths))
        .selectExpr("label", "known", "articles * pow(unseen, known) AS base")
    )

    def argmax_label(score_expr: str) -> Column:
        return expr(f"min(struct(-{score_expr} AS negated, label))")

    base_stats = base_scores.groupBy("known").agg(
        F.sum("base").alias("bases"), argmax_label("base").alias("best_base")
    )
    gains = (
        join_skewed(profiles.select("*", token), counts, ["token"])
        .groupBy("tokens", "known", "label")
        .agg(product(1 + col("count") / SMOOTHING).alias("gain"))
    )
    match_stats = (
        join_skewed(gains, base_scores, ["label", "known"])
        .groupBy("tokens")
        .agg(
            expr("sum(base * (gain - 1)) AS gained"),
            argmax_label("base * gain").alias("best"),
        )
    )
    best = least("best", "best_base")
    confidence = least(
        -best["negated"] / (col("bases") + null_to_zero("gained")), lit(1.0)
    )
    scored = join_skewed(
        profiles.join(match_stats, "tokens", "left"), base_stats, ["known"]
    )
    return scored.select(
        "tokens", best["label"].alias("predicted"), confidence.alias("confidence")
    )


def held_out_accuracy(suggestions: DataFrame) -> float | None:
    """Return the accuracy on the test set, or None if it is empty."""
    test_set = suggestions.where("role = 'test'")
    return test_set.selectExpr("avg(DOUBLE(predicted <=> label))").first()[0]


def subject_classifier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store suggested subjects separately from the directory, log accuracy and return them."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    table = StoredTable(spark, f"{output_folder(spark, target)}/subject_suggestions")
    table.replace(
        predict_subjects(plan, read_table(spark, data_dir, PRODUCT_DIRECTORY))
    )
    suggestions = table.read()
    log.info("accuracy on held-out articles: %s", held_out_accuracy(suggestions))
    return suggestions
