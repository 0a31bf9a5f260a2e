"""Cluster articles by margin rate, ad share and buyout rate so they can share planning rules."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, get, greatest, least, lit, stddev_pop

from marginbook.functions.ratios import safe_divide
from marginbook.models.training import feature_vector
from marginbook.operators.grains import (
    filter_closed_months,
    sum_measures,
    filter_has_article,
)
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sinks import StoredTable, materialize, output_folder
from marginbook.sources import SALES_PLAN, read_table

# Maps each rate to its (numerator, denominator) columns.
RATES = {
    "margin_rate": ("margin_forecast", "revenue_fact"),
    "ad_share": ("ads_fact", "revenue_fact"),
    "buyout": ("revenue_fact", "orders_fact"),
}


def article_rates(plan: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute closed-month rates, clipped to [-1, 1], for articles with orders and revenue."""
    rates = [
        greatest(least(safe_divide(*operands), lit(1.0)), lit(-1.0)).alias(name)
        for name, operands in RATES.items()
    ]
    return (
        filter_has_article(filter_closed_months(plan, period))
        .groupBy("article")
        .agg(
            *sum_measures("margin_forecast", "ads_fact", "revenue_fact", "orders_fact")
        )
        .where("revenue_fact > 0 AND orders_fact > 0")
        .select("article", *rates)
    )


def assign_segments(
    rates: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a ``segment`` using k-means, with each rate scaled to unit standard deviation.

    Segments are numbered by ascending margin rate to keep their meaning stable across runs.
    """
    rates = materialize(rates)
    stddevs = (
        rates.agg(*(stddev_pop(name).alias(name) for name in RATES)).first().asDict()
    )
    scaled = [f"{name} / {stddev!r}D" for name, stddev in stddevs.items() if stddev]
    if not scaled:
        return rates.withColumn("segment", lit(0))
    features = rates.withColumn("features", feature_vector(scaled))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(features)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(segment_ids, "prediction").alias("segment")
    return model.transform(features).select("article", *RATES, segment)


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the article count and mean rates for each segment."""
    means = (avg(name).alias(name) for name in RATES)
    return segmented.groupBy("segment").agg(count("*").alias("articles"), *means)


def article_segments(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Return each article's segment, and store the size and mean rates of the five segments."""
    segmented = assign_segments(
        article_rates(read_table(spark, data_dir, SALES_PLAN), period)
    )
    profiles = StoredTable(spark, f"{output_folder(spark, target)}/segment_profiles")
    profiles.replace(describe_segments(segmented))
    return segmented
