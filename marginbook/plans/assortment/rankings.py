"""Article rankings: gross margin return on inventory (GMROI) and ABC/XYZ classification."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, stddev_pop, when

from marginbook.functions.aggregates import positive_mean, positive_sums_and_counts
from marginbook.functions.numbers import cast_to_doubles
from marginbook.functions.ratios import safe_divide
from marginbook.operators.grains import (
    MONTH_KEY,
    filter_closed_months,
    measure_value,
    sum_measures,
    filter_has_article,
    filter_year,
)
from marginbook.operators.ordering import RangePartitionedGroups, top_n_per_group
from marginbook.operators.subjects import with_subject
from marginbook.period import DEFAULT_PERIOD, ReportPeriod
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table

# Exclusive upper bounds on the revenue share of higher-ranked articles (%); the first match wins.
ABC_LIMITS = {"A": 80, "B": 95, "C": 100}
# Inclusive upper bounds on the coefficient of variation of monthly revenue; the first match wins.
XYZ_LIMITS = {"X": 0.25, "Y": 0.5, "Z": float("inf")}
MIN_MONTHS_FOR_VARIATION = 3


def rank_by_return(
    plan: DataFrame, directory: DataFrame, year: int, count: int = 10
) -> DataFrame:
    """Return the top and bottom ``count`` articles per subject and month by annualized GMROI."""
    # Divide whole numbers so that equal returns give identical doubles and ties break by article.
    annualized_return = safe_divide(
        "120000 * margin_forecast * money_in_goods_positive_count",
        "10000 * money_in_goods_positive_sum",
    )
    article_months = (
        filter_has_article(filter_year(plan, year))
        .withColumn("money_in_goods", measure_value("money_in_goods"))
        .groupBy(MONTH_KEY)
        .agg(
            *sum_measures("margin_forecast"),
            *positive_sums_and_counts("money_in_goods"),
        )
        .withColumns({"money_in_goods": positive_mean("money_in_goods")})
        .where("money_in_goods IS NOT NULL")
        .withColumn("gm_roi_year", annualized_return)
    )
    candidates = with_subject(article_months, directory).selectExpr(
        "*", "stack(2, 'best', -gm_roi_year, 'worst', gm_roi_year) AS (side, standing)"
    )
    group_keys = ["subject", "plan_month", "side"]
    return top_n_per_group(
        candidates, group_keys, ["standing", "article"], count
    ).select(
        *group_keys,
        "place",
        "article",
        *cast_to_doubles("margin_forecast", "money_in_goods", "gm_roi_year"),
    )


def classify_abc_xyz(plan: DataFrame, period: ReportPeriod) -> DataFrame:
    """Rank articles with positive revenue in the closed months and assign ABC and XYZ classes.

    The ranking is global, so it uses range partitioning to avoid sorting in a single task.
    """
    articles = (
        filter_has_article(filter_closed_months(plan, period))
        .groupBy(MONTH_KEY)
        .agg(*sum_measures("revenue_fact"))
        .groupBy("article")
        .agg(
            F.sum("revenue_fact").alias("revenue"),
            F.count("*").cast("int").alias("months"),
            stddev_pop("revenue_fact").alias("spread"),
        )
        .where("revenue > 0")
        .withColumn("falling_revenue", -col("revenue"))
    )
    partitioned = RangePartitionedGroups.of(
        articles, keys=[], order=["falling_revenue", "article"]
    )
    total_revenue = partitioned.rows.agg(F.sum("revenue")).first()[0]
    ranked = (
        partitioned.with_row_number("place")
        .with_running_total("through", col("revenue"))
        .rows
    )
    preceding_revenue = expr("through - revenue")
    has_min_months = col("months") >= MIN_MONTHS_FOR_VARIATION
    # Round so that floating-point error can't push a value exactly on a limit into the next class.
    variation = F.round("variation", 12)
    abc = {
        name: 100 * preceding_revenue < limit * col("total")
        for name, limit in ABC_LIMITS.items()
    }
    xyz = {name: variation <= limit for name, limit in XYZ_LIMITS.items()}
    return (
        ranked.withColumn("total", lit(total_revenue).cast("decimal(38,4)"))
        .withColumn(
            "variation", when(has_min_months, safe_divide("spread * months", "revenue"))
        )
        .select(
            "article",
            *cast_to_doubles("revenue"),
            "place",
            safe_divide("through - revenue", "total").alias("share_before"),
            _first_matching_class(abc).alias("abc"),
            "months",
            "variation",
            _first_matching_class(xyz).alias("xyz"),
        )
    )


def _first_matching_class(conditions: dict[str, Column]) -> Column:
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def top_articles_by_return(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the top and bottom ten articles per subject and month by GMROI."""
    plan = read_table(spark, data_dir, SALES_PLAN)
    return rank_by_return(
        plan, read_table(spark, data_dir, PRODUCT_DIRECTORY), period.year
    )


def abc_xyz_classes(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Classify the assortment by revenue share (ABC) and monthly revenue variability (XYZ)."""
    return classify_abc_xyz(read_table(spark, data_dir, SALES_PLAN), period)
