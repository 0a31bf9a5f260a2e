"""Consolidate the manually maintained plan into one row per product and day.

Misspelled codes are corrected and renames applied. Rows with the same code, day and parsed values
are deduplicated, and conflicting versions are resolved by taking the median of each measure. Only
the catch-all code keeps all its versions, because its rows represent different products.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from marginbook.functions.numbers import has_digit, null_to_zero, with_monthly_amounts
from marginbook.operators.grains import filter_date_range, with_plan_date
from marginbook.operators.ordering import median_per_group
from marginbook.operators.skew import join_skewed
from marginbook.plans.history.renames import resolve_current_codes
from marginbook.plans.quality.directory import fuzzy_match_articles
from marginbook.sinks import StoredTable, materialize, output_folder, scratch_scope
from marginbook.sizing import small_tasks
from marginbook.sources import (
    ARTICLE_RENAMES,
    PRODUCT_DIRECTORY,
    SALES_PLAN,
    read_table,
    table_bytes,
)
from marginbook.sources.schemas import DECIMAL_MEASURES, TEXT_MEASURES

CATCH_ALL_ARTICLE = "АССОРТИ-00/микс"
MEASURES = (*DECIMAL_MEASURES, *TEXT_MEASURES)
# These measures are non-additive across a product's codes, so their positive values are averaged.
RATES = ("buyout", "unit_cost")
PRODUCT_DAY_KEY = ["current_article", "plan_date"]
CODE_DAY_KEY = [*PRODUCT_DAY_KEY, "mended_article"]

log = logging.getLogger(__name__)


class RowReconciliationError(RuntimeError):
    """Consolidated and quarantined rows don't sum to the source count; nothing was committed."""


def build_code_mapping(
    plan: DataFrame, directory: DataFrame, renames: DataFrame
) -> DataFrame:
    """Map each misspelled or renamed ``article`` to its ``mended_article`` and ``current_article``.

    A code is corrected only if it has a unique closest match in the directory. Codes that appear
    in the rename log are treated as valid, however closely they match another.
    """
    rename_log_codes = renames.select(
        explode(array("old_article", "new_article")).alias("article")
    )
    corrected = (
        materialize(fuzzy_match_articles(plan, directory).where("candidates = 1"))
        .join(rename_log_codes.distinct(), "article", "left_anti")
        .selectExpr("article", "matched_article AS mended_article")
    )
    renamed = materialize(
        resolve_current_codes(renames)
        .where("article != current_article")
        .selectExpr("article AS mended_article", "current_article")
    )
    return (
        join_skewed(corrected, renamed, ["mended_article"], "left")
        .withColumn("current_article", coalesce("current_article", "mended_article"))
        .unionByName(renamed.withColumn("article", col("mended_article")))
    )


def unusable_rows(plan: DataFrame) -> DataFrame:
    """Return raw rows with no article or no valid date, duplicates included, with a ``reason``."""
    has_no_article = expr("coalesce(article, '') = ''")
    reason = when(has_no_article, "no_article").when(isnull("plan_date"), "bad_date")
    with_reason = with_plan_date(plan).withColumn("reason", reason)
    return with_reason.where("reason IS NOT NULL").drop("plan_date")


def consolidate_product_days(
    plan: DataFrame, code_mapping: DataFrame, catch_all: str = CATCH_ALL_ARTICLE
) -> DataFrame:
    """Merge valid rows into one per product and day, using the mapping from `build_code_mapping`.

    ``source_rows`` counts the input rows and is the only column affected by exact duplicates.
    ``disputed`` is true if a code other than ``catch_all`` had conflicting versions. A measure is
    null if it is blank or unparseable in every version.
    """
    rows = _with_duplicate_flag(
        _parse_and_map_rows(plan, code_mapping), PRODUCT_DAY_KEY
    )
    # Most days have a single row, which needs no further shuffle.
    single_row_days = rows.where("NOT is_repeated").select(
        *PRODUCT_DAY_KEY,
        lit(1).cast("long").alias("source_rows"),
        lit(False).alias("disputed"),
        *(_valid_measure(name).cast("double").alias(name) for name in MEASURES),
    )
    return _merge_product_days(rows.where("is_repeated"), catch_all).unionByName(
        single_row_days
    )


def consolidate_plan(
    plan: DataFrame, directory: DataFrame, renames: DataFrame, root: str
) -> DataFrame:
    """Write the ``codes``, ``quarantine`` and ``rows`` tables under ``root`` and return ``rows``.

    Nothing is committed until all three are staged and row counts reconcile with the source plan.
    """
    codes_table, quarantine_table, days_table = (
        StoredTable(plan.sparkSession, f"{root}/{name}")
        for name in ("codes", "quarantine", "rows")
    )
    with scratch_scope():
        staged_codes = codes_table.stage(build_code_mapping(plan, directory, renames))
        staged_days = days_table.stage(
            consolidate_product_days(plan, codes_table.rows_in(staged_codes))
        )
    staged_quarantine = quarantine_table.stage(unusable_rows(plan))

    (consolidated_count,) = (
        days_table.rows_in(staged_days).agg(null_to_zero(F.sum("source_rows"))).first()
    )
    quarantined_count = quarantine_table.rows_in(staged_quarantine).count()
    input_count = plan.count()
    summary = f"of {input_count} plan rows, {consolidated_count} were consolidated and {quarantined_count} quarantined"
    if consolidated_count + quarantined_count != input_count:
        raise RowReconciliationError(summary)
    log.info(summary)
    codes_table.versions.commit(staged_codes)
    quarantine_table.versions.commit(staged_quarantine)
    days_table.versions.commit(
        staged_days, source_rows=consolidated_count, quarantined_rows=quarantined_count
    )
    return days_table.read()


def plan_consolidation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store and return the plan as one row per product and day, with corrected, current codes."""
    with small_tasks(spark, table_bytes(spark, data_dir, SALES_PLAN)):
        return consolidate_plan(
            read_table(spark, data_dir, SALES_PLAN),
            read_table(spark, data_dir, PRODUCT_DIRECTORY),
            read_table(spark, data_dir, ARTICLE_RENAMES),
            f"{output_folder(spark, target)}/consolidated_plan",
        )


def _parse_and_map_rows(plan: DataFrame, code_mapping: DataFrame) -> DataFrame:
    """Parse each valid row's date and measures, and look up its corrected and current codes."""
    valid_rows = with_monthly_amounts(
        filter_date_range(plan.where("article != ''")), TEXT_MEASURES
    )
    nullable_measures = {
        name: when(has_digit(f"{name}_text"), col(name)) for name in TEXT_MEASURES
    }
    parsed = valid_rows.withColumns(nullable_measures).select(
        "article", "plan_date", *MEASURES
    )
    resolved_codes = {
        name: coalesce(name, "article")
        for name in ("mended_article", "current_article")
    }
    mapped = join_skewed(parsed, code_mapping, ["article"], "left").withColumns(
        resolved_codes
    )
    return mapped.select(*CODE_DAY_KEY, *MEASURES)


def _with_duplicate_flag(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add an ``is_repeated`` flag for rows with duplicate ``keys`` and materialize the result.

    Uses a sort-merge join instead of a broadcast: the set of duplicate keys grows with the plan,
    and its compressed size understates its size in memory.
    """
    duplicate_keys = rows.groupBy(keys).count().where("count > 1").hint("merge")
    with_counts = join_skewed(rows, duplicate_keys, keys, "left")
    return materialize(
        with_counts.withColumn("is_repeated", isnotnull("count")).drop("count")
    )


def _merge_product_days(rows: DataFrame, catch_all: str) -> DataFrame:
    """Deduplicate `_parse_and_map_rows` output, resolve conflicts and aggregate by product-day."""
    deduplicated = rows.groupBy(*CODE_DAY_KEY, *MEASURES).agg(
        count("*").alias("source_rows")
    )
    has_conflict = col("is_repeated") & (col("mended_article") != catch_all)
    flagged = _with_duplicate_flag(materialize(deduplicated), CODE_DAY_KEY)
    versions = flagged.withColumn("disputed", has_conflict).drop("is_repeated")
    return (
        _resolve_conflicts(versions.where("disputed"))
        .unionByName(versions.where("NOT disputed"))
        .groupBy(PRODUCT_DAY_KEY)
        .agg(
            F.sum("source_rows").alias("source_rows"),
            bool_or("disputed").alias("disputed"),
            *(_aggregate_measure(name).cast("double").alias(name) for name in MEASURES),
        )
    )


def _resolve_conflicts(conflicts: DataFrame) -> DataFrame:
    """Reduce conflicting versions to one row per code and day, using the median of each measure."""
    unpivoted = conflicts.select(
        *CODE_DAY_KEY, posexplode(array(*MEASURES)).alias("measure", "value")
    )
    medians = median_per_group(unpivoted, [*CODE_DAY_KEY, "measure"], "value")
    counts = conflicts.select(*CODE_DAY_KEY, "source_rows")
    pivot_aggs = [
        expr(f"max(value) FILTER (WHERE measure = {index}) AS {name}")
        for index, name in enumerate(MEASURES)
    ]
    return (
        medians.unionByName(counts, allowMissingColumns=True)
        .groupBy(CODE_DAY_KEY)
        .agg(
            F.sum("source_rows").alias("source_rows"),
            lit(True).alias("disputed"),
            *pivot_aggs,
        )
    )


def _valid_measure(name: str) -> Column:
    return when(col(name) > 0, col(name)) if name in RATES else col(name)


def _aggregate_measure(name: str) -> Column:
    return avg(_valid_measure(name)) if name in RATES else F.sum(name)
