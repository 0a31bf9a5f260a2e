"""Tests that physical plans scale to a very large sales plan that is heavily skewed by article."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import explode, expr, lit, sequence

from marginbook import ReportPeriod
from marginbook.jobs import JOBS
from marginbook.operators.grains import filter_date_range
from marginbook.plans.loading.merges import merge_plan_changes
from marginbook.plans.quality.unreadable import find_unparseable_cells
from marginbook.plans.summaries import backfill
from marginbook.plans.summaries.restatements import find_restatements
from marginbook.sinks import KeyedTable
from marginbook.sources import PLAN_CHANGES, PRODUCT_DIRECTORY, SALES_PLAN, read_table
from tests.support import (
    NO_BROADCASTS,
    TINY_PARTITIONS,
    change_row,
    make_source_df,
    physical_plan,
    make_plan_df,
    plan_row,
    override_settings,
    collect_values,
    write_tables,
)

# Jobs that write no tables or intermediate results, so one physical plan covers the whole job.
SINGLE_PLAN_JOBS = """
    ad_budget_overruns ad_response_fit approx_ad_share_quantiles article_spelling_matches
    baseline_demand buyout_plan_vs_actual calendar_run_rate daily_money_in_goods
    daily_order_anomalies dead_stock directory_coverage iso_week_summary launch_cohorts
    like_for_like_growth margin_variance_bridge missing_plan_days month_end_cash_calendar
    month_end_stock month_to_date_attainment monthly_weekly_reconciliation number_reading_conflicts
    period_key_mismatches plan_accuracy plan_drift_since_freeze repeated_article_days
    replenishment_orders revenue_by_subject_as_of rolling_ad_share sheet_upload_preview
    smoothed_demand split_week_attainment stock_aging stock_balance_check stock_runout_dates
    stockout_spells subject_period_rollup top_articles_by_return unit_cost_revaluations
    year_end_outlook buyout_lag_curves
""".split()


@pytest.fixture
def plan(spark, sample_dir):
    return read_table(spark, sample_dir, SALES_PLAN)


@pytest.fixture
def directory(spark, sample_dir):
    return read_table(spark, sample_dir, PRODUCT_DIRECTORY)


def test_unparseable_cells_use_one_scan_and_cleaning_pass_for_both_reports(plan):
    query_plan = physical_plan(find_unparseable_cells(plan, 2025))
    assert (
        query_plan.count("sales_plan.parquet")
        == query_plan.count("regexp_replace")
        == 1
    )


def test_repair_suggestions_apply_semi_join_before_shuffle(spark, sample_dir):
    query_plan = physical_plan(JOBS["number_repair_suggestions"](spark, sample_dir))
    above_scan, _ = query_plan.split("sales_plan.parquet")
    assert "LeftSemi" in above_scan.rpartition("Exchange")[2]


def test_seasonal_index_iterations_share_one_article_shuffle(spark, sample_dir):
    with override_settings(
        spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}
    ):
        query_plan = physical_plan(JOBS["seasonal_indices"](spark, sample_dir))
    assert query_plan.count("FileScan") == 2 and "Pandas" not in query_plan


def test_scan_prunes_unused_columns(spark, sample_dir):
    query_plan = physical_plan(JOBS["missing_plan_days"](spark, sample_dir))
    scan = re.search(r"FileScan parquet \[(.*?)\]", query_plan)
    assert re.findall(r"(\w+)#", scan[1]) == ["article", "date_text"]


def test_date_range_filter_is_pushed_down(plan):
    filtered_df = filter_date_range(plan, date(2025, 10, 9), date(2025, 10, 16))
    assert "StringEndsWith(date_text,10.2025)" in physical_plan(filtered_df)


@pytest.mark.parametrize("job", ["audit_sample", "top_articles_by_return"])
def test_per_subject_limit_is_applied_map_side(spark, sample_dir, job):
    assert re.search(
        "WindowGroupLimit .*, Partial", physical_plan(JOBS[job](spark, sample_dir))
    )


@pytest.fixture
def hot_plan(spark):
    """Return a skewed sales plan in which one article-day key holds a third of all rows."""
    return (
        make_plan_df(spark, [plan_row(None, date(2025, 10, 1))])
        .withColumn("id", explode(sequence(lit(1), lit(30_000))))
        .withColumn("article", expr("IF(id % 3 = 0, 'hot', STRING(id))"))
        .withColumn("stock_text", expr("sha1(STRING(id))"))
        .repartition(8, "id")
        .drop("id")
    )


@pytest.fixture
def hot_edit(spark):
    return make_source_df(
        spark,
        PLAN_CHANGES,
        [change_row(1, 0, "upsert", plan_row("hot", date(2025, 10, 2)))],
    )


def test_merge_uses_skew_join_for_hot_day(
    spark, hot_plan, hot_edit, target, monkeypatch
):
    query_plans, original_stage = [], KeyedTable.stage

    def capture_plan_and_stage(table, df):
        df.collect()
        query_plans.append(physical_plan(df))
        return original_stage(table, df)

    monkeypatch.setattr(KeyedTable, "stage", capture_plan_and_stage)
    with override_settings(spark, TINY_PARTITIONS):
        merged_df = merge_plan_changes(hot_plan, hot_edit, target)
    assert len(merged_df.collect()) == 30_001
    assert "skew=true" in query_plans[-1] and "Join" not in physical_plan(merged_df)


def test_restatements_use_skew_join_for_hot_month(spark, hot_plan, hot_edit):
    with override_settings(spark, TINY_PARTITIONS):
        restated_df = find_restatements(
            hot_plan, hot_edit, ReportPeriod(2025, date(2025, 12, 1))
        )
        restated_df.collect()
    assert "skew=true" in physical_plan(restated_df)


def test_spelling_matches_avoid_broadcast(spark, sample_dir):
    matches_df = JOBS["article_spelling_matches"](spark, sample_dir)
    assert matches_df.collect()
    assert "Broadcast" not in physical_plan(matches_df)


def test_consolidation_does_not_broadcast_daily_grain_data(
    spark, tmp_path, monkeypatch
):
    query_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        query_plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    day = date(2025, 3, 1)
    rows = [
        plan_row("A", day, stock_text=text, buyout_text="80")
        for text in ("1", "2", "2", "9")
    ]
    rows.append(plan_row("B", day, stock_text="0", buyout_text="0"))
    consolidated_df = JOBS["plan_consolidation"](
        spark, write_tables(tmp_path, sales_plan=rows)
    )
    assert collect_values(
        consolidated_df, "current_article", "source_rows", "disputed", "stock", "buyout"
    ) == [
        ("A", 4, True, 2, 80),
        ("B", 1, False, 0, None),
    ]
    # Carry-over totals may be broadcast: there are fewer than partitions, and no struct key.
    assert query_plans and not re.search(
        "BroadcastExchange .*struct<[^>]*plan_date", "\n".join(query_plans)
    )


def test_repair_suggestions_shuffle_rows_before_unpivoting(spark, sample_dir):
    with override_settings(spark, NO_BROADCASTS):
        query_plan = physical_plan(JOBS["number_repair_suggestions"](spark, sample_dir))
    above_scan, _ = query_plan.split("sales_plan.parquet")
    assert "column_name" not in above_scan.rpartition("Exchange")[2]
