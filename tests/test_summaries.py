"""Tests for building and publishing monthly and weekly summaries from a hand-checkable plan."""

import logging
from datetime import date

import pytest

from marginbook import ReportPeriod
from marginbook.jobs import JOBS
from marginbook.plans.quality.unreadable import (
    find_unparseable_cells,
    get_report_statuses,
)
from marginbook.plans.summaries import (
    publishing,
)
from marginbook.plans.summaries.publishing import UnparseableCellsError
from marginbook.plans.summaries.refresh import refresh_summaries
from marginbook.plans.summaries.takeover import migrate_summaries
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table
from tests.support import (
    assert_same_rows,
    make_directory_df,
    make_plan_df,
    plan_row,
    collect_values,
    write_tables,
)

MID_JUNE = ReportPeriod(2025, date(2025, 6, 16))
JUNE_15 = {
    "margin_plan": 100,
    "margin_forecast": -20,
    "revenue_plan": 1000,
    "revenue_fact": 800,
    "orders_fact": 900,
    "sales_units": 10,
    "buyout_text": "50 %",
    "ads_plan_text": "50",
    "ads_fact_text": "40",
    "money_in_goods_text": "200",
    "stock_text": "8 шт",
    "stock_ff_text": "3",
    "stock_wb_transit_text": "5",
    "unit_cost_text": "12,5",
    "run_rate_text": "60",
    "margin_month_fact_text": "70",
    "cash_in_plan_text": "9",
}
JUNE_16 = JUNE_15 | {
    "margin_plan": 300,
    "margin_forecast": 120,
    "revenue_fact": 700,
    "orders_fact": 1100,
    "sales_units": 0,
    "buyout_text": "60%",
    "ads_plan_text": "",
    "ads_fact_text": None,
    "money_in_goods_text": "0",
    "stock_text": "0",
    "unit_cost_text": "99",
}
PLAN = [
    plan_row("A", date(2025, 6, 15), **JUNE_15),
    plan_row("A", date(2025, 6, 16), **JUNE_16),
    plan_row("A", date(2025, 6, 30), cash_in_plan_text="500"),
    plan_row("A", date(2024, 6, 15), **JUNE_15),
    plan_row(
        "B", date(2025, 12, 31), margin_plan=40, margin_forecast=10, revenue_plan=100
    ),
    plan_row("B", date(2025, 1, 1), margin_plan=20, revenue_plan=50, sales_units=2),
    plan_row(None, date(2025, 6, 15), margin_plan=10, run_rate_text="5"),
]


@pytest.fixture(scope="module")
def directory(spark):
    return make_directory_df(spark, ("A", "Shoes"), ("A", "Boots"), (None, "Ghost"))


def assert_metrics(row, **expected):
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_strict_refresh_updates_neither_table_if_one_fails_validation(
    spark, directory, target, caplog
):
    refresh_summaries(
        make_plan_df(spark, PLAN), directory, MID_JUNE, target, strict=True
    )
    plan_df = make_plan_df(
        spark, [plan_row("C", date(2025, 6, 1), stock_text="12.50 шт.")]
    )
    assert get_report_statuses(find_unparseable_cells(plan_df, 2025)) == {
        "monthly": "pass",
        "weekly": "fail",
    }
    with pytest.raises(UnparseableCellsError, match="weekly_summary"):
        refresh_summaries(plan_df, directory, MID_JUNE, target, strict=True)
    assert spark.table("analytics.monthly_summary").count() == 5

    with caplog.at_level(logging.WARNING):
        refresh_summaries(plan_df, directory, MID_JUNE, target)
    assert "{'stock_text': 1}" in caplog.text
    assert collect_values(
        spark.table("analytics.weekly_summary"), "article", "ostatok"
    ) == [("C", 0)]


def test_rerun_recovers_from_partial_publish(spark, directory, target, monkeypatch):
    plan_df = make_plan_df(spark, PLAN)
    expected = refresh_summaries(
        plan_df, directory, MID_JUNE, f"{target}-other"
    ).toArrow()
    refresh_summaries(plan_df.limit(1), directory, MID_JUNE, target)
    original_point_table_at = publishing.point_table_at

    def fail_on_weekly_summary(spark, name, version, location):
        if name.endswith("weekly_summary"):
            raise InterruptedError
        original_point_table_at(spark, name, version, location)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publishing, "point_table_at", fail_on_weekly_summary)
        refresh_summaries(plan_df, directory, MID_JUNE, target)
    assert spark.table("analytics.weekly_summary").count() == 1
    assert_same_rows(refresh_summaries(plan_df, directory, MID_JUNE, target), expected)


def test_migration_fully_replaces_legacy_tables(spark, directory, target):
    plan_df = make_plan_df(spark, PLAN)
    expected = migrate_summaries(plan_df, directory, MID_JUNE, target).toArrow()
    legacy_df = spark.range(3).selectExpr("id AS `артикул`", "id AS old")
    for name, file_format in [
        ("monthly_summary", "json"),
        ("weekly_summary", "parquet"),
    ]:
        spark.sql(f"DROP TABLE analytics.{name}")
        path = f"{target}-{file_format}"
        legacy_df.write.saveAsTable(
            f"analytics.{name}", file_format, partitionBy="old", path=path
        )
    checks_df = migrate_summaries(plan_df, directory, MID_JUNE, target)
    assert_same_rows(checks_df, expected)
    monthly_checks_df = checks_df.where("report = 'monthly' AND position <= 4")
    assert collect_values(
        monthly_checks_df, "position", "column_name", "row_count", "total"
    ) == [
        (1, "артикул", 5, None),
        (2, "мес", 5, None),
        (3, "end_of_month", 5, None),
        (4, "предмет", 5, None),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("monthly_summary", "monthly_summary"),
        ("weekly_summary", "weekly_summary"),
        ("refresh_both_summaries", "weekly_summary"),
        ("summary_tables_takeover", "monthly_summary"),
        ("sheets_to_monthly_summary", "monthly_summary"),
    ],
)
def test_publishing_defaults_report_period_to_run_date(
    spark, tmp_path, monkeypatch, job, table
):
    monkeypatch.setattr(
        ReportPeriod, "today", lambda: ReportPeriod(2031, date(2031, 4, 11))
    )
    rows = [plan_row("A", date(year, 4, 1), margin_plan=year) for year in (2025, 2031)]
    JOBS[job](spark, write_tables(tmp_path, sales_plan=rows))
    assert collect_values(spark.table(f"analytics.{table}"), "margin_plan") == [(2031,)]
