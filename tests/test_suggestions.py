"""Tests for repair suggestions and plan drafts, evaluated against held-out values.

The corrupted cells are synthetic.
"""

from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit, month, when

from marginbook import DEFAULT_PERIOD, ReportPeriod
from marginbook.functions.dates import parse_date
from marginbook.operators.grains import DAY_KEY, group_by_article_day, sum_measures
from marginbook.plans.demand import next_quarter_plan_draft
from marginbook.plans.demand.plan_draft import draft_quarterly_plan, next_quarter_bounds
from marginbook.plans.quality import number_repair_suggestions
from marginbook.plans.quality.repairs import CELL_KEY, suggest_repairs
from marginbook.plans.quality.unreadable import find_unparseable_cells
from marginbook.sources import PRODUCT_DIRECTORY, SALES_PLAN, read_table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    date_range,
    make_directory_df,
    make_plan_df,
    plan_row,
    collect_values,
)

# (malformed cell text, cell text on neighbouring days, suggested value, problem, basis)
REPAIR_CASES = [
    ("1.234,56", "1200", 1234.56, "unreadable", "decimal_comma"),
    ("1,234.56", "1200", 1234.56, "unreadable", "decimal_point"),
    ("-1.234,56", "", -1234.56, "unreadable", "decimal_comma"),
    ("1,234", "1200", 1234, "ambiguous", "decimal_point"),
    ("1,250", "45.50", 1250, "ambiguous", "decimal_point"),
    ("р.1 990", "3", 1990, "ambiguous", "whole_number"),
    ("12 (2 кор)", "13", 12, "ambiguous", "whole_number"),
    ("10-15", "12", 12.5, "ambiguous", "middle_of_range"),
    ("10-15", "400", 400, "ambiguous", "neighbours"),
    ("2E+3", "1900", 2000, "ambiguous", "exponent"),
    ("４２", "40", 42, "ambiguous", "whole_number"),
    ("07.04.2025", "55", 55, "unreadable", "neighbours"),
    ("#ДЕЛ/0!", "7 шт.", 7, "no_number", "neighbours"),
    ("#ДЕЛ/0!", "", None, "no_number", None),
    ("12.50 шт.", "13", 12.5, "unreadable", "decimal_point"),
]
NO_REPAIR_CASES = [
    ("1,250", "45,50"),
    ("1 234,56 ₽", "5"),
    ("~80 %", "80"),
    ("—", "5"),
    ("0", "900"),
]


def test_suggests_expected_repair_for_each_error_type(spark):
    rows = [
        plan_row(
            str(index), day, stock_text=cell_text if day.day == 2 else neighbour_text
        )
        for index, (cell_text, neighbour_text, *_) in enumerate(
            REPAIR_CASES + NO_REPAIR_CASES
        )
        for day in date_range(date(2025, 5, 30), 7)
    ]
    repairs = collect_by_key(suggest_repairs(make_plan_df(spark, rows)), "article")
    assert {
        int(article): (row["suggested_value"], row["problem"], row["basis"])
        for article, row in repairs.items()
    } == {index: case[2:] for index, case in enumerate(REPAIR_CASES)}


def test_imputes_only_from_well_formed_cells_in_same_column(spark):
    days = date_range(date(2025, 6, 1), 3)
    rows = [
        plan_row(
            "A", days[0], buyout_text="1;2;3", stock_text="40", unit_cost_text="7"
        ),
        plan_row("A", days[1], stock_text="#ЗНАЧ!", unit_cost_text="#ЗНАЧ!"),
        plan_row("A", days[2], stock_text="9;00", stock_ff_text="500"),
    ]
    repairs_df = suggest_repairs(make_plan_df(spark, rows)).where(
        "problem = 'no_number'"
    )
    assert collect_values(repairs_df, "column_name", "suggested_value") == [
        ("stock_text", 40),
        ("unit_cost_text", 7),
    ]


@pytest.mark.parametrize(
    ("corruption", "tolerance", "share"),
    [
        ("format_number(truth, 2)", 0, 1),
        ("translate(format_number(truth, 0), ',', '.')", 0, 0.95),
        ("'#ЗНАЧ!'", 0.15, 0.75),
    ],
)
def test_repairs_recover_held_out_values(
    spark, sample_dir, corruption, tolerance, share
):
    is_holdout = "money_in_goods_text RLIKE r'\\A[1-9][0-9]{3,6}\\z' AND hash(date_text) % 20 = 0"
    plan_df = (
        read_table(spark, sample_dir, SALES_PLAN)
        .where("article NOT LIKE 'АССОРТИ%'")
        .withColumn(
            "truth", expr(f"IF({is_holdout}, DOUBLE(money_in_goods_text), NULL)")
        )
        .withColumn(
            "cell_text", expr(f"IF(truth IS NULL, money_in_goods_text, {corruption})")
        )
    )
    repairs_df = suggest_repairs(
        plan_df.withColumn("money_in_goods_text", col("cell_text"))
    )
    holdout_df = plan_df.where("truth IS NOT NULL").withColumn(
        "column_name", lit("money_in_goods_text")
    )
    pairs = collect_values(
        holdout_df.join(repairs_df, CELL_KEY, "left"), "truth", "suggested_value"
    )
    matches = [
        suggested == pytest.approx(expected, rel=tolerance)
        for expected, suggested in pairs
    ]
    assert len(matches) > 100
    assert sum(matches) >= share * len(matches)


def test_repairs_cover_all_numbers_that_fail_strict_mode(spark, awkward_dir):
    repairs = collect_by_key(number_repair_suggestions(spark, awkward_dir), *CELL_KEY)
    unparseable_df = find_unparseable_cells(
        read_table(spark, awkward_dir, SALES_PLAN), 2025
    )
    for key in collect_values(
        unparseable_df.where("column_name != 'date_text'"), *CELL_KEY
    ):
        assert repairs[key]["problem"] == "unreadable"


def test_next_quarter_bounds_match_calendar_quarters():
    assert next_quarter_bounds(date(2025, 10, 1)) == (
        date(2026, 1, 1),
        date(2026, 3, 31),
    )
    assert next_quarter_bounds(date(2025, 9, 30)) == (
        date(2025, 10, 1),
        date(2025, 12, 31),
    )


def test_draft_reflects_sales_level_seasonality_and_peers(spark):
    def make_sales_row(article, day):
        revenue = 200 if day.month == 2 else 100
        cells = {
            "orders_fact": revenue,
            "revenue_fact": revenue,
            "revenue_plan": 2 * revenue,
        }
        return plan_row(article, day, margin_forecast=30, ads_fact_text="10", **cells)

    established_articles = [f"old-{index}" for index in range(45)]
    ytd_days = date_range(date(2025, 1, 1), 288)
    rows = [
        make_sales_row(article, day)
        for article in established_articles
        for day in ytd_days
    ]
    rows += [
        plan_row("new", day, revenue_plan=80)
        for day in date_range(date(2025, 10, 20), 10)
    ]
    rows += [
        make_sales_row("withdrawn", day) for day in date_range(date(2025, 8, 1), 40)
    ]
    rows += [make_sales_row("misspelt", date(2025, 10, 15))]
    directory_df = make_directory_df(
        spark, *((a, "Mugs") for a in [*established_articles, "new", "withdrawn"])
    )
    draft = collect_by_key(
        draft_quarterly_plan(make_plan_df(spark, rows), directory_df, DEFAULT_PERIOD),
        *DAY_KEY,
    )

    def get_amounts(article, day):
        return [
            draft[article, day][name]
            for name in ("revenue_plan", "margin_plan", "ads_plan")
        ]

    assert len(draft) == 47 * 90
    assert {article for (article, _), row in draft.items() if row["is_doubtful"]} == {
        "misspelt"
    }
    assert get_amounts("old-0", date(2026, 1, 15)) == pytest.approx(
        [100, 30, 10], rel=0.01
    )
    assert get_amounts("old-0", date(2026, 2, 15)) == pytest.approx(
        [200, 60, 20], rel=0.1
    )
    assert get_amounts("new", date(2026, 1, 15)) == pytest.approx([40, 12, 4], rel=0.01)


def test_february_draft_finds_analogs_in_previous_year(spark):
    days = date_range(date(2024, 10, 1), 132)
    rows = [
        plan_row(article, day, orders_fact=9, revenue_fact=9)
        for article in "ABC"
        for day in days
    ]
    directory_df = make_directory_df(spark, *((article, "Mugs") for article in "ABC"))
    draft_df = draft_quarterly_plan(
        make_plan_df(spark, rows), directory_df, ReportPeriod(2025, date(2025, 2, 10))
    )
    assert set(collect_values(draft_df, "article", "analogs")) == {
        ("A", 2),
        ("B", 2),
        ("C", 2),
    }


def test_backtested_draft_outperforms_manual_plan_without_data_leakage(
    spark, sample_dir
):
    plan_df = read_table(spark, sample_dir, SALES_PLAN)
    directory_df = read_table(spark, sample_dir, PRODUCT_DIRECTORY)
    mid_june = ReportPeriod(2025, date(2025, 6, 16))
    draft_df = draft_quarterly_plan(plan_df, directory_df, mid_june)
    daily_revenue_df = group_by_article_day(plan_df).agg(
        *sum_measures("revenue_fact", "revenue_plan")
    )
    forecast_columns = ("drafted", "revenue_plan")
    monthly_errors_df = (
        daily_revenue_df.join(
            draft_df.selectExpr(*DAY_KEY, "revenue_plan AS drafted"), DAY_KEY
        )
        .groupBy("article", month("plan_date"))
        .agg(
            *(
                expr(f"abs(sum({name} - revenue_fact)) AS {name}")
                for name in forecast_columns
            )
        )
    )
    draft_error, manual_error = monthly_errors_df.selectExpr(
        "sum(drafted)", "DOUBLE(sum(revenue_plan))"
    ).first()
    assert draft_error < 0.9 * manual_error

    actuals_columns = ("revenue_fact", "orders_fact", "ads_fact_text")
    is_past = parse_date("date_text") < mid_june.as_of
    masked_df = plan_df.withColumns(
        {name: when(is_past, col(name)) for name in actuals_columns}
    )
    assert_same_rows(draft_quarterly_plan(masked_df, directory_df, mid_june), draft_df)


def test_draft_is_complete_for_edge_case_data(spark, awkward_dir):
    draft = collect_by_key(next_quarter_plan_draft(spark, awkward_dir), *DAY_KEY)
    assert len(draft) == 90 * len({article for article, _ in draft}) > 0
    assert all(
        0 <= row["ads_plan"] <= row["revenue_plan"] < 1e6 for row in draft.values()
    )
