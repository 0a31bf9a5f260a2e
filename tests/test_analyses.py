"""Boundary-case tests for the analyses, using inputs small enough to verify by hand."""

from datetime import UTC, date, datetime

import pytest

from marginbook import DEFAULT_PERIOD, ReportPeriod
from marginbook.plans.advertising.shares import trailing_ad_share
from marginbook.plans.advertising.spend import find_budget_overruns, fit_ad_response
from marginbook.plans.assortment.growth import track_cohorts
from marginbook.plans.assortment.rankings import classify_abc_xyz, rank_by_return
from marginbook.plans.attainment.run_rates import compare_revenue_to_due_plan
from marginbook.plans.demand.daily_orders import (
    compute_sigma_clipped_baseline,
    aggregate_daily_orders,
    find_anomalies,
    fit_exponential_smoothing,
)
from marginbook.plans.demand.seasons import (
    fit_seasonal_indices,
    aggregate_monthly_orders,
)
from marginbook.plans.history.edits import measure_drift
from marginbook.plans.history.subjects import (
    aggregate_by_subject_as_of,
    build_validity_periods,
)
from marginbook.plans.quality.balances import check_stock_balances
from marginbook.plans.quality.days import find_missing_days, find_duplicate_days
from marginbook.plans.quality.directory import fuzzy_match_articles
from marginbook.plans.stock.availability import (
    find_dead_stock,
    find_stockouts,
    forecast_runouts,
)
from marginbook.plans.stock.levels import compute_daily_inventory_value
from marginbook.plans.stock.supply import (
    SupplyPolicy,
    compute_stock_aging,
    plan_replenishment,
)
from marginbook.sources import DIRECTORY_CHANGES, PLAN_CHANGES
from tests.support import (
    change_row,
    date_range,
    make_directory_df,
    make_source_df,
    make_plan_df,
    plan_row,
    collect_values,
)


def october(day):
    return date(2025, 10, day)


def make_daily_rows(article, start_date, **columns):
    """Build plan rows for consecutive days from a list of values per column."""
    days = date_range(start_date, len(next(iter(columns.values()))))
    return [
        plan_row(article, day, **dict(zip(columns, values)))
        for day, *values in zip(days, *columns.values(), strict=True)
    ]


def test_actual_revenue_equal_to_due_plan_is_on_track(spark):
    actuals = {9: 30.9999, 10: 15, 11: 5}
    rows = [
        plan_row("A", date(2025, m, 1), revenue_plan=31, revenue_fact=actuals[m])
        for m in actuals
    ]
    plan = make_plan_df(spark, rows)
    assert collect_values(
        compare_revenue_to_due_plan(plan, DEFAULT_PERIOD), "plan_month", "status"
    ) == [
        (9, "behind"),
        (10, "on_track"),
        (11, "not_due"),
    ]
    after_year_end = compare_revenue_to_due_plan(
        plan, ReportPeriod(2025, date(2026, 3, 1))
    )
    assert collect_values(after_year_end, "ytd_due") == [(31,), (62,), (93,)]


def test_abc_xyz_classification_at_thresholds(spark):
    revenues = {
        "a": [15, 25, 15, 25],
        "b": [1.875, 5.625, 1.875, 5.625],
        "c": [5],
        "d": [-1],
    }
    rows = [
        plan_row(article, date(2025, month, 1), revenue_fact=revenue)
        for article, monthly_revenues in revenues.items()
        for month, revenue in enumerate(monthly_revenues, start=1)
    ]
    classes = classify_abc_xyz(make_plan_df(spark, rows), DEFAULT_PERIOD)
    assert collect_values(classes, "share_before", "abc", "xyz") == [
        (0, "A", "X"),
        (0.8, "B", "Y"),
        (0.95, "C", None),
    ]


def test_top_and_bottom_return_rankings_break_ties_by_article(spark):
    inputs = {"c": (0.1, "0,3"), "a": (0.7, "2,1"), "b": (1, "3")}
    rows = [
        plan_row(
            article,
            october(1),
            margin_forecast=margin,
            money_in_goods_text=inventory_value,
        )
        for article, (margin, inventory_value) in inputs.items()
    ]
    ranked = rank_by_return(
        make_plan_df(spark, rows), make_directory_df(spark), 2025, count=2
    )
    assert collect_values(ranked, "place", "article") == [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "b"),
    ]


def test_cohort_ages_have_no_gaps(spark):
    revenues = {5: -1, 6: 5, 8: 0, 10: 9}
    rows = [
        plan_row("A", date(2025, month, 1), revenue_fact=revenue, margin_forecast=1)
        for month, revenue in revenues.items()
    ]
    cohorts = track_cohorts(make_plan_df(spark, rows), DEFAULT_PERIOD)
    ages = collect_values(cohorts, "age", "selling", "margin_per_launch")
    assert ages == [(0, 1, 1), (1, 0, 1), (2, 0, 2), (3, 0, 2)]


def test_date_gap_counts_missing_month_ends(spark):
    days = [date(2024, 1, 30), date(2024, 3, 31), date(2024, 4, 1)]
    gaps = find_missing_days(make_plan_df(spark, [plan_row("A", day) for day in days]))
    assert collect_values(gaps, "*") == [
        ("A", date(2024, 1, 31), date(2024, 3, 30), 60, 2)
    ]


def test_same_value_in_different_column_is_a_distinct_version(spark):
    variants = [{"stock_text": "5"}, {"stock_ff_text": "5"}]
    variants.append({"stock_text": "5", "date_text": "1.10.2025"})
    rows = [
        plan_row("A", october(1), revenue_plan=7, **variant) for variant in variants
    ]
    duplicates = find_duplicate_days(make_plan_df(spark, rows))
    assert collect_values(duplicates, "versions", "kind", "excess_revenue_plan") == [
        (2, "mixed", 7)
    ]


def test_inventory_value_check_tolerates_exactly_one_percent(spark):
    rows = make_daily_rows(
        "A",
        october(1),
        stock_text=["10", "10", "10", "9" * 14],
        unit_cost_text=["10", "10", "10", "9" * 14],
        money_in_goods_text=["101", "101.0001", "—", "1"],
    )
    checks = check_stock_balances(make_plan_df(spark, rows), 2025)
    assert collect_values(checks, "stock_checked", "money_checked", "money_failed") == [
        (0, 3, 2)
    ]


def test_fuzzy_match_ignores_homoglyphs_whitespace_and_case(spark):
    codes = (" тор-1", "TOP-3", "TOP-1", "TIP-3")
    plan = make_plan_df(spark, [plan_row(code, None) for code in codes])
    matches = fuzzy_match_articles(
        plan, make_directory_df(spark, ("TOP-1", None), ("TOP-2", None))
    )
    assert collect_values(matches, "*") == [
        (" тор-1", "TOP-1", 0, 1),
        ("TIP-3", None, None, 0),
        ("TOP-3", "TOP-1", 1, 2),
    ]


def test_missing_stock_value_ends_stockout_period(spark):
    rows = make_daily_rows(
        "A", october(10), stock_text=["0", "0", "-", "0", "4", "0", "9"]
    )
    stockouts = find_stockouts(make_plan_df(spark, rows), DEFAULT_PERIOD)
    assert collect_values(stockouts, "first_day", "days", "restocked") == [
        (october(10), 2, False),
        (october(13), 1, True),
        (october(15), 1, False),
    ]


def test_stock_runs_out_when_cumulative_demand_exceeds_it(spark):
    stock = ["10", "", "99", "", "", ""]
    units = [9, 9, 4, -5, 6, 0.5]
    plan = make_plan_df(
        spark, make_daily_rows("A", october(14), stock_text=stock, sales_units=units)
    )
    runouts = forecast_runouts(plan, DEFAULT_PERIOD)
    assert collect_values(runouts, "*") == [
        ("A", october(14), 10, 10.5, october(19), 3, 0.5)
    ]


def test_dead_stock_requires_over_thirty_idle_days_and_a_recent_count(spark):
    cases = {"dead": (15, 9), "ordered": (16, 9), "uncounted": (15, 8)}
    rows = [
        plan_row(a, date(2025, 9, day), orders_fact=1) for a, (day, _) in cases.items()
    ]
    rows += [plan_row(a, october(day), stock_text="1") for a, (_, day) in cases.items()]
    dead_stock = find_dead_stock(
        make_plan_df(spark, rows), make_directory_df(spark), DEFAULT_PERIOD
    )
    assert collect_values(dead_stock, "article", "idle_days") == [("dead", 31)]


def test_inventory_value_is_forward_filled_for_seven_days(spark):
    rows = [
        plan_row("A", october(day), money_in_goods_text=str(day)) for day in (1, 3, 14)
    ]
    inventory = compute_daily_inventory_value(
        make_plan_df(spark, rows), make_directory_df(spark), DEFAULT_PERIOD
    )
    value_by_day = {
        day.day: value
        for day, value in collect_values(inventory, "plan_date", "money_in_goods")
    }
    assert value_by_day == {
        1: 1,
        2: 1,
        **dict.fromkeys(range(3, 11), 3),
        14: 14,
        15: 14,
    }


def test_stock_aging_uses_fifo(spark):
    counts = {date(2025, 6, 1): "50", date(2025, 8, 1): "20", date(2025, 9, 6): "60"}
    counts |= {october(6): "70", october(15): "55"}
    plan = make_plan_df(
        spark, [plan_row("A", day, stock_text=counts[day]) for day in counts]
    )
    aging_columns = ("units_to_30", "units_to_90", "units_over_90", "oldest_days")
    assert collect_values(
        compute_stock_aging(plan, DEFAULT_PERIOD), *aging_columns
    ) == [(10, 40, 5, 137)]


def test_replenishment_covers_demand_and_safety_stock(spark):
    stock_columns = {
        "stock_text": "20",
        "stock_ff_text": "15",
        "stock_wb_transit_text": "5",
    }
    rows = make_daily_rows("A", october(14), sales_units=[8, 12, 10, 10, 10, 10, 999])
    plan = make_plan_df(
        spark, [row | stock_columns | {"unit_cost_text": "2,5"} for row in rows]
    )
    policy = SupplyPolicy(
        lead_days=3, days_between_orders=1, safety_factor=1.5, marketplace_days=1
    )
    orders = plan_replenishment(plan, DEFAULT_PERIOD, policy)
    assert collect_values(orders, "*") == [
        ("A", october(15), 20, 40, 6, 26, 65, 5, False)
    ]


def make_stock_typo_rows(stock, typo_days, days, **columns):
    """Build rows with one article per synthetic data entry error and otherwise constant stock."""
    entries_by_typo = {
        "none": [stock],
        "copied row": [stock, stock],
        "entered again higher": [stock, f"{stock}0"],
        "entered again lower": [stock, "1"],
        "pasted date": ["07.04.2025"],
        "thousands dot": ["1.000,0"],
        "error mark": ["#ДЕЛ/0!"],
    }
    return [
        plan_row(typo, day, stock_text=text, **columns)
        for typo, texts in entries_by_typo.items()
        for day in days
        for text in (texts if day in typo_days else [stock])
    ]


def test_stock_typos_are_not_treated_as_deliveries(spark):
    rows = make_stock_typo_rows("100", [october(11)], date_range(date(2025, 4, 1), 198))
    aging = compute_stock_aging(make_plan_df(spark, rows), DEFAULT_PERIOD)
    assert collect_values(aging, "stock", "mean_age_days") == [(100, 198)] * 7


@pytest.mark.parametrize(
    ("stock", "wanted"), [("200", [(200, 350, 150)] * 7), ("1000", [])]
)
def test_stock_typos_do_not_affect_replenishment(spark, stock, wanted):
    rows = make_stock_typo_rows(
        stock, [october(15), october(20)], date_range(october(1), 60), sales_units=10
    )
    orders = plan_replenishment(make_plan_df(spark, rows), DEFAULT_PERIOD)
    assert collect_values(orders, "stock", "demand", "order_units") == wanted
    assert orders.where("disputed != startswith(article, 'entered again')").isEmpty()


def test_trailing_windows_count_calendar_days(spark):
    rows = [plan_row("A", october(day), ads_fact_text=str(day)) for day in (1, 2, 8)]
    shares = trailing_ad_share(make_plan_df(spark, rows), DEFAULT_PERIOD)
    assert collect_values(shares, "ads_7", "ads_28", "days_28") == [
        (1, 1, 1),
        (3, 3, 2),
        (10, 11, 3),
    ]


def test_overrun_requires_spend_strictly_above_budget(spark):
    rows = make_daily_rows(
        "A",
        october(1),
        ads_plan_text=["1", "1", "1", "7"],
        ads_fact_text=["10", "0,01", "", "3"],
        orders_fact=[1, 2, 4, 8],
    )
    overruns = find_budget_overruns(make_plan_df(spark, rows))
    assert collect_values(overruns, "*") == [
        ("A", october(1), 10, 13.01, 3.01, october(2), 3, 12)
    ]


def test_ad_response_requires_nonzero_spend_variance(spark):
    varying_spend = ["1", "2", "3"]
    rows = make_daily_rows(
        "line", october(1), ads_fact_text=varying_spend, orders_fact=[12, 14, 16]
    )
    rows += make_daily_rows(
        "flat", october(1), ads_fact_text=varying_spend, orders_fact=[0.1] * 3
    )
    rows += make_daily_rows(
        "steady", october(1), ads_fact_text=["0,1"] * 3, orders_fact=[1, 2, 3]
    )
    fits = fit_ad_response(make_plan_df(spark, rows), DEFAULT_PERIOD, min_days=3)
    assert collect_values(fits, "*") == [
        ("flat", 3, 0, 0.1, None),
        ("line", 3, 2, 10, 1),
    ]


def test_value_at_exactly_five_deviations_is_not_an_anomaly(spark):
    rows = make_daily_rows(
        "A", october(1), orders_fact=[0.1] * 6 + [0.3] * 6 + [0.7, -0.3001]
    )
    daily_orders = aggregate_daily_orders(make_plan_df(spark, rows), DEFAULT_PERIOD)
    assert collect_values(find_anomalies(daily_orders), "orders", "deviation") == [
        (-0.3001, 0.1)
    ]


def test_sigma_clipping_removes_masked_outliers(spark):
    rows = make_daily_rows(
        "A", date(2025, 9, 1), orders_fact=[0.1] * 20 + [50, 9000, None]
    )
    baselines = compute_sigma_clipped_baseline(
        aggregate_daily_orders(make_plan_df(spark, rows), DEFAULT_PERIOD)
    )
    assert collect_values(baselines, "*") == [("A", 22, 20, 2, pytest.approx(0.1), 0)]


def test_smoothing_selects_high_alpha_for_step_and_low_alpha_for_flat_series(spark):
    rows = make_daily_rows("flat", october(1), orders_fact=[3] * 14)
    rows += make_daily_rows("step", october(1), orders_fact=[0] * 7 + [10] * 7)
    rows += make_daily_rows("short", october(1), orders_fact=[3] * 13)
    fits = fit_exponential_smoothing(
        aggregate_daily_orders(make_plan_df(spark, rows), DEFAULT_PERIOD)
    )
    assert collect_values(fits, "alpha", "level") == [
        (0.1, 3),
        (0.9, pytest.approx(10)),
    ]


def test_product_launch_does_not_bias_seasonal_indices(spark):
    orders = {
        ("old", 1): 10,
        ("old", 2): 30,
        ("old", 3): 20,
        ("new", 2): 900,
        ("new", 3): 600,
    }
    rows = [
        plan_row(code, date(2025, m, 1), orders_fact=n)
        for (code, m), n in orders.items()
    ]
    monthly_orders = aggregate_monthly_orders(
        make_plan_df(spark, rows), make_directory_df(spark), DEFAULT_PERIOD
    )
    fitted = collect_values(
        fit_seasonal_indices(monthly_orders), "month", "articles", "seasonal_index"
    )
    assert fitted == [
        pytest.approx(row) for row in [(1, 1, 0.5), (2, 2, 1.5), (3, 2, 1)]
    ]


def test_plan_freeze_cutoff_uses_logged_at(spark):
    cutoff = datetime(2025, 11, 1)
    changes = [
        change_row(1, 0, "upsert", plan_row("A", october(1), margin_plan=2)),
        change_row(
            2, 5, "upsert", plan_row("A", october(1), margin_plan=4), logged_at=cutoff
        ),
        change_row(3, -5, "delete", plan_row("A", october(2)), logged_at=cutoff),
    ]
    plan = make_plan_df(spark, make_daily_rows("A", october(1), margin_plan=[1, 10]))
    drift = measure_drift(
        plan,
        make_source_df(spark, PLAN_CHANGES, changes),
        2025,
        cutoff.replace(tzinfo=UTC),
    )
    assert collect_values(drift, "margin_frozen", "margin_current") == [(12, 4)]


def make_directory_changes_df(spark, *entries):
    rows = [
        change_row(change_id, minute, op, {"article": "A", "subject": subject})
        for change_id, (minute, op, subject) in enumerate(entries)
    ]
    return make_source_df(spark, DIRECTORY_CHANGES, rows)


def test_late_arriving_change_splits_validity_period(spark):
    changes = [
        (0, "upsert", "x"),
        (20, "upsert", "x"),
        (30, "delete", None),
        (40, "upsert", None),
    ]

    def collect_periods(entries):
        periods = build_validity_periods(make_directory_changes_df(spark, *entries))
        rows = collect_values(periods, "version", "subject", "valid_from", "valid_to")
        return [
            (subject, start.minute, end and end.minute)
            for _, subject, start, end in rows
        ]

    assert collect_periods(changes) == [("x", 0, 30), (None, 40, None)]
    with_late_change = collect_periods([*changes, (10, "upsert", "y")])
    assert with_late_change == [
        ("x", 0, 10),
        ("y", 10, 20),
        ("x", 20, 30),
        (None, 40, None),
    ]


def test_subject_change_applies_to_the_whole_day(spark):
    plan = make_plan_df(
        spark, make_daily_rows("A", october(19), revenue_plan=[1, 2, 4])
    )
    changes = make_directory_changes_df(
        spark, (24 * 60 - 1, "upsert", "new"), (24 * 60, "delete", "new")
    )
    totals = aggregate_by_subject_as_of(
        plan, changes, make_directory_df(spark, ("A", "listed"))
    )
    assert collect_values(totals, "subject", "revenue_plan") == [
        ("listed", 1),
        ("new", 2),
        (None, 4),
    ]
