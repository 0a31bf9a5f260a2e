"""Tests for plan consolidation, rephasing and buyout lags, using hand-calculated cases.

The misspelt codes and unparseable cells are synthetic.
"""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from marginbook import DEFAULT_PERIOD
from marginbook.operators.ordering import median_per_group
from marginbook.plans.attainment.rephasing import rephase_plan
from marginbook.plans.demand.buyout_lags import (
    buyout_lag_curves,
    fit_lag_curves,
    nonnegative_least_squares,
)
from marginbook.plans.loading import consolidation
from marginbook.plans.loading.consolidation import CATCH_ALL_ARTICLE, consolidate_plan
from marginbook.sinks import StoredTable, open_table
from marginbook.sources import ARTICLE_RENAMES
from tests.support import (
    collect_by_key,
    date_range,
    make_directory_df,
    make_source_df,
    make_plan_df,
    plan_row,
    query,
    collect_values,
)

PAST = date(2025, 3, 1)
TODAY = DEFAULT_PERIOD.as_of


def make_renames_df(spark, *pairs):
    renamed_at = datetime(2025, 1, 1)
    rows = [
        {
            "rename_id": i,
            "renamed_at": renamed_at,
            "old_article": old,
            "new_article": new,
        }
        for i, (old, new) in enumerate(pairs)
    ]
    return make_source_df(spark, ARTICLE_RENAMES, rows)


def read_stored_values(spark, root, *columns):
    return collect_values(open_table(spark, root).read(), *columns)


def test_consolidation_corrects_codes_deduplicates_and_resolves_conflicts_by_median(
    spark, target
):
    rows = [
        *[plan_row("SHIRT-1", PAST, revenue_fact=10, stock_text="4", buyout_text="60")]
        * 3,
        plan_row(
            "shirt-1 ", PAST, revenue_fact=10, stock_text="4,0 шт.", buyout_text="60%"
        ),
        plan_row("SHIRT-1", PAST, revenue_fact=20, stock_text="1.2.3"),
        plan_row("SHIRT-1", PAST, revenue_fact=900, stock_text="7"),
        plan_row("BLOUSE", PAST, revenue_fact=1, stock_text="—", buyout_text="80"),
        plan_row("SOCK-3", PAST, buyout_text="0"),
        plan_row("SCARF-2", PAST, stock_text="0"),
        *[plan_row(CATCH_ALL_ARTICLE, PAST, revenue_fact=5, buyout_text="10")] * 2,
        plan_row(CATCH_ALL_ARTICLE.lower(), PAST, revenue_fact=6, buyout_text="30"),
        *[plan_row("", PAST), plan_row(None, "soon"), plan_row("BLOUSE", "31.02.2025")],
    ]
    directory_codes = [
        "SHIRT-1",
        "BLOUSE",
        "SOCK-1",
        "SOCK-2",
        "SCARF-1",
        CATCH_ALL_ARTICLE,
    ]
    directory_df = make_directory_df(spark, *((code, None) for code in directory_codes))
    renames_df = make_renames_df(spark, ("SHIRT-1", "BLOUSE"), ("SCARF-2", None))
    consolidated_df = consolidate_plan(
        make_plan_df(spark, rows), directory_df, renames_df, target
    )
    value_columns = "source_rows", "disputed", "revenue_fact", "stock", "buyout"
    assert collect_values(consolidated_df, "current_article", *value_columns) == [
        ("BLOUSE", 7, True, 21, 5.5, 70),
        ("SCARF-2", 1, False, None, 0, None),
        ("SOCK-3", 1, False, None, None, None),
        (CATCH_ALL_ARTICLE, 3, False, 11, None, 20),
    ]
    assert read_stored_values(
        spark, f"{target}/codes", "article", "current_article"
    ) == [
        ("SHIRT-1", "BLOUSE"),
        ("shirt-1 ", "BLOUSE"),
        (CATCH_ALL_ARTICLE.lower(), CATCH_ALL_ARTICLE),
    ]
    assert read_stored_values(spark, f"{target}/quarantine", "reason", "article") == [
        ("bad_date", "BLOUSE"),
        ("no_article", ""),
        ("no_article", None),
    ]


def test_nothing_is_stored_if_row_reconciliation_fails(spark, target, monkeypatch):
    monkeypatch.setattr(consolidation, "unusable_rows", lambda df: df.limit(0))
    plan_df = make_plan_df(spark, [plan_row("A", PAST), plan_row("A", None)])
    with pytest.raises(
        consolidation.RowReconciliationError, match="of 2 plan rows, 1 were"
    ):
        consolidate_plan(
            plan_df, make_directory_df(spark), make_renames_df(spark), target
        )
    assert not any(
        StoredTable(spark, f"{target}/{name}").exists() for name in ("rows", "codes")
    )


def test_median_is_exact_for_group_spanning_many_partitions(spark):
    value_expr = "IF(id % 11 = 0, NULL, hash(id) % 500) AS value"
    df = spark.range(9000).selectExpr("IF(id % 2 = 0, 0, id % 1999) AS key", value_expr)
    expected_df = df.groupBy("key").agg({"value": "median"}).toDF("key", "value")
    actual_df = median_per_group(df, ["key"], "value")
    assert collect_values(actual_df, "*") == collect_values(expected_df.dropna(), "*")


def test_residual_kopecks_are_allocated_by_remainder_then_article_then_day(
    spark, target
):
    today, tomorrow = date_range(TODAY, 2)
    rows = [
        plan_row("A", PAST, revenue_plan=1, revenue_fact=2.995),
        plan_row("B", today, revenue_plan=1, revenue_fact=50),
        plan_row("A", tomorrow, revenue_plan=1, margin_plan=-100),
        *[plan_row("A", today, revenue_plan=0.5)] * 2,
        plan_row("unlisted", PAST, revenue_fact=1.9),
        plan_row("unlisted", today, revenue_plan=1),
        plan_row("unlisted", tomorrow, revenue_plan=2),
        plan_row("unlisted", date(2025, 12, 31), revenue_plan=-1),
        plan_row("ahead", PAST, revenue_fact=9),
        plan_row("ahead", today, revenue_plan=2),
        plan_row("ended", PAST, revenue_plan=7),
        plan_row("ended", date(2026, 1, 1), revenue_plan=7),
    ]
    directory_df = make_directory_df(
        spark, ("A", "s"), ("B", "s"), ("ahead", "t"), ("ended", "u")
    )
    rephased_df = rephase_plan(
        make_plan_df(spark, rows), directory_df, DEFAULT_PERIOD, target
    )
    assert collect_values(
        rephased_df, "article", "plan_date", "revenue_rephased", "margin_rephased"
    ) == [
        ("A", today, Decimal("0.34"), 0),
        ("A", tomorrow, Decimal("0.34"), -34),
        ("B", today, Decimal("0.33"), 0),
        ("ahead", today, 0, 0),
        ("unlisted", today, Decimal("0.03"), 0),
        ("unlisted", tomorrow, Decimal("0.07"), 0),
    ]
    assert read_stored_values(spark, f"{target}/stranded", "subject", "target") == [
        ("u", 7)
    ]


def test_rephasing_preserves_total_for_maximum_amounts(spark, target):
    amounts = [
        Decimal("99999999999999.9999") - i * Decimal("0.0007") for i in range(70)
    ]
    rows = [
        plan_row("A", day, revenue_plan=amount)
        for day, amount in zip(date_range(TODAY, 70), amounts)
    ]
    rephased_df = rephase_plan(
        make_plan_df(spark, rows), make_directory_df(spark), DEFAULT_PERIOD, target
    )
    assert sum(
        amount for (amount,) in collect_values(rephased_df, "revenue_rephased")
    ) == round(sum(amounts), 2)


def test_recovers_known_lag_curve_despite_duplicates_and_gaps(spark):
    orders = np.random.default_rng(1).integers(1, 100, 40).tolist()
    revenue = np.roll(orders, 1) / 2 + np.roll(orders, 3) / 4
    rows = [
        plan_row("A", day, orders_fact=orders[i], revenue_fact=revenue[i])
        for i, day in enumerate(date_range(DEFAULT_PERIOD.days_ago(40), 40))
    ]
    rows[20]["orders_fact"] = None
    del rows[10]
    rows += [rows[-1], plan_row("A", TODAY, orders_fact=999)]
    rows.append(plan_row("new", DEFAULT_PERIOD.days_ago(3), orders_fact=1000))
    plan_df = make_plan_df(spark, rows)
    directory_df = make_directory_df(spark)
    curve_df = fit_lag_curves(
        plan_df, directory_df, TODAY, longest_lag=3, min_observations=30
    )
    assert collect_values(
        curve_df, "lag_days", "observations", "share", "pending_revenue"
    ) == [
        pytest.approx((1, 30, 0.5, orders[-1] / 2)),
        pytest.approx((2, 30, 0, 0), abs=1e-9),
        pytest.approx((3, 30, 0.25, (sum(orders[-3:]) + 1000) / 4)),
    ]
    assert fit_lag_curves(
        plan_df, directory_df, TODAY, longest_lag=3, min_observations=31
    ).isEmpty()


def test_fitted_lag_shares_satisfy_optimality_conditions(spark, sample_dir):
    sql = """
        -- uses: dated_plan, subjects
        SELECT subject, revenue, list_reverse(list(orders) OVER earlier)
        FROM (
            SELECT article, plan_date, sum(revenue_fact)::DOUBLE revenue,
                sum(orders_fact)::DOUBLE orders
            FROM (SELECT DISTINCT * FROM dated_plan)
            WHERE article IS NOT NULL AND plan_date < '2025-10-16' GROUP BY ALL)
        LEFT JOIN subjects USING (article)
        WINDOW earlier AS (PARTITION BY article ORDER BY plan_date
            RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
        QUALIFY revenue IS NOT NULL AND count(orders) OVER earlier = 14"""
    observations = defaultdict(list)
    for subject, revenue, orders in query(sample_dir, sql):
        observations[subject].append([revenue, *orders])
    eligible = {
        subject: np.array(rows)
        for subject, rows in observations.items()
        if len(rows) >= 100
    }
    curves = collect_by_key(buyout_lag_curves(spark, sample_dir), "subject", "lag_days")
    assert eligible and set(curves) == set(product(eligible, range(1, 15)))
    for subject, rows in eligible.items():
        revenue, orders = rows[:, 0], rows[:, 1:]
        shares = np.array([curves[subject, lag]["share"] for lag in range(1, 15)])
        scale = np.linalg.norm(orders, axis=0) * np.linalg.norm(revenue)
        neg_gradient = orders.T @ (revenue - orders @ shares) / scale
        assert curves[subject, 1]["observations"] == len(rows)
        assert (
            shares.min() >= 0
            and np.where(shares > 0, abs(neg_gradient), neg_gradient).max() < 1e-9
        )


@pytest.mark.parametrize("seed", range(20))
def test_nnls_solver_matches_exhaustive_subset_search(seed):
    rng = np.random.default_rng(seed)
    design = rng.normal(seed % 3, size=(4 + seed, 7)) * 10.0 ** rng.integers(0, 6, 7)
    design[:, 0], design[:, 1] = 0, design[:, 2]
    response = rng.normal(1, size=len(design))
    errors = []
    for mask in map(np.array, product([False, True], repeat=7)):
        coefficients = np.linalg.lstsq(design[:, mask], response, rcond=None)[0].clip(0)
        errors.append(np.linalg.norm(design[:, mask] @ coefficients - response))
    solution = nonnegative_least_squares(design.T @ design, design.T @ response)
    assert (
        solution.min() >= 0
        and np.linalg.norm(design @ solution - response) <= min(errors) + 1e-7
    )
