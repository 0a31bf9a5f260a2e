"""Tests that sketches and similarity searches match exact results within their error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from marginbook.plans.advertising import approx_ad_share_quantiles
from marginbook.plans.advertising.shares import PERCENTILES, ad_share_quantiles
from marginbook.plans.assortment import analog_articles, approx_selling_articles
from marginbook.plans.assortment.breadth import (
    count_from_sketches,
    sketch_selling_articles,
)
from tests.support import collect_by_key, make_directory_df, query, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_selling_article_counts_are_within_tolerance(spark, data_dir):
    expected = query(
        data_dir,
        """
        -- uses: year_rows, subjects
        SELECT if(grouping(subject) = 1, 'all', 'subject'), subject, period,
            count(*), count(DISTINCT article)
        FROM (
            SELECT *, unnest(
                [printf('2025-%02d', plan_month), '2025-Q' || (plan_month + 2) // 3, '2025']) period
            FROM year_rows LEFT JOIN subjects USING (article))
        WHERE article IS NOT NULL AND revenue_fact > 0 GROUP BY period, ROLLUP (subject)
        """,
    )
    actual = collect_by_key(
        approx_selling_articles(spark, data_dir), "scope", "subject", "period"
    )
    assert len(actual) == len(expected)
    for *key, row_count, article_count in expected:
        assert actual[tuple(key)]["row_count"] == row_count
        assert actual[tuple(key)]["articles"] == pytest.approx(article_count, rel=0.03)


def test_ad_share_quantile_rank_error_is_within_one_percent(spark, data_dir):
    expected = query(
        data_dir,
        """
        -- uses: year_rows, subjects
        SELECT subject, plan_month, list_sort(list(ads_fact::DOUBLE / revenue_fact::DOUBLE))
        FROM year_rows LEFT JOIN subjects USING (article)
        WHERE revenue_fact > 0 AND ads_fact > 0 GROUP BY ALL
        """,
    )
    actual = collect_by_key(
        approx_ad_share_quantiles(spark, data_dir), "subject", "plan_month"
    )
    assert len(actual) == len(expected)
    for subject, month, shares in expected:
        row = actual[subject, month]
        row_count = len(shares)
        assert row["row_count"] == row_count
        for percentile in PERCENTILES:
            min_rank = max(math.floor((percentile - 1) * row_count / 100), 1)
            max_rank = math.ceil((percentile + 1) * row_count / 100)
            assert shares[min_rank - 1] <= row[f"p{percentile}"] <= shares[max_rank - 1]


def test_saturated_sketches_stay_within_error_bounds(spark):
    row_count = 150_000
    plan = spark.range(row_count).selectExpr(
        "IF(id % 3 = 0, 'catch-all', STRING(id)) AS article",
        "2025 AS plan_year",
        "1 AS plan_month",
        f"CAST({row_count} AS DECIMAL(18,4)) AS revenue_fact",
        "STRING(id + 1) AS ads_fact_text",
    )
    (row,) = collect_rows(ad_share_quantiles(plan, make_directory_df(spark), 2025))
    assert row["row_count"] == row_count
    ranks = [100 * row[f"p{percentile}"] for percentile in PERCENTILES]
    assert ranks == pytest.approx(PERCENTILES, abs=0.5)
    counts = count_from_sketches(
        sketch_selling_articles(plan, make_directory_df(spark), 2025), 2025
    )
    assert [row["articles"] for row in collect_rows(counts)] == pytest.approx(
        [100_001] * 6, rel=0.03
    )


def test_analogs_are_cosine_nearest_neighbors_within_subject(spark, data_dir):
    monthly_orders = query(
        data_dir,
        """
        -- uses: year_rows, subjects
        SELECT subject, article, plan_month, sum(orders_fact)::DOUBLE AS orders
        FROM year_rows JOIN subjects USING (article)
        WHERE plan_month <= 9 AND subject IS NOT NULL GROUP BY 1, 2, 3 HAVING orders > 0
        QUALIFY count(*) OVER (PARTITION BY article) >= 3
        """,
    )
    vectors_by_subject = defaultdict(lambda: defaultdict(lambda: np.zeros(9)))
    for subject, article, month, orders in monthly_orders:
        vectors_by_subject[subject][article][month - 1] = orders
    actual = collect_by_key(analog_articles(spark, data_dir), "article", "place")
    for subject, vectors in vectors_by_subject.items():
        normalized = {
            article: vector / np.linalg.norm(vector)
            for article, vector in vectors.items()
        }
        for article, unit_vector in normalized.items():
            similarities = {
                other: unit_vector @ normalized[other]
                for other in normalized
                if other != article
            }
            for rank, expected in enumerate(
                sorted(similarities.values(), reverse=True)[:5], start=1
            ):
                row = actual.pop((article, rank))
                assert row["subject"] == subject
                assert row["similarity"] == pytest.approx(expected)
                assert similarities.pop(row["analog"]) == pytest.approx(expected)
    assert not actual
