"""Assortment analysis: growth, rankings, breadth and analogs."""

from marginbook.plans.assortment.analogs import analog_articles
from marginbook.plans.assortment.breadth import approx_selling_articles
from marginbook.plans.assortment.growth import launch_cohorts, like_for_like_growth
from marginbook.plans.assortment.rankings import abc_xyz_classes, top_articles_by_return

__all__ = [
    "abc_xyz_classes",
    "analog_articles",
    "approx_selling_articles",
    "launch_cohorts",
    "like_for_like_growth",
    "top_articles_by_return",
]
