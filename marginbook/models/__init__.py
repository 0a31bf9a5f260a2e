"""Spark MLlib jobs that train models on the sales plan."""

from marginbook.models.revenue_forecast import revenue_forecast_model
from marginbook.models.segments import article_segments
from marginbook.models.stockout_risk import stockout_risk_model
from marginbook.models.subjects import subject_classifier

__all__ = [
    "article_segments",
    "revenue_forecast_model",
    "stockout_risk_model",
    "subject_classifier",
]
