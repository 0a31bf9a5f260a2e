"""Ad spend compared with revenue, budgets and orders."""

from marginbook.plans.advertising.shares import (
    approx_ad_share_quantiles,
    rolling_ad_share,
)
from marginbook.plans.advertising.spend import ad_budget_overruns, ad_response_fit

__all__ = [
    "ad_budget_overruns",
    "ad_response_fit",
    "approx_ad_share_quantiles",
    "rolling_ad_share",
]
