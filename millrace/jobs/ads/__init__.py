"""Ad click analytics jobs."""

from millrace.jobs.ads.attribution import ad_click_attribution
from millrace.jobs.ads.cap import (
    capped_click_windows,
    capped_click_windows_stream,
    click_cap_alerts,
    click_cap_filter,
    click_cap_filter_stream,
)
from millrace.jobs.ads.clicks import (
    ad_clicks_by_province,
    top_ads,
    top_ads_after_cap,
    top_ads_stream,
)
from millrace.jobs.ads.early_score import click_fraud_early_score

__all__ = [
    "ad_click_attribution",
    "ad_clicks_by_province",
    "capped_click_windows",
    "capped_click_windows_stream",
    "click_cap_alerts",
    "click_cap_filter",
    "click_cap_filter_stream",
    "click_fraud_early_score",
    "top_ads",
    "top_ads_after_cap",
    "top_ads_stream",
]
