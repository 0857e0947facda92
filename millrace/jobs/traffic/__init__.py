"""Site traffic analytics jobs."""

from millrace.jobs.traffic.estimates import approx_hot_items, approx_unique_visitors
from millrace.jobs.traffic.funnel import purchase_funnel
from millrace.jobs.traffic.trending import (
    hot_items,
    hot_items_by_category,
    hot_items_stream,
    hot_pages,
    hot_pages_stream,
)
from millrace.jobs.traffic.views import (
    hourly_page_views,
    hourly_traffic_stream,
    hourly_unique_visitors,
    page_views,
    page_views_from_lines,
    page_views_running,
    unique_visitors,
    unique_visitors_running,
    visitor_sessions,
)

__all__ = [
    "approx_hot_items",
    "approx_unique_visitors",
    "hot_items",
    "hot_items_by_category",
    "hot_items_stream",
    "hot_pages",
    "hot_pages_stream",
    "hourly_page_views",
    "hourly_traffic_stream",
    "hourly_unique_visitors",
    "page_views",
    "page_views_from_lines",
    "page_views_running",
    "purchase_funnel",
    "unique_visitors",
    "unique_visitors_running",
    "visitor_sessions",
]
