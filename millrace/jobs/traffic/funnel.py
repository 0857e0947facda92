"""Conversion funnel from page view to purchase."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.jobs.traffic.views import is_page_view
from millrace.logs import USER_BEHAVIOR
from millrace.plans.joins import lookup_join
from millrace.sinks.tables import publish_table
from millrace.sources.files import read_log
from millrace.storage import materialize

_VISITOR_KEYS = ("category_id", "user_id")


def purchase_funnel(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the visitors per category who view, then add to cart or favourites, and then buy.

    `viewers`, `interested` and `converted` count the visitors who reach each step in event-time order. `buyers`
    counts those who bought after viewing, with or without the middle step. No sort is needed: a visitor has
    converted if any cart or favourite event falls between their first view and their last purchase.
    """
    behavior = read_log(
        spark, source, USER_BEHAVIOR, *_VISITOR_KEYS, "behavior", "ts", "seq"
    )
    events = behavior.filter(all_not_null(*_VISITOR_KEYS, "ts"))
    event_order = F.struct("ts", "seq")
    is_interest_event = F.col("behavior").isin("cart", "fav")
    visitors = events.groupBy(*_VISITOR_KEYS).agg(
        F.min(F.when(is_page_view(), event_order)).alias("first_view"),
        F.max(F.when(is_interest_event, event_order)).alias("last_interest"),
        F.max(F.when(F.col("behavior") == "buy", event_order)).alias("last_purchase"),
    )
    viewers = materialize(visitors.filter(all_not_null("first_view")))

    buyers = viewers.filter("last_purchase > first_view")
    buyer_interest_events = lookup_join(
        events.filter(is_interest_event), buyers, _VISITOR_KEYS, "inner"
    )
    converted = (
        buyer_interest_events.filter(
            event_order.between(F.col("first_view"), F.col("last_purchase"))
        )
        .select(*_VISITOR_KEYS)
        .distinct()
    )
    by_category = viewers.unionByName(converted, allowMissingColumns=True).groupBy(
        "category_id"
    )
    counts = by_category.agg(
        F.count("first_view").alias("viewers"),
        F.count_if(F.col("last_interest") > F.col("first_view")).alias("interested"),
        F.count_if(~all_not_null("first_view")).alias("converted"),
        F.count_if(F.col("last_purchase") > F.col("first_view")).alias("buyers"),
    )
    return publish_table(counts, output, "funnel")
