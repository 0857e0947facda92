"""Approximate traffic metrics from mergeable sketches. Memory and shuffle size per hour do not grow with the log."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import DAY, HOUR, hour_start, window_start
from millrace.jobs.traffic.views import read_page_views
from millrace.sinks.tables import publish_table

_GRAINS = {"hour": HOUR, "day": DAY}


def approx_unique_visitors(
    spark: SparkSession, source: str, output: str | None = None, *, precision: int = 14
) -> DataFrame:
    """Estimate distinct visitors per hour and per day.

    Each hourly HyperLogLog sketch has `2 ** precision` registers, for a standard error of 0.8% by default.
    Daily estimates merge the hourly sketches, so the log is read only once.
    """
    hourly_sketches = (
        read_page_views(spark, source, "user_id", "ts")
        .groupBy(window_start("ts", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("views"),
            F.hll_sketch_agg("user_id", precision).alias("visitors"),
        )
    )
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            F.timestamp_seconds(window_start("hour", size)).alias("period_start"),
        )
        for grain, size in _GRAINS.items()
    )
    estimates = (
        hourly_sketches.select("views", "visitors", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("views").alias("page_views"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias(
                "visitors_estimate"
            ),
        )
    )
    return publish_table(estimates, output, "visitor_estimates")


def approx_hot_items(
    spark: SparkSession, source: str, output: str | None = None, *, share: float = 0.01
) -> DataFrame:
    """Find every item with at least `share` of an hour's page views, and none with less than half of that.

    A frequent-items sketch that tracks k items has an error below 4 / k of the hour's views. The sketch is sized
    to keep that error below a quarter of `share`, and the threshold is set at three quarters of `share`.
    """
    max_items_tracked = math.ceil(16 / share)
    num_candidates = math.ceil(2 / share)
    sketch = F.call_function(
        "approx_top_k",
        F.col("item_id"),
        F.lit(num_candidates),
        F.lit(max_items_tracked),
    )
    hourly_top_items = (
        read_page_views(spark, source, "item_id", "ts")
        .groupBy(hour_start("ts").alias("window_start"))
        .agg(F.count("*").alias("hour_views"), sketch.alias("items"))
    )
    items = hourly_top_items.select(
        "window_start",
        "hour_views",
        F.inline("items").alias("item_id", "views_estimate"),
    )
    frequent_items = items.filter(
        F.col("views_estimate") >= 0.75 * share * F.col("hour_views")
    )
    return publish_table(
        frequent_items.select(
            "window_start", "item_id", "hour_views", "views_estimate"
        ),
        output,
        "frequent_items",
    )
