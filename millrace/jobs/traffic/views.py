"""Page view, unique visitor and session metrics."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.functions.times import HOUR, MINUTE, hour_start
from millrace.logs import FEED_LINES, USER_BEHAVIOR
from millrace.operators.ordered import Running
from millrace.operators.records import flat_map_records
from millrace.operators.rolling import (
    with_running_aggregates,
    with_running_distinct_count,
)
from millrace.operators.sessions import with_session
from millrace.operators.windows import aggregate_time_windows
from millrace.sinks.tables import publish_table
from millrace.sources.files import filter_by_feed, read_log
from millrace.streaming.aggregates import merge_running_totals, count_and_mark_new
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions

PAGE_VIEW = "pv"
_BEHAVIOR_FIELD_INDEX = USER_BEHAVIOR.fields.index("behavior")


def is_page_view() -> Column:
    return F.col("behavior") == PAGE_VIEW


def read_page_views(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read the given columns of page view events, dropping rows where any of them is null."""
    behavior = read_log(spark, source, USER_BEHAVIOR, "behavior", *columns)
    return behavior.filter(is_page_view() & all_not_null("behavior", *columns)).drop(
        "behavior"
    )


def page_views(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the site's page views."""
    return publish_table(
        read_page_views(spark, source).agg(F.count("*").alias("page_views")),
        output,
        "page_views",
    )


def page_views_running(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the running total of page views after each view."""
    totals = with_running_aggregates(
        read_page_views(spark, source, "seq"), page_views=Running.count()
    )
    return publish_table(totals, output, "running_page_views")


def tally_line(line: str) -> Iterable[tuple[int, int]]:
    """Yield `(1, 0)` for a page view, `(0, 1)` for a line with too few fields, and nothing for any other line."""
    fields = line.split(",")
    if len(fields) <= _BEHAVIOR_FIELD_INDEX:
        yield 0, 1
    elif fields[_BEHAVIOR_FIELD_INDEX] == PAGE_VIEW:
        yield 1, 0


def page_views_from_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tally: Callable[[str], Iterable[tuple[int, int]]] = tally_line,
) -> DataFrame:
    """Count page views directly from raw lines by summing the records that `tally` emits."""
    lines = filter_by_feed(
        read_log(spark, source, FEED_LINES, "feed", "line"), "behavior"
    )
    line_counts = flat_map_records(
        lines,
        lambda record: tally(record.line),
        "page_views bigint, short_lines bigint",
    )
    totals = line_counts.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in line_counts.columns)
    )
    return publish_table(totals, output, "page_views")


def unique_visitors_running(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the running count of distinct visitors after each page view."""
    counts = with_running_distinct_count(
        read_page_views(spark, source, "seq", "user_id"), "user_id", "unique_visitors"
    )
    return publish_table(counts, output, "running_visitors")


def hourly_page_views(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count page views per hour of event time."""
    views = read_page_views(spark, source, "ts")
    counts = aggregate_time_windows(
        views, F.timestamp_seconds("ts"), HOUR, page_views=F.count("*")
    )
    return publish_table(counts, output, "hourly_page_views")


def hourly_unique_visitors(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the exact number of distinct visitors per hour of event time."""
    views = read_page_views(spark, source, "user_id", "ts")
    counts = aggregate_time_windows(
        views,
        F.timestamp_seconds("ts"),
        HOUR,
        unique_visitors=F.count_distinct("user_id"),
    )
    return publish_table(counts, output, "hourly_visitors")


def unique_visitors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
) -> DataFrame:
    """Maintain the all-time page view count and exact distinct visitor count on a stream."""
    job = StreamJob(spark, output, options)
    behavior = job.read(source, USER_BEHAVIOR, "user_id", "behavior")
    return _update_traffic_incrementally(
        job, behavior.filter(is_page_view()), [], "totals"
    )


def hourly_traffic_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
) -> DataFrame:
    """Maintain hourly page view and visitor counts on a stream. Late rows update hours already published."""
    job = StreamJob(spark, output, options)
    behavior = job.read(source, USER_BEHAVIOR, "user_id", "behavior", "ts")
    views = behavior.filter(is_page_view() & all_not_null("ts")).withColumn(
        "window_start", hour_start("ts")
    )
    return _update_traffic_incrementally(job, views, ["window_start"], "hourly_traffic")


def _update_traffic_incrementally(
    job: StreamJob, views: DataFrame, period_keys: Sequence[str], table_name: str
) -> DataFrame:
    """Upsert page view and distinct visitor counts per period.

    The state holds one row per period and visitor, plus one with a null `user_id` that counts the period's views.
    """
    traffic_table = job.upsert_table(table_name, period_keys)
    is_visitor = all_not_null("user_id")
    counter_keys = F.explode(F.array_distinct(F.array(F.lit(None), "user_id")))

    def process_batch(batch: MicroBatch) -> None:
        changes = batch.rows.select(
            *period_keys,
            F.when(~is_visitor, F.col("row_count")).alias("page_views"),
            (is_visitor & F.col("is_new")).cast("bigint").alias("unique_visitors"),
        )
        totals = merge_running_totals(
            traffic_table,
            changes,
            batch.number,
            F.coalesce(F.max("page_views"), F.lit(0)).alias("page_views"),
            F.coalesce(F.sum("unique_visitors"), F.lit(0)).alias("unique_visitors"),
        )
        traffic_table.write(totals, batch.number)

    job.run(
        count_and_mark_new(views.select(*period_keys, counter_keys.alias("user_id"))),
        process_batch,
        "update",
    )
    return traffic_table.read()


def visitor_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    gap: int = 30 * MINUTE,
) -> DataFrame:
    """Sessionize each visitor's events by inactivity gap, and count events, views and items viewed per session."""
    behavior = read_log(
        spark, source, USER_BEHAVIOR, "seq", "user_id", "item_id", "behavior", "ts"
    )
    events = behavior.filter(all_not_null("user_id", "ts")).withColumn(
        "is_view", is_page_view()
    )
    by_session = with_session(events, ["user_id"], "ts", gap).groupBy(
        "user_id", F.col("session_start").alias("first_ts")
    )
    summary = by_session.agg(
        F.max("ts").alias("last_ts"),
        F.count("*").alias("event_count"),
        F.count_if("is_view").alias("page_views"),
        F.count_distinct(F.when(F.col("is_view"), F.col("item_id"))).alias(
            "items_viewed"
        ),
    )
    return publish_table(summary, output, "visits")
