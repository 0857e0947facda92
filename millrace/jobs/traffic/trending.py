"""Top-N rankings of the most viewed items and the most requested pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.functions.times import (
    HOUR,
    MILLIS_PER_SECOND,
    MINUTE,
    hour_start,
    window_index,
)
from millrace.jobs.traffic.views import is_page_view, read_page_views
from millrace.logs import ACCESS_LINES, USER_BEHAVIOR
from millrace.operators.lateness import with_watermark
from millrace.operators.ranking import top_n_per_group, top_n_per_window
from millrace.operators.sliding import SlidingWindows
from millrace.sinks.tables import publish_table
from millrace.sources.access_log import parse_access_log
from millrace.sources.delimited import is_ok
from millrace.sources.files import read_log
from millrace.storage import materialize
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions
from millrace.streaming.windows import emit_closed_window_rankings


def hot_items(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    size: int = HOUR,
    slide: int = 5 * MINUTE,
    top: int = 3,
) -> DataFrame:
    """Rank the most viewed items per sliding window (by default one hour, every five minutes), including late views."""
    windows = SlidingWindows(size, slide)
    spans = windows.spans(
        read_page_views(spark, source, "item_id", "ts"),
        ["item_id"],
        click_count=F.lit(1),
    )
    return publish_table(
        top_n_per_window(spans, windows, ["item_id"], "click_count", top),
        output,
        "hot_items",
    )


def hot_items_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    size: int = HOUR,
    slide: int = 5 * MINUTE,
    delay: int = 0,
    top: int = 3,
) -> DataFrame:
    """Rank the most viewed items per sliding window on a stream, emitting each ranking once when its window closes.

    All events advance the watermark, not just page views. A late view counts only in its windows that are still open.
    """
    job = StreamJob(spark, output, options)
    windows = SlidingWindows(size, slide)

    def emit_rankings(batch: MicroBatch) -> DataFrame:
        return emit_closed_window_rankings(
            batch, batch.rows, windows, delay, ["item_id"], "click_count", top
        )

    behavior = job.read(
        source, USER_BEHAVIOR, "seq", "item_id", "behavior", "ts"
    ).filter(all_not_null("ts"))
    events = behavior.select(
        "seq", "ts", F.when(is_page_view(), F.col("item_id")).alias("item_id")
    )
    return job.append_results(events, emit_rankings, "hot_items", flush=True)


def hot_items_by_category(
    spark: SparkSession, source: str, output: str | None = None, *, top: int = 3
) -> DataFrame:
    """Rank the most viewed items per category and hour, with their distinct viewer counts."""
    behavior = read_log(spark, source, USER_BEHAVIOR, *USER_BEHAVIOR.fields)
    counts = (
        behavior.filter(is_page_view() & all_not_null("item_id", "category_id", "ts"))
        .groupBy(hour_start("ts").alias("window_start"), "category_id", "item_id")
        .agg(
            F.count("*").alias("click_count"),
            F.count_distinct("user_id").alias("viewers"),
        )
    )
    ranked = top_n_per_group(
        counts, ["window_start", "category_id"], [F.desc("click_count"), "item_id"], top
    )
    report = ranked.select(
        "window_start", "category_id", "rank", "item_id", "click_count", "viewers"
    )
    return publish_table(report, output, "hot_items_by_category")


def hot_pages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    size: int = 10 * MINUTE,
    slide: int = 5,
    delay: int = MINUTE,
    top: int = 3,
    zone: str = "UTC",
) -> DataFrame:
    """Rank the most requested URLs in a raw access log per sliding window (by default ten minutes, every five seconds).

    The watermark allows `delay` seconds for out-of-order lines. Malformed lines are quarantined.
    """
    windows = SlidingWindows(size, slide)
    parsed = materialize(_parse_requests(read_log(spark, source, ACCESS_LINES), zone))
    publish_table(_get_malformed_lines(parsed), output, "quarantine")
    requests = with_watermark(
        _get_valid_requests(parsed), delay=delay, resolution=windows.resolution
    )
    spans = windows.spans(
        requests, ["url"], watermark="watermark", click_count=F.lit(1)
    )
    return publish_table(
        top_n_per_window(spans, windows, ["url"], "click_count", top),
        output,
        "hot_pages",
    )


def hot_pages_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    size: int = 10 * MINUTE,
    slide: int = 5,
    delay: int = MINUTE,
    top: int = 3,
    zone: str = "UTC",
) -> DataFrame:
    """Compute the `hot_pages` rankings on a streaming access log, emitting each once the watermark closes its window."""
    job = StreamJob(spark, output, options)
    windows = SlidingWindows(size, slide)
    quarantine = job.append_table("quarantine")

    def emit_rankings(batch: MicroBatch) -> DataFrame:
        parsed = batch.cache(batch.rows)
        quarantine.write(_get_malformed_lines(parsed), batch.number)
        return emit_closed_window_rankings(
            batch,
            _get_valid_requests(parsed),
            windows,
            delay,
            ["url"],
            "click_count",
            top,
        )

    lines = job.read(source, ACCESS_LINES, "seq", "line")
    return job.append_results(
        _parse_requests(lines, zone), emit_rankings, "hot_pages", flush=True
    )


def _parse_requests(lines: DataFrame, zone: str) -> DataFrame:
    ts_seconds = window_index("ts_ms", MILLIS_PER_SECOND)
    malformed_line = F.when(~is_ok(), F.col("line"))
    return parse_access_log(lines, zone).select(
        "seq", "status", ts_seconds.alias("ts"), "url", malformed_line.alias("line")
    )


def _get_valid_requests(parsed: DataFrame) -> DataFrame:
    return parsed.filter(is_ok()).select("seq", "ts", "url")


def _get_malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~is_ok()).select("seq", "line", "status")
