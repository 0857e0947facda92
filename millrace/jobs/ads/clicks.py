"""Ad click counts and rankings by province."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.functions.times import HOUR, MINUTE
from millrace.jobs.ads.cap import DAILY_CAP, mark_blocked, read_clicks
from millrace.logs import AD_CLICKS
from millrace.operators.ranking import top_n_per_window
from millrace.operators.sliding import SlidingWindows
from millrace.sinks.tables import publish_table
from millrace.sources.files import read_log
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions
from millrace.streaming.windows import emit_closed_window_rankings

_PLACEMENT_KEYS = ("province", "ad_id")


def ad_clicks_by_province(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count clicks per province and ad. A null province or ad forms its own group."""
    clicks = read_log(spark, source, AD_CLICKS, *_PLACEMENT_KEYS)
    return publish_table(
        clicks.groupBy(*_PLACEMENT_KEYS).agg(F.count("*").alias("click_count")),
        output,
        "click_counts",
    )


def top_ads(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    size: int = HOUR,
    slide: int = 5 * MINUTE,
    top: int = 3,
) -> DataFrame:
    """Rank the most-clicked (province, ad) pairs in one-hour windows that slide every five minutes."""
    windows = SlidingWindows(size, slide)
    clicks = read_log(spark, source, AD_CLICKS, *_PLACEMENT_KEYS, "ts").filter(
        all_not_null(*_PLACEMENT_KEYS, "ts")
    )
    spans = windows.spans(clicks, _PLACEMENT_KEYS, click_count=F.lit(1))
    return publish_table(
        top_n_per_window(spans, windows, _PLACEMENT_KEYS, "click_count", top),
        output,
        "top_ads",
    )


def top_ads_stream(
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
    """Rank the most-clicked (province, ad) pairs in a stream, emitting one final ranking per window.

    A late click is only included in windows that are still open.
    """
    job = StreamJob(spark, output, options)
    windows = SlidingWindows(size, slide)

    def rank_ads(batch: MicroBatch) -> DataFrame:
        return emit_closed_window_rankings(
            batch, batch.rows, windows, delay, _PLACEMENT_KEYS, "click_count", top
        )

    clicks = job.read(source, AD_CLICKS, "seq", *_PLACEMENT_KEYS, "ts").filter(
        all_not_null("ts")
    )
    return job.append_results(clicks, rank_ads, "top_ads", flush=True)


def top_ads_after_cap(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cap: int = DAILY_CAP,
    size: int = HOUR,
    slide: int = 5 * MINUTE,
    top: int = 3,
) -> DataFrame:
    """Rank (province, ad) pairs by clicks within the daily cap, and report the number of blocked clicks."""
    windows = SlidingWindows(size, slide)
    is_blocked = F.col("is_blocked")
    clicks = mark_blocked(read_clicks(spark, source, "seq", "province"), cap).filter(
        all_not_null("province")
    )
    spans = windows.spans(
        clicks, _PLACEMENT_KEYS, click_count=~is_blocked, blocked_count=is_blocked
    )
    return publish_table(
        top_n_per_window(spans, windows, _PLACEMENT_KEYS, "click_count", top),
        output,
        "top_ads",
    )
