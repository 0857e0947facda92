"""Click fraud filtering with a daily cap on clicks per user and ad.

Clicks count toward the cap in arrival order and are assigned to the UTC day of their event time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.functions.times import HOUR, MINUTE, next_midnight, utc_day
from millrace.logs import AD_CLICKS
from millrace.operators.ranking import first_n_by_arrival
from millrace.operators.sliding import SlidingWindows
from millrace.plans.joins import lookup_join
from millrace.sinks.tables import publish_table
from millrace.sources.files import read_log
from millrace.storage import materialize
from millrace.streaming.aggregates import take_through_first_excess, with_totals_above
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions
from millrace.streaming.windows import EventTime, emit_closed_window_spans

DAILY_CAP = 100
CAP_KEYS = ("user_id", "ad_id", "click_day")
_REQUIRED_COLUMNS = ("user_id", "ad_id", "ts")


def with_click_day(clicks: DataFrame) -> DataFrame:
    """Drop clicks with a null user, ad or timestamp, and add `click_day`."""
    return clicks.filter(all_not_null(*_REQUIRED_COLUMNS)).withColumn(
        "click_day", utc_day("ts")
    )


def read_clicks(spark: SparkSession, source: str, *extra_columns: str) -> DataFrame:
    return with_click_day(
        read_log(spark, source, AD_CLICKS, *_REQUIRED_COLUMNS, *extra_columns)
    )


def mark_blocked(clicks: DataFrame, cap: int) -> DataFrame:
    """Add `is_blocked`. Finds only the first excess click per user, ad and day, to avoid ranking every click."""
    first_excess = first_n_by_arrival(
        clicks.select(*CAP_KEYS, "seq"), CAP_KEYS, cap + 1
    ).filter(F.col("arrival_no") > cap)
    joined = lookup_join(
        clicks,
        first_excess.select(*CAP_KEYS, F.col("seq").alias("blocked_from")),
        CAP_KEYS,
    )
    is_blocked = F.coalesce(F.col("seq") >= F.col("blocked_from"), F.lit(False))
    return joined.withColumn("is_blocked", is_blocked).drop("blocked_from")


def _to_alerts(first_excess: DataFrame) -> DataFrame:
    return first_excess.select(
        *CAP_KEYS, "seq", "ts", next_midnight("ts").alias("resets_at")
    )


def click_cap_filter(
    spark: SparkSession, source: str, output: str | None = None, *, cap: int = DAILY_CAP
) -> DataFrame:
    """Keep only the first `cap` clicks per user, ad and day."""
    allowed_clicks = first_n_by_arrival(
        read_clicks(spark, source, "seq", "province", "city"), CAP_KEYS, cap
    )
    return publish_table(
        allowed_clicks.select(*AD_CLICKS.types), output, "passed_clicks"
    )


def capped_click_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cap: int = DAILY_CAP,
    size: int = HOUR,
    slide: int = 5 * MINUTE,
) -> DataFrame:
    """Blacklist users over the daily cap, and count allowed clicks per user and ad in one-hour sliding windows."""
    clicks = first_n_by_arrival(read_clicks(spark, source, "seq"), CAP_KEYS, cap + 1)
    is_excess = F.col("arrival_no") > cap
    if output is not None:
        clicks = materialize(clicks)
        publish_table(_to_alerts(clicks.filter(is_excess)), output, "blacklist")
    windows = SlidingWindows(size, slide)
    keys = ("user_id", "ad_id")
    counts = windows.totals(
        windows.spans(clicks.filter(~is_excess), keys, click_count=F.lit(1)), keys
    )
    return publish_table(counts, output, "click_counts")


def click_cap_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    cap: int = DAILY_CAP,
) -> DataFrame:
    """Emit one streaming alert for the first click that exceeds a user's daily cap on an ad."""
    job = StreamJob(spark, output, options)

    def build_alerts(batch: MicroBatch) -> DataFrame:
        return _to_alerts(
            take_through_first_excess(batch.cache(batch.rows), CAP_KEYS, cap).filter(
                "is_excess"
            )
        )

    clicks = with_click_day(job.read(source, AD_CLICKS, "seq", *_REQUIRED_COLUMNS))
    return job.append_results(
        with_totals_above(clicks, CAP_KEYS, cap), build_alerts, "alerts", "update"
    )


def click_cap_filter_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    cap: int = DAILY_CAP,
) -> DataFrame:
    """Filter a stream to the clicks within the daily cap, writing alerts to a side output."""
    job = StreamJob(spark, output, options)
    alerts_table = job.append_table("alerts")

    def apply_cap(batch: MicroBatch) -> DataFrame:
        clicks = batch.cache(
            take_through_first_excess(batch.cache(batch.rows), CAP_KEYS, cap)
        )
        alerts_table.write(_to_alerts(clicks.filter("is_excess")), batch.number)
        return clicks.filter(~F.col("is_excess")).select(*AD_CLICKS.types)

    stream = with_click_day(job.read(source, AD_CLICKS, *AD_CLICKS.types))
    return job.append_results(
        with_totals_above(stream, CAP_KEYS, cap), apply_cap, "passed_clicks", "update"
    )


def capped_click_windows_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    cap: int = DAILY_CAP,
    size: int = HOUR,
    slide: int = 5 * MINUTE,
    delay: int = 0,
) -> DataFrame:
    """Cap a click stream, blacklist users over the cap, and emit final counts once per one-hour sliding window.

    Every row with a timestamp advances the watermark, even if it is blocked or incomplete. A late click counts
    toward the cap, but is only included in windows that are still open.
    """
    job = StreamJob(spark, output, options)
    windows = SlidingWindows(size, slide)
    keys = ("user_id", "ad_id")
    blacklist_table = job.append_table("blacklist")

    def count_clicks(batch: MicroBatch) -> DataFrame:
        batch_df = batch.cache(batch.rows)
        clicks = batch.cache(
            take_through_first_excess(
                batch_df.filter(all_not_null(*CAP_KEYS)), CAP_KEYS, cap
            )
        )
        blacklist_table.write(_to_alerts(clicks.filter("is_excess")), batch.number)
        event_time = EventTime.of(
            batch,
            clicks.filter(~F.col("is_excess")),
            delay,
            windows.resolution,
            moved_by=batch_df,
        )
        return windows.totals(
            emit_closed_window_spans(event_time, windows, keys, "click_count").rows,
            keys,
        )

    stream = (
        job.read(source, AD_CLICKS, "seq", *_REQUIRED_COLUMNS)
        .filter(all_not_null("ts"))
        .withColumn("click_day", utc_day("ts"))
    )
    return job.append_results(
        with_totals_above(stream, CAP_KEYS, cap),
        count_clicks,
        "click_counts",
        "update",
        flush=True,
    )
