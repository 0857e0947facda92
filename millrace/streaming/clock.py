"""Processing-time windows, sessions and timers.

Rows get the timestamp of their micro-batch. A heartbeat adds a timestamped row every second, so the
watermark tracks wall-clock time and Spark closes windows even while the source is idle.
"""

import time
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from millrace.operators.routing import union_all


def count_by_windows_and_timers(
    df: DataFrame, keys: Sequence[str], size: int, gap: int, delay: int
) -> DataFrame:
    """Count rows per key by window, session and timer, for the `append` output mode. Durations are in seconds.

    The `kind` is `window` for tumbling windows of `size`, `session` for sessions that close after `gap` of
    inactivity, and `timer` for timers that fire `delay` after a row arrives. Each result has the keys,
    `started_at`, `due_at` and `row_count`, and is emitted once processing time has passed `due_at`.
    """
    heartbeat_df = (
        df.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    )
    events_df = df.select(*keys, F.lit(1).alias("_rows"))
    combined_df = events_df.unionByName(
        heartbeat_df.select(F.lit(0).alias("_rows")), allowMissingColumns=True
    )
    timer_delay = F.lit(timedelta(seconds=delay))
    arrivals_df = combined_df.withColumn("_at", F.current_timestamp()).withWatermark(
        "_at", "0 seconds"
    )
    timers_df = combined_df.withColumn(
        "_at", F.current_timestamp() + timer_delay
    ).withWatermark("_at", f"{delay} seconds")

    def count_by_period(
        timestamped_df: DataFrame, period: Column, start: Column, end: Column
    ) -> DataFrame:
        counts_df = timestamped_df.groupBy(*keys, period).agg(
            F.sum("_rows").alias("row_count")
        )
        result_df = counts_df.select(
            *keys, start.alias("started_at"), end.alias("due_at"), "row_count"
        )
        return result_df.filter(F.col("row_count") > 0)

    window = F.window("_at", f"{size} seconds")
    session = F.session_window("_at", f"{gap} seconds")
    counts_by_kind = {
        "window": count_by_period(
            arrivals_df, window, F.col("window.start"), F.col("window.end")
        ),
        "session": count_by_period(
            arrivals_df,
            session,
            F.col("session_window.start"),
            F.col("session_window.end"),
        ),
        "timer": count_by_period(
            timers_df, F.col("_at"), F.col("_at") - timer_delay, F.col("_at")
        ),
    }
    return union_all(counts_by_kind, "kind")


def wait_for_watermark(query: StreamingQuery, seconds: int) -> None:
    """Block until a query with a heartbeat has ingested its input and its watermark is `seconds` past that time."""

    def poll_until(
        predicate: Callable[[StreamingQueryProgress], bool],
    ) -> StreamingQueryProgress:
        while query.isActive:
            if (progress := query.lastProgress) and predicate(progress):
                return progress
            time.sleep(0.05)
        raise query.exception() or RuntimeError(
            "the query was stopped before its results were due"
        )

    now = datetime.now().astimezone()
    ingested_at = datetime.fromisoformat(
        poll_until(lambda p: datetime.fromisoformat(p.timestamp) > now).timestamp
    )
    if seconds:
        due_at = ingested_at + timedelta(seconds=seconds)
        poll_until(
            lambda p: "watermark" in p.eventTime
            and datetime.fromisoformat(p.eventTime["watermark"]) > due_at
        )
