"""Event-time windows that are closed by a per-row watermark and flushed at end of input.

Spark's built-in watermark advances once per micro-batch, silently drops late rows and leaves the last windows open.
These operators give the same results regardless of micro-batch boundaries. Only open windows are kept in state.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.functions.times import window_end, window_start
from millrace.operators.lateness import (
    attach_watermark,
    compute_firing_deltas,
    is_late,
    accumulate_firings,
    compute_watermark_progress,
)
from millrace.operators.ranking import materialize_panes, top_n_per_window
from millrace.operators.sessions import to_partial_sessions, merge_partial_sessions
from millrace.operators.sliding import SlidingWindows, clip
from millrace.storage import Stored, materialize
from millrace.streaming.delivery import MicroBatch


@dataclass(frozen=True)
class EventTime:
    """A micro-batch's `rows`, each with its `watermark` on arrival, and the watermark `before` and `after` it."""

    delivery: MicroBatch
    rows: DataFrame
    time: str
    before: int | None
    after: int | None

    @classmethod
    def of(
        cls,
        batch: MicroBatch,
        df: DataFrame,
        delay: int = 0,
        resolution: int = 1,
        time: str = "ts",
        *,
        inputs: Sequence[Column | None] = (None,),
        moved_by: DataFrame | None = None,
    ) -> "EventTime":
        """Apply `with_watermark`, or `with_min_watermark` for multiple `inputs`, resuming from previous batches.

        Pass `moved_by` when the rows that advance the watermark are a superset of `df`.
        """
        starts = batch.values.get("watermarks", [None] * len(inputs))
        if batch.is_last:
            watermarked_df, ends = (
                df.withColumn("watermark", F.lit(None).cast("bigint")),
                starts,
            )
        else:
            source_df = df if moved_by is None else moved_by
            progress = [
                compute_watermark_progress(source_df, time, delay, cond, resolution)
                for cond in inputs
            ]
            watermarked_df = attach_watermark(df, progress, starts)
            ends = [
                max({start, p.latest} - {None}, default=None)
                for start, p in zip(starts, progress)
            ]
            batch.values["watermarks"] = ends
        return cls(
            batch,
            watermarked_df,
            time,
            *(None if None in wms else min(wms) for wms in (starts, ends)),
        )

    def had_reached(self, timestamp: Column) -> Column:
        """Check whether the watermark was at or past `timestamp` before this batch."""
        return F.lit(False) if self.before is None else timestamp <= self.before

    def has_reached(self, timestamp: Column) -> Column:
        """Check whether the watermark is at or past `timestamp` after this batch. Always true at end of input."""
        if self.delivery.is_last:
            return F.lit(True)
        return F.lit(False) if self.after is None else timestamp <= self.after


def emit_closed_window_rows(clock: EventTime, size: int) -> DataFrame:
    """Return the on-time rows of the tumbling windows that close in this micro-batch.

    Any batch window operator can then be applied to the result. Unlike `emit_closed_window_counts`, this buffers
    the raw rows of open windows in state.
    """
    on_time_df = clock.rows.filter(~is_late(size, clock.time)).drop("watermark")
    buffered_df = clock.delivery.cache(
        clock.delivery.with_recalled("open_rows", on_time_df)
    )
    is_closed = clock.has_reached(window_end(clock.time, size))
    clock.delivery.carry("open_rows", buffered_df.filter(~is_closed))
    return buffered_df.filter(is_closed)


def emit_closed_window_counts(
    clock: EventTime, size: int, keys: Sequence[str], grace: int = 0
) -> DataFrame:
    """Count rows in the tumbling windows that this micro-batch closes, or updates within their `grace` period.

    The result has the keys, `window_start` and the cumulative `row_count`.
    """
    batch = clock.delivery
    end = F.col("window_start") + size
    accepted_df = clock.rows.filter(~is_late(size, clock.time, grace)).select(
        *keys,
        window_start(clock.time, size).alias("window_start"),
        F.lit(1).alias("row_count"),
        F.lit(True).alias("_is_touched"),
    )
    grouped = batch.with_recalled("windows", accepted_df).groupBy(*keys, "window_start")
    counts_df = batch.cache(
        grouped.agg(
            F.sum("row_count").alias("row_count"),
            F.max("_is_touched").alias("_is_touched"),
        )
    )
    batch.carry(
        "windows", counts_df.filter(~clock.has_reached(end + grace)).drop("_is_touched")
    )
    fired_df = counts_df.filter(
        clock.has_reached(end) & (F.col("_is_touched") | ~clock.had_reached(end))
    )
    return fired_df.select(
        *keys, F.timestamp_seconds("window_start").alias("window_start"), "row_count"
    )


def emit_closed_window_partials(
    clock: EventTime,
    size: int,
    merge_partials: Callable[[DataFrame, DataFrame | None], DataFrame],
) -> DataFrame:
    """Return the partial aggregates of the tumbling windows that close in this micro-batch.

    `merge_partials(df, previous_df)` merges rows that have a `window_end` with the previous partial aggregates,
    if any. Only the partial aggregates of open windows are kept in state.
    """
    batch = clock.delivery
    end = F.timestamp_seconds(window_end(clock.time, size))
    on_time_df = (
        clock.rows.filter(~is_late(size, clock.time))
        .drop("watermark")
        .withColumn("window_end", end)
    )
    partials_df = batch.cache(merge_partials(on_time_df, batch.recall("partials")))
    is_closed = clock.has_reached(F.unix_seconds("window_end"))
    batch.carry("partials", partials_df.filter(~is_closed))
    return partials_df.filter(is_closed)


def emit_window_firings(
    clock: EventTime, size: int, grace: int, keys: Sequence[str]
) -> DataFrame:
    """Apply `compute_window_firings` incrementally, keeping one state row per window until `grace` expires."""
    batch = clock.delivery
    window_keys = (*keys, "window_start")
    end = F.unix_seconds("window_start") + size
    deltas = batch.with_recalled(
        "windows", compute_firing_deltas(clock.rows, size, grace, keys, clock.time)
    )
    # A restored window has a null `late_seq`, so it merges with on-time rows, which always precede its first firing.
    merged = deltas.groupBy(*window_keys, "late_seq").agg(
        F.max("firings").alias("firings"), F.sum("rows").alias("rows")
    )
    merged = materialize(merged)
    open_windows = merged.filter(~clock.has_reached(end + grace)).groupBy(*window_keys)
    batch.carry(
        "windows",
        open_windows.agg(
            F.sum("firings").alias("firings"), F.sum("rows").alias("rows")
        ),
    )
    fired_df = accumulate_firings(merged.filter(clock.has_reached(end)), keys)
    return fired_df.filter(all_not_null("late_seq") | ~clock.had_reached(end))


def emit_closed_window_spans(
    clock: EventTime, windows: SlidingWindows, keys: Sequence[str], count_col: str
) -> Stored:
    """Count each key's rows as `count_col` in the sliding windows that close in this micro-batch.

    The result is in the `materialize_panes` format. Rows with a null key are not counted.
    """
    batch = clock.delivery
    spans = windows.spans(
        clock.rows.filter(all_not_null(*keys)),
        keys,
        clock.time,
        "watermark",
        **{count_col: F.lit(1)},
    )
    panes = materialize_panes(batch.with_recalled("spans", spans), keys)
    if batch.is_last or clock.after is None:
        return panes
    first_open = windows.first_open(clock.after)
    batch.carry("spans", clip(panes.rows, first=first_open))
    return replace(panes, rows=clip(panes.rows, last=first_open - 1))


def emit_closed_window_rankings(
    batch: MicroBatch,
    df: DataFrame,
    windows: SlidingWindows,
    delay: int,
    keys: Sequence[str],
    count_col: str,
    limit: int,
) -> DataFrame:
    """Return the top keys by row count (`count_col`) for the sliding windows that close in this micro-batch.

    Rows with a null key advance the watermark but are not counted.
    """
    panes = emit_closed_window_spans(
        EventTime.of(batch, df, delay, windows.resolution), windows, keys, count_col
    )
    return top_n_per_window(panes, windows, keys, count_col, limit)


def emit_closed_sessions(
    batch: MicroBatch, keys: Sequence[str], time: Column, gap: int
) -> DataFrame:
    """Apply `sessionize` incrementally and return the closed sessions. Batches must arrive in event-time order."""
    _, now = batch.advance_clock(batch.rows, time)
    partial_sessions = batch.with_recalled(
        "sessions", to_partial_sessions(batch.rows, keys, time)
    )
    if batch.is_last:
        return partial_sessions
    sessions_df = batch.cache(merge_partial_sessions(partial_sessions, keys, gap))
    is_closed = F.col("last_time") + gap < F.lit(now)
    batch.carry("sessions", sessions_df.filter(~is_closed))
    return sessions_df.filter(is_closed)
