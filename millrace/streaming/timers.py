"""Event-time timers that fire on the exact row that advances event time past their deadline."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.operators.ordered import OrderedLog, Running
from millrace.operators.process import (
    STATE_COLUMN,
    KeyedLogic,
    StateSummarizer,
    resume_by_key,
)
from millrace.operators.timers import with_fired_seq
from millrace.plans.slices import LONG_MAX
from millrace.storage import materialize
from millrace.streaming.aggregates import aggregate_first_seen_keys
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.keyed import KeyedStateTable
from millrace.streaming.windows import EventTime

TimerHandler = Callable[[tuple, tuple, int, bool], tuple[tuple, Iterable[tuple]]]


def with_first_row_timers(
    stream: DataFrame,
    keys: Sequence[str],
    delay: int,
    time: str = "ts",
    order: str = "seq",
) -> DataFrame:
    """Union the stream's event times with one timer per first-seen key, for use in `update` output mode."""
    timers = aggregate_first_seen_keys(
        stream, keys, first_seq=F.min(order), deadline_ts=F.min_by(time, order) + delay
    )
    return timers.unionByName(stream.select(order, time), allowMissingColumns=True)


def fire_first_row_timers(
    delivery: MicroBatch, time: str = "ts", order: str = "seq"
) -> DataFrame:
    """Return the `first_row_timers` that fire in a micro-batch of `with_first_row_timers`.

    Only pending timers are kept in state.
    """

    def is_expired(clock: int | None) -> Column:
        return F.lit(False) if clock is None else F.col("deadline_ts") < clock

    batch_df = delivery.cache(delivery.rows)
    events_df = batch_df.filter(all_not_null(order)).select(order, time)
    before, after = delivery.advance_clock(events_df, time)
    pending_df = delivery.with_recalled(
        "timers", batch_df.filter(all_not_null("first_seq")).drop(order, time)
    )
    if delivery.is_last:
        return pending_df.withColumn("fired_seq", F.lit(None).cast("bigint"))
    delivery.carry("timers", pending_df.filter(~is_expired(after)))
    fired = with_fired_seq(pending_df.filter(is_expired(after)), events_df, time, order)
    return fired.withColumn(
        "fired_seq",
        F.when(is_expired(before), F.col("first_seq")).otherwise(F.col("fired_seq")),
    )


def fire_inactivity_timers(
    clock: EventTime, state: KeyedStateTable, timeout: int, order: str = "seq"
) -> DataFrame:
    """Return the inactivity timers that fire in this micro-batch.

    A key's latest row resets its timer to that row's event time plus `timeout`. The result has `set_seq`, the
    keys, `deadline_ts` and `at_end`. `state` holds each key's latest timer, and only pending timers are carried
    over to the next batch. All rows must have an event time.
    """
    batch, keys = clock.delivery, state.keys
    deadline = F.col("timer.deadline_ts")
    is_pending = F.col("timer.is_pending")

    def get_latest_timers(timers_df: DataFrame) -> DataFrame:
        return timers_df.groupBy(*keys).agg(F.max("timer").alias("timer"))

    # A key's active timer is its max struct: the latest deadline, with ties going to the earliest row.
    rank = F.bitwise_not(order).alias("rank")
    timer = F.struct(
        (F.col(clock.time) + timeout).alias("deadline_ts"),
        rank,
        F.lit(True).alias("is_pending"),
    )
    df = clock.rows.select(*keys, order, "watermark", timer.alias("timer"))
    if batch.is_last:
        fired = batch.with_recalled("timers", df.select(*keys, "timer"))
    else:
        if (state_df := state.recall(batch, batch.rows)) is not None:
            restored_timer = F.col("timer").withField(
                "is_pending", ~clock.had_reached(deadline)
            )
            df = df.unionByName(
                state_df.withColumn("timer", restored_timer), allowMissingColumns=True
            )
        lag_df = (
            OrderedLog.of(materialize(df), keys, [order])
            .with_earlier(replaced=Running.max(F.col("timer")))
            .rows
        )
        resets_df = materialize(
            lag_df.filter(F.isnull("replaced") | (F.col("timer") > F.col("replaced")))
        )
        state.save(batch, get_latest_timers(resets_df))
        pending_df = materialize(
            get_latest_timers(batch.with_recalled("timers", resets_df)).filter(
                is_pending
            )
        )
        batch.carry("timers", pending_df.filter(~clock.has_reached(deadline)))
        replaced_df = resets_df.select(
            *keys, F.col("replaced").alias("timer"), "watermark"
        )
        fired_before_reset = replaced_df.filter(
            is_pending & (deadline <= F.col("watermark"))
        ).drop("watermark")
        fired = fired_before_reset.union(pending_df.filter(clock.has_reached(deadline)))
    set_seq = F.bitwise_not("timer.rank").alias("set_seq")
    return fired.select(set_seq, *keys, deadline, F.lit(batch.is_last).alias("at_end"))


def incremental_process_with_timers(
    clock: EventTime,
    state: KeyedStateTable,
    logic: KeyedLogic,
    on_timer: TimerHandler,
    order: str = "seq",
) -> DataFrame:
    """Return the rows that `logic` and its timers emit for this micro-batch. All rows must have an event time.

    The last field of the logic's state is `timers`, a list of timestamps: add one to register a timer, and remove
    it to cancel the timer. Once any key's row advances the watermark to a timer, the timer is cleared and
    `on_timer(key, state, timestamp, at_end)` returns the new state and output rows. Timers still pending at end
    of input also fire. A `StateSummarizer` must account for the timers that its records trigger.

    A key observes the watermark through its next row and through a heartbeat record at the end of the batch. Only
    keys with input rows or a due timer get a heartbeat, so an idle key costs nothing until its timer is due.
    """
    batch = clock.delivery
    keys = state.keys
    is_due = clock.has_reached(F.col("_due"))
    empty_deadlines = batch.rows.limit(0).select(
        *keys, F.lit(None).cast("bigint").alias("_due")
    )
    deadlines = batch.with_recalled("alarms", empty_deadlines)
    active_keys = (
        batch.rows.select(*keys).union(deadlines.filter(is_due).drop("_due")).distinct()
    )
    heartbeats = active_keys.withColumns(
        {order: F.lit(LONG_MAX), "watermark": F.lit(clock.after).cast("bigint")}
    )
    records = materialize(clock.rows.unionByName(heartbeats, allowMissingColumns=True))

    logic_with_timers = _firing_timers(logic, on_timer, clock.time, batch.is_last)
    result = resume_by_key(
        records, keys, logic_with_timers, state.recall(batch, records), [order]
    )
    batch.cache(result.rows)
    state.save(batch, result.states)
    earliest = result.states.select(
        *keys, F.array_min(f"{STATE_COLUMN}.timers").alias("_due")
    ).filter(all_not_null("_due"))
    batch.carry(
        "alarms",
        deadlines.filter(~is_due)
        .union(earliest)
        .groupBy(*keys)
        .agg(F.min("_due").alias("_due")),
    )
    return result.emitted


def _firing_timers(
    logic: KeyedLogic, on_timer: TimerHandler, time: str, at_end: bool
) -> KeyedLogic:
    """Wrap `logic` to fire due timers before each record. A record with a null event time is a heartbeat."""

    def is_event(record: tuple) -> bool:
        return getattr(record, time) is not None

    def handle(key: tuple, state: tuple, record: tuple) -> tuple[tuple, list[tuple]]:
        output_rows = []
        now = max(state[-1], default=None) if at_end else record.watermark
        while state[-1] and now is not None and (due_ts := min(state[-1])) <= now:
            state, rows = on_timer(
                key,
                (*state[:-1], [ts for ts in state[-1] if ts != due_ts]),
                due_ts,
                at_end,
            )
            output_rows += rows
        if is_event(record):
            state, rows = logic.handle(key, state, record)
            output_rows += rows
        return state, output_rows

    def summarize(key: tuple, records: Iterator[tuple]) -> list:
        events = filter(is_event, records)
        return (
            []
            if (first := next(events, None)) is None
            else [logic.shortcut.summarize(key, chain([first], events))]
        )

    def advance(state: tuple, summaries: list) -> tuple:
        return logic.shortcut.advance(state, *summaries) if summaries else state

    return replace(
        logic,
        handle=handle,
        shortcut=logic.shortcut and StateSummarizer(summarize, advance),
    )
