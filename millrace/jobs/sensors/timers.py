"""Event-time and processing-time timers registered by sensor readings."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs.sensors.readings import SENSOR_KEYS, read_readings, stream_readings
from millrace.operators.process import KeyedLogic, StateSummarizer
from millrace.operators.timers import arrival_timers, first_row_timers
from millrace.sinks.tables import publish_table
from millrace.streaming.clock import count_by_windows_and_timers, wait_for_watermark
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions
from millrace.streaming.timers import (
    TimerHandler,
    incremental_process_with_timers,
    fire_first_row_timers,
    fire_inactivity_timers,
    with_first_row_timers,
)
from millrace.streaming.windows import EventTime

_INITIAL_STATE = (None, None, [])


def timer_arrival(
    spark: SparkSession, source: str, output: str | None = None, *, delay: int = 5
) -> DataFrame:
    """Register a processing-time timer for a sensor `delay` seconds after each of its readings."""
    return publish_table(
        arrival_timers(
            read_readings(spark, source, "id", "arrival_ts"), SENSOR_KEYS, delay
        ),
        output,
        "timers",
    )


def timer_event(
    spark: SparkSession, source: str, output: str | None = None, *, delay: int = 5
) -> DataFrame:
    """Fire one timer per sensor once event time is more than `delay` seconds past its first reading."""
    return publish_table(
        first_row_timers(
            read_readings(spark, source, "seq", "id", "ts"), SENSOR_KEYS, delay
        ),
        output,
        "timers",
    )


def timer_event_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    delay: int = 5,
) -> DataFrame:
    """Run `timer_event` on a stream, emitting each sensor's timer in the micro-batch in which it fires."""
    job = StreamJob(spark, output, options)
    timers_df = with_first_row_timers(
        stream_readings(job, source, "seq", "id", "ts"), SENSOR_KEYS, delay
    )
    return job.append_results(
        timers_df, fire_first_row_timers, "timers", "update", flush=True
    )


def build_inactivity_logic(silence: int = 5) -> KeyedLogic:
    """Build keyed logic that resets a sensor's timer to `silence` seconds after its latest reading."""

    def reset_timer_if_newer(state: tuple, ts: int, seq: int) -> tuple:
        return (
            state
            if state[0] is not None and ts <= state[0]
            else (ts, seq, [ts + silence])
        )

    def summarize(key: tuple, readings: Iterator[tuple]) -> tuple:
        latest = _INITIAL_STATE
        for reading in readings:
            latest = reset_timer_if_newer(latest, reading.ts, reading.seq)
        return latest[:2], reading.seq, reading.watermark

    def apply_summary(state: tuple, summary: tuple) -> tuple:
        latest, last_seq, watermark = summary
        ts, seq, timers = reset_timer_if_newer(state, *latest)
        return (
            ts,
            seq,
            [timer for timer in timers if seq == last_seq or timer > watermark],
        )

    return KeyedLogic(
        lambda key, state, reading: (
            reset_timer_if_newer(state, reading.ts, reading.seq),
            [],
        ),
        _INITIAL_STATE,
        "latest_ts bigint, set_seq bigint, timers array<bigint>",
        "set_seq bigint, id string, deadline_ts bigint, at_end boolean",
        StateSummarizer(summarize, apply_summary),
    )


def report_silence(
    key: tuple, state: tuple, instant: int, at_end: bool
) -> tuple[tuple, list[tuple]]:
    return state, [(state[1], *key, instant, at_end)]


def sensor_silence_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    silence: int = 5,
    logic: KeyedLogic | None = None,
    on_timer: TimerHandler = report_silence,
) -> DataFrame:
    """Emit a streaming alert when a sensor is inactive for `silence` seconds of event time, tracked across all sensors.

    Custom `logic` and `on_timer` may register, cancel and handle timers; see `incremental_process_with_timers`.
    If neither is given, no readings are processed in Python.
    """
    is_default = logic is None and on_timer is report_silence
    job, logic = StreamJob(spark, output, options), logic or build_inactivity_logic(
        silence
    )
    state = job.keyed_rows(SENSOR_KEYS, None if is_default else logic.has_state())

    def process_batch(batch: MicroBatch) -> DataFrame:
        event_time = EventTime.of(batch, batch.rows)
        if is_default:
            return fire_inactivity_timers(event_time, state, silence)
        return incremental_process_with_timers(event_time, state, logic, on_timer)

    readings_df = stream_readings(job, source, "seq", "id", "ts", optional=["vc"])
    return job.append_results(readings_df, process_batch, "alerts", flush=True)


def live_clock_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    size: int = 5,
    gap: int = 3,
    delay: int = 5,
) -> DataFrame:
    """Count each sensor's readings in windows, sessions and timers based on wall-clock time.

    Results are emitted when they are due, even while the source is idle. A replay therefore keeps running
    after its last micro-batch until every reading has been reported for each `kind`. Draining or finishing a feed
    does not wait; results that are not yet due are emitted by the next run.
    """
    job = StreamJob(spark, output, options)
    results_df = count_by_windows_and_timers(
        stream_readings(job, source, "id"), SENSOR_KEYS, size, gap, delay
    )
    results_df = results_df.withColumnRenamed("row_count", "reading_count").withColumn(
        "emitted_at", F.current_timestamp()
    )

    def wait_for_results(query: StreamingQuery, is_last: bool) -> None:
        wait_for_watermark(query, max(size, gap, delay) if is_last else 0)

    return job.append_all(results_df, "clock_results", wait_for_results)
