"""Alerts for continuously rising water levels.

A reading at or above the sensor's last level (initially 0) sets a deadline unless one is pending. A lower
reading cancels it. When event time reaches the deadline, an alert fires and the deadline is cleared. Each
alert therefore determines where the next can start, so a sensor's readings must be processed sequentially.
Only runs of readings that can trigger an alert are sent to Python for this.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import reduce
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.jobs.sensors.readings import (
    READING_COLUMNS,
    SENSOR_KEYS,
    read_readings,
    stream_readings,
)
from millrace.operators.lateness import compute_watermark_progress
from millrace.operators.process import (
    STATE_COLUMN,
    Handler,
    KeyedLogic,
    StateSummarizer,
    resume_by_key,
)
from millrace.sinks.tables import publish_table
from millrace.storage import materialize
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions
from millrace.streaming.ordered import incremental_process

_ALERT_STATE_SCHEMA = "level int, start_seq bigint, deadline bigint"
_INITIAL_STATE = (0, None, None)
_FALLS, _NO_DEADLINE = "falls", "no deadline"
_ALERT_SCHEMA = "start_seq bigint, id string, alert_ts bigint"


def _build_candidate_filter(time_col: str, duration: int) -> Callable:
    """Build a pre-filter that removes rising runs that cannot trigger an alert.

    A run and the level drop that ends it are removed unless `time_col` reaches the deadline during the run.
    The remaining readings get a `previous` level column, since the handler no longer sees every reading.
    """

    def filter_candidates(
        readings: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        ordered_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        is_drop = F.col("vc") < F.col("previous")
        runs = readings.withColumns(
            {
                "previous": F.lag("vc").over(ordered_window),
                "_next": F.lead("vc").over(ordered_window),
            }
        )
        runs = runs.withColumn(
            "_rise",
            F.count_if(is_drop).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        run_window = Window.partitionBy(*partition_cols, "_rise")
        deadline = F.min(F.when(~is_drop, F.col("ts"))).over(run_window) + duration
        # Always keep the first and last runs, since they may continue in other tasks or micro-batches.
        is_boundary_run = (F.col("_rise") == 0) | F.max(F.isnull("_next")).over(
            run_window
        )
        is_candidate = is_boundary_run | (deadline <= F.max(time_col).over(run_window))
        return (
            runs.withColumn("_matters", is_candidate)
            .filter("_matters")
            .drop("_next", "_rise", "_matters")
        )

    return filter_candidates


def _is_level_drop(reading: tuple, last_level: int) -> bool:
    return reading.vc < (last_level if reading.previous is None else reading.previous)


def _update_alert_state(state: tuple, reading: tuple, duration: int) -> tuple:
    level, start_seq, deadline = state
    if _is_level_drop(reading, level):
        return reading.vc, None, None
    if deadline is None:
        return reading.vc, reading.seq, reading.ts + duration
    return reading.vc, start_seq, deadline


def _merge_tracks(state_case_pairs: list[tuple[tuple, list]]) -> dict[tuple, list]:
    cases_by_state = {}
    for state, cases in state_case_pairs:
        if state in cases_by_state:
            cases_by_state[state] += cases
        else:
            cases_by_state[state] = cases
    return cases_by_state


def _build_state_summarizer(
    handler: Handler, get_time: Callable[[tuple], int | None]
) -> StateSummarizer:
    """Build a summarizer that maps each possible starting case of a sequence of readings to its final state.

    The cases are a level drop at the first reading, no pending deadline, and a deadline expiring at each new
    maximum of `get_time`. Cases that reach the same state are merged, and all converge after a level drop.
    """

    def summarize(key: tuple, readings: Iterator[tuple]) -> tuple:
        def apply_reading(state: tuple, reading: tuple) -> tuple:
            return handler(key, state, reading)[0]

        first_level, last_level, cases_by_state, max_ts = None, None, {}, -math.inf
        for reading in readings:
            idle_state = (reading.vc, None, None)
            current_ts = get_time(reading)
            next_states = [
                (apply_reading(state, reading), cases)
                for state, cases in cases_by_state.items()
            ]
            if first_level is None:
                first_level = reading.vc
                next_states += [
                    (idle_state, [_FALLS]),
                    (apply_reading(idle_state, reading), [_NO_DEADLINE]),
                ]
            elif _is_level_drop(reading, last_level):
                return (
                    first_level,
                    None,
                    dict.fromkeys(
                        [_FALLS, _NO_DEADLINE, math.inf],
                        reduce(apply_reading, readings, idle_state),
                    ),
                )
            if current_ts is not None and current_ts > max_ts:
                max_ts = current_ts
                next_states.append(
                    (
                        apply_reading((reading.vc, None, current_ts), reading),
                        [current_ts],
                    )
                )
            cases_by_state, last_level = _merge_tracks(next_states), reading.vc
        return (
            first_level,
            last_level,
            {case: state for state, cases in cases_by_state.items() for case in cases},
        )

    def advance(state: tuple, summary: tuple) -> tuple:
        (level, start_seq, deadline), (first_level, last_level, final_states) = (
            state,
            summary,
        )
        if first_level < level or deadline is None:
            return final_states[_FALLS if first_level < level else _NO_DEADLINE]
        expiry_times = [
            case
            for case in final_states
            if case not in (_FALLS, _NO_DEADLINE) and case >= deadline
        ]
        return (
            final_states[min(expiry_times)]
            if expiry_times
            else (last_level, start_seq, deadline)
        )

    return StateSummarizer(summarize, advance)


def _build_alert_logic(
    handler: Handler, output_schema: str, time_col: str, duration: int
) -> KeyedLogic:
    summarizer = _build_state_summarizer(handler, attrgetter(time_col))
    return KeyedLogic(
        handler,
        _INITIAL_STATE,
        _ALERT_STATE_SCHEMA,
        output_schema,
        summarizer,
        thin_out=_build_candidate_filter(time_col, duration),
    )


def build_watermark_alert_logic(duration: int) -> KeyedLogic:
    """Build alert logic that fires deadlines on the global `watermark`, checked at each sensor's next reading."""

    def handle_reading(
        key: tuple, state: tuple, reading: tuple
    ) -> tuple[tuple, list[tuple]]:
        level, start_seq, deadline = state
        if deadline is not None and deadline <= reading.watermark:
            return _update_alert_state((level, None, None), reading, duration), [
                (start_seq, *key, deadline)
            ]
        return _update_alert_state(state, reading, duration), []

    return _build_alert_logic(handle_reading, _ALERT_SCHEMA, "watermark", duration)


def build_sensor_time_alert_logic(duration: int) -> KeyedLogic:
    """Build alert logic that fires deadlines on each sensor's own event time."""

    def handle_reading(
        key: tuple, state: tuple, reading: tuple
    ) -> tuple[tuple, list[tuple]]:
        level, start_seq, deadline = state = _update_alert_state(
            state, reading, duration
        )
        if deadline is not None and deadline <= reading.ts:
            return (level, None, None), [(start_seq, *key, deadline, reading.seq)]
        return state, []

    return _build_alert_logic(
        handle_reading, f"{_ALERT_SCHEMA}, fired_seq bigint", "ts", duration
    )


def rising_level_alert(
    spark: SparkSession, source: str, output: str | None = None, *, duration: int = 5
) -> DataFrame:
    """Alert when a sensor's level has not dropped for `duration` seconds, measured by the global watermark.

    Deadlines still pending at the end of the log also fire, flagged with `at_end`.
    """
    readings = read_readings(spark, source, "seq", *READING_COLUMNS)
    progress = compute_watermark_progress(readings)
    watermarked = progress.attach(readings, "watermark")
    result = resume_by_key(
        watermarked,
        SENSOR_KEYS,
        build_watermark_alert_logic(duration),
        states=None,
        outline=readings,
    )
    result = replace(result, rows=materialize(result.rows))
    pending = result.states.select(
        f"{STATE_COLUMN}.start_seq",
        "id",
        F.col(f"{STATE_COLUMN}.deadline").alias("alert_ts"),
    ).dropna()
    final_alerts = pending.withColumn(
        "at_end", F.col("alert_ts") > F.lit(progress.latest)
    )
    return publish_table(
        result.emitted.withColumn("at_end", F.lit(False)).union(final_alerts),
        output,
        "alerts",
    )


def rising_level_alert_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    duration: int = 5,
) -> DataFrame:
    """Stream rising-level alerts using per-sensor event time, so other sensors cannot time out a lagging one."""
    job = StreamJob(spark, output, options)
    logic = build_sensor_time_alert_logic(duration)
    readings = stream_readings(job, source, "seq", *READING_COLUMNS)
    state = job.keyed_rows(SENSOR_KEYS, logic.has_state())
    return job.append_results(
        readings, lambda batch: incremental_process(batch, state, logic), "alerts"
    )
