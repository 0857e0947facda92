"""Time, count and session windows over sensor readings. Batch jobs never treat a reading as late."""

from collections.abc import Iterable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import window_end, window_start
from millrace.jobs.sensors.readings import SENSOR_KEYS, read_readings, stream_readings
from millrace.operators.reduce import (
    Aggregate,
    Combine,
    Fields,
    accumulate_by_key,
    aggregate_by_key,
    reduce_by_key,
    finalize_accumulators,
)
from millrace.operators.sessions import sessionize
from millrace.operators.windows import (
    WindowFunction,
    process_windows,
    aggregate_time_windows,
    tumbling_count_windows,
)
from millrace.sinks.tables import publish_table
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions
from millrace.streaming.ordered import incremental_count_windows
from millrace.streaming.windows import (
    EventTime,
    emit_closed_window_partials,
    emit_closed_window_rows,
)


def tumbling_event(
    spark: SparkSession, source: str, output: str | None = None, *, size: int = 5
) -> DataFrame:
    """Count each sensor's readings in tumbling event-time windows."""
    return sliding_event(spark, source, output, size=size, slide=size)


def sliding_event(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    size: int = 10,
    slide: int = 3,
) -> DataFrame:
    """Count each sensor's readings in sliding event-time windows."""
    readings_df = read_readings(spark, source, "id", "ts")
    counts_df = aggregate_time_windows(
        readings_df,
        F.timestamp_seconds("ts"),
        size,
        slide,
        SENSOR_KEYS,
        reading_count=F.count("*"),
    )
    return publish_table(counts_df, output, "reading_counts")


def tumbling_arrival(
    spark: SparkSession, source: str, output: str | None = None, *, size: int = 5
) -> DataFrame:
    """Count each sensor's readings in tumbling processing-time windows."""
    readings_df = read_readings(spark, source, "id", "arrival_ts")
    counts_df = aggregate_time_windows(
        readings_df,
        F.col("arrival_ts"),
        size,
        keys=SENSOR_KEYS,
        reading_count=F.count("*"),
    )
    return publish_table(counts_df, output, "reading_counts")


def window_all_time(
    spark: SparkSession, source: str, output: str | None = None, *, size: int = 5
) -> DataFrame:
    """Count readings and sum levels across all sensors in tumbling event-time windows."""
    readings_df = read_readings(spark, source, "ts", optional=["vc"])
    totals_df = aggregate_time_windows(
        readings_df,
        F.timestamp_seconds("ts"),
        size,
        reading_count=F.count("*"),
        level_sum=F.sum("vc"),
    )
    return publish_table(totals_df, output, "level_sums")


def session_event(
    spark: SparkSession, source: str, output: str | None = None, *, gap: int = 3
) -> DataFrame:
    """Group each sensor's readings into event-time sessions that end after `gap` seconds of inactivity."""
    sessions_df = sessionize(
        read_readings(spark, source, "id", "ts"), SENSOR_KEYS, F.col("ts"), gap
    ).select(
        "id",
        F.timestamp_seconds("first_time").alias("session_start"),
        F.timestamp_seconds(F.col("last_time") + gap).alias("session_end"),
        F.col("row_count").alias("reading_count"),
    )
    return publish_table(sessions_df, output, "sessions")


def _sum_count_windows(
    readings: DataFrame, size: int, keys: tuple[str, ...]
) -> DataFrame:
    return tumbling_count_windows(
        readings,
        size,
        keys,
        first_seq=F.min("seq"),
        last_seq=F.max("seq"),
        level_sum=F.sum("vc"),
    )


def count_tumbling(
    spark: SparkSession, source: str, output: str | None = None, *, size: int = 3
) -> DataFrame:
    """Sum each sensor's levels in tumbling count windows of `size` readings."""
    sums_df = _sum_count_windows(
        read_readings(spark, source, "seq", "id", "vc"), size, SENSOR_KEYS
    )
    return publish_table(sums_df, output, "level_sums")


def window_all_count(
    spark: SparkSession, source: str, output: str | None = None, *, size: int = 3
) -> DataFrame:
    """Sum levels across all sensors in tumbling count windows of `size` readings."""
    return publish_table(
        _sum_count_windows(read_readings(spark, source, "seq", "vc"), size, ()),
        output,
        "level_sums",
    )


def count_sliding(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    size: int = 3,
    slide: int = 2,
) -> DataFrame:
    """Sum each sensor's last `size` levels every `slide` readings, using sliding count windows on a stream."""
    job = StreamJob(spark, output, options)
    state = job.keyed_rows(SENSOR_KEYS)

    def process_batch(batch: MicroBatch) -> DataFrame:
        return incremental_count_windows(batch, state, "vc", size, slide).select(
            "seq",
            "id",
            F.size("contents").cast("bigint").alias("reading_count"),
            F.aggregate(
                "contents", F.lit(0).cast("bigint"), lambda acc, level: acc + level
            ).alias("level_sum"),
        )

    return job.append_results(
        stream_readings(job, source, "seq", "id", "vc"), process_batch, "level_sums"
    )


def add_levels(a: pd.DataFrame, b: pd.DataFrame) -> Fields:
    return {"level_sum": a.level_sum + b.level_sum}


def window_reduce(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    size: int = 10,
    combine: Combine = add_levels,
) -> DataFrame:
    """Reduce each sensor's levels pairwise per window with `combine`; the default sums them."""
    levels_df = read_readings(spark, source, "id", "ts", "vc").select(
        "id",
        F.timestamp_seconds(window_start("ts", size)).alias("window_start"),
        F.col("vc").cast("bigint").alias("level_sum"),
    )
    return publish_table(
        reduce_by_key(levels_df, ["window_start", "id"], combine), output, "level_sums"
    )


COUNT_AND_MEAN = Aggregate(
    create=lambda: {"readings": 0, "levels": 0, "total": 0},
    add=lambda acc, reading: {
        "readings": acc.readings + 1,
        "levels": acc.levels + reading.vc.notna().astype(int),
        "total": acc.total + reading.vc.fillna(0),
    },
    merge=lambda a, b: a + b,
    result=lambda acc: {
        "reading_count": acc.readings,
        "mean_level": acc.total / acc.levels.where(acc.levels > 0),
    },
    accumulator_schema="readings bigint, levels bigint, total double",
    result_schema="reading_count bigint, mean_level double",
)


def window_aggregate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    size: int = 10,
    aggregate: Aggregate = COUNT_AND_MEAN,
) -> DataFrame:
    """Apply a mergeable `aggregate` per sensor and window; the default computes the count and mean level."""
    readings_df = read_readings(spark, source, "id", "ts", optional=["vc"])
    windowed_df = readings_df.withColumn(
        "window_end", F.timestamp_seconds(window_end("ts", size))
    )
    return publish_table(
        aggregate_by_key(windowed_df, ["id", "window_end"], aggregate),
        output,
        "aggregates",
    )


def window_aggregate_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    size: int = 10,
    delay: int = 0,
    aggregate: Aggregate = COUNT_AND_MEAN,
    combine: Combine | None = None,
) -> DataFrame:
    """Emit the `aggregate` result per sensor when each window of a stream closes, dropping late readings.

    A `combine` function, as in `window_reduce`, may be used instead of `aggregate`. In both cases the state of an
    open window is one partial aggregate per sensor.
    """
    job = StreamJob(spark, output, options)
    keys = ["id", "window_end"]

    def reduce_levels(readings: DataFrame, partials_df: DataFrame | None) -> DataFrame:
        levels_df = readings.where("vc IS NOT NULL").select(
            *keys, F.col("vc").cast("bigint").alias("level_sum")
        )
        return reduce_by_key(
            levels_df if partials_df is None else levels_df.unionByName(partials_df),
            keys,
            combine,
        )

    def process_batch(batch: MicroBatch) -> DataFrame:
        event_time = EventTime.of(batch, batch.rows, delay, resolution=size)
        if combine:
            return emit_closed_window_partials(event_time, size, reduce_levels)
        closed_windows_df = emit_closed_window_partials(
            event_time,
            size,
            lambda df, partials_df: accumulate_by_key(df, keys, aggregate, partials_df),
        )
        return finalize_accumulators(closed_windows_df, keys, aggregate)

    readings_df = stream_readings(job, source, "seq", "id", "ts", optional=["vc"])
    return job.append_results(readings_df, process_batch, "aggregates", flush=True)


_WINDOW_LEVELS_SCHEMA = "id string, window_start timestamp, window_end timestamp, reading_count bigint, levels string"


def list_levels(
    key: tuple, start: datetime, end: datetime, readings: Iterator[tuple]
) -> Iterable[tuple]:
    levels = [str(reading.vc) for reading in readings]
    yield *key, start, end, len(levels), ",".join(levels)


def window_contents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    size: int = 5,
    report: WindowFunction = list_levels,
    schema: str = _WINDOW_LEVELS_SCHEMA,
) -> DataFrame:
    """Apply `report` to each sensor's readings per window, in arrival order; the default lists the levels."""
    readings_df = read_readings(spark, source, "seq", "id", "ts", "vc")
    reports_df = process_windows(
        readings_df, report, schema, F.timestamp_seconds("ts"), size, keys=SENSOR_KEYS
    )
    return publish_table(reports_df, output, "window_contents")


def window_contents_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    size: int = 5,
    delay: int = 3,
    report: WindowFunction = list_levels,
    schema: str = _WINDOW_LEVELS_SCHEMA,
) -> DataFrame:
    """Apply `report` to each sensor's readings when a window of the stream closes, dropping late readings."""
    job = StreamJob(spark, output, options)

    def process_batch(batch: MicroBatch) -> DataFrame:
        closed_windows_df = emit_closed_window_rows(
            EventTime.of(batch, batch.rows, delay, resolution=size), size
        )
        return process_windows(
            closed_windows_df,
            report,
            schema,
            F.timestamp_seconds("ts"),
            size,
            keys=SENSOR_KEYS,
        )

    readings_df = stream_readings(job, source, "seq", "id", "ts", "vc")
    return job.append_results(readings_df, process_batch, "window_contents", flush=True)
