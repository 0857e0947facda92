"""Jobs that show how watermark strategies count, update and drop late sensor readings.

All sensors share one watermark; see `millrace.operators.lateness` for its semantics.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import HOUR, MILLIS_PER_SECOND, window_end, window_start
from millrace.jobs.sensors.readings import SENSOR_KEYS, read_readings, stream_readings
from millrace.logs import SENSOR_READINGS
from millrace.operators.lateness import (
    count_on_time_and_late,
    count_until_window_close,
    is_late,
    compute_window_firings,
    with_periodic_watermark,
    with_min_watermark,
    with_watermark,
)
from millrace.sinks.tables import publish_table
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions
from millrace.streaming.windows import (
    EventTime,
    emit_closed_window_counts,
    emit_window_firings,
)

_EVENT_TIME_COLUMNS = ("seq", "id", "ts")


def _to_reading_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumnRenamed("row_count", "reading_count")


def _count_closed_windows(
    spark: SparkSession, source: str, size: int, delay: int, lag_ms: int
) -> DataFrame:
    counts_df = _to_reading_counts(
        count_until_window_close(
            read_readings(spark, source, *_EVENT_TIME_COLUMNS), size, delay, SENSOR_KEYS
        )
    )
    return counts_df.withColumn(
        "watermark_ms", F.col("watermark") * MILLIS_PER_SECOND - lag_ms
    ).drop("watermark")


def watermark_ascending(
    spark: SparkSession, source: str, output: str | None = None, *, size: int = 5
) -> DataFrame:
    """Count readings per window assuming ascending timestamps, and report the watermark that closed each window.

    The watermark lags the maximum event time by one millisecond, because more readings may share that timestamp.
    """
    return publish_table(
        _count_closed_windows(spark, source, size, delay=0, lag_ms=1),
        output,
        "reading_counts",
    )


def watermark_bounded(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    size: int = 5,
    delay: int = 3,
) -> DataFrame:
    """Count readings per window with a watermark delay of `delay` seconds, dropping late readings."""
    return publish_table(
        _count_closed_windows(spark, source, size, delay, lag_ms=0),
        output,
        "reading_counts",
    )


def watermark_periodic(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    size: int = 5,
    period: int = 3,
) -> DataFrame:
    """Count on-time and late readings per window when the watermark is emitted only every `period` seconds."""
    watermarked_df = with_periodic_watermark(
        read_readings(spark, source, "id", "ts", "arrival_ts"), period
    )
    return publish_table(
        _to_reading_counts(count_on_time_and_late(watermarked_df, size, SENSOR_KEYS)),
        output,
        "reading_counts",
    )


def watermark_punctuated(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    size: int = 5,
    announces: str = "true",
) -> DataFrame:
    """Annotate each reading with the watermark at its arrival and whether it was late.

    Only readings that match the SQL condition `announces` advance the watermark. The condition may use any column
    of the sensor log; columns it does not reference need not be in the source.
    """
    referenced_names = set(re.findall(r"\w+", announces.lower())) - set(
        _EVENT_TIME_COLUMNS
    )
    readings_df = read_readings(
        spark,
        source,
        *_EVENT_TIME_COLUMNS,
        optional=[name for name in SENSOR_READINGS.types if name in referenced_names],
    )
    watermarked_df = with_watermark(readings_df, announces=F.expr(announces))
    report_df = watermarked_df.select(
        *_EVENT_TIME_COLUMNS,
        F.col("watermark").alias("watermark_ts"),
        is_late(size).alias("is_late"),
    )
    return publish_table(report_df, output, "marked_readings")


def _gateway_input_conditions(gateway: str) -> list[Column]:
    matches_gateway = F.col("gateway").eqNullSafe(gateway)
    return [matches_gateway, ~matches_gateway]


def watermark_multi_input(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    size: int = 5,
    gateway: str = "east",
) -> DataFrame:
    """Count readings per window using the minimum watermark of two inputs: `gateway` and all other readings."""
    readings_df = read_readings(
        spark, source, *_EVENT_TIME_COLUMNS, optional=["gateway"]
    )
    watermarked_df = with_min_watermark(
        readings_df, _gateway_input_conditions(gateway), resolution=size
    )
    return publish_table(
        _to_reading_counts(count_on_time_and_late(watermarked_df, size, SENSOR_KEYS)),
        output,
        "reading_counts",
    )


def watermark_multi_input_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    size: int = 5,
    gateway: str = "east",
) -> DataFrame:
    """Emit each window's counts from a two-input stream once the minimum watermark passes the window end."""
    job = StreamJob(spark, output, options)

    def process_batch(batch: MicroBatch) -> DataFrame:
        event_time = EventTime.of(
            batch,
            batch.rows,
            resolution=size,
            inputs=_gateway_input_conditions(gateway),
        )
        return _to_reading_counts(
            emit_closed_window_counts(event_time, size, SENSOR_KEYS)
        )

    readings_df = stream_readings(
        job, source, *_EVENT_TIME_COLUMNS, optional=["gateway"]
    )
    return job.append_results(readings_df, process_batch, "reading_counts", flush=True)


def allowed_lateness(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    size: int = 5,
    delay: int = 3,
    grace: int = 2,
) -> DataFrame:
    """Fire each window on time, then re-emit its full count for every late reading within the `grace` period."""
    watermarked_df = with_watermark(
        read_readings(spark, source, *_EVENT_TIME_COLUMNS), delay=delay
    )
    return publish_table(
        _to_reading_counts(
            compute_window_firings(watermarked_df, size, grace, SENSOR_KEYS)
        ),
        output,
        "firings",
    )


def allowed_lateness_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    size: int = 5,
    delay: int = 3,
    grace: int = 2,
) -> DataFrame:
    """Fire each window of a stream on time, then re-emit its full count for every late reading within `grace`."""
    job = StreamJob(spark, output, options)

    def process_batch(batch: MicroBatch) -> DataFrame:
        return _to_reading_counts(
            emit_window_firings(
                EventTime.of(batch, batch.rows, delay), size, grace, SENSOR_KEYS
            )
        )

    return job.append_results(
        stream_readings(job, source, *_EVENT_TIME_COLUMNS),
        process_batch,
        "firings",
        flush=True,
    )


def bounded_flush(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    size: int = 5,
    delay: int = 0,
) -> DataFrame:
    """Emit each window of a stream once, when it closes; `at_end` flags windows flushed at the end of the input."""
    job = StreamJob(spark, output, options)

    def process_batch(batch: MicroBatch) -> DataFrame:
        closed_windows_df = emit_closed_window_counts(
            EventTime.of(batch, batch.rows, delay, resolution=size), size, SENSOR_KEYS
        )
        return _to_reading_counts(closed_windows_df).withColumn(
            "at_end", F.lit(batch.is_last)
        )

    return job.append_results(
        stream_readings(job, source, *_EVENT_TIME_COLUMNS),
        process_batch,
        "reading_counts",
        flush=True,
    )


def late_side_output(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    size: int = 5,
    delay: int = 3,
    grace: int = 2,
) -> DataFrame:
    """Count streaming readings per window, and return those that arrive after the `grace` period as a side output."""
    job = StreamJob(spark, output, options)
    counts_table = job.upsert_table("reading_counts", ["id", "window_start"])

    def process_batch(batch: MicroBatch) -> DataFrame:
        event_time = EventTime.of(batch, batch.rows, delay)
        late_df = (
            batch.cache(event_time.rows)
            .filter(is_late(size, grace=grace))
            .drop("watermark")
        )
        counts_table.write(
            _to_reading_counts(
                emit_closed_window_counts(event_time, size, SENSOR_KEYS, grace)
            ),
            batch.number,
        )
        return late_df.withColumn(
            "window_end", F.timestamp_seconds(window_end("ts", size))
        )

    readings_df = stream_readings(job, source, *_EVENT_TIME_COLUMNS, optional=["vc"])
    return job.append_results(readings_df, process_batch, "late_readings", flush=True)


def arrival_delay_quantiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delays per gateway and hour, to help choose a watermark delay.

    Each quantile is an observed delay, with a relative rank error of at most `1 / accuracy`.
    """
    arrival_ms = F.unix_millis("arrival_ts")
    delay_ms = arrival_ms - F.col("ts") * MILLIS_PER_SECOND
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        delay_ms, [percentile / 100 for percentile in percentiles], accuracy
    )
    report_df = (
        read_readings(spark, source, "ts", "arrival_ts", optional=["gateway"])
        .groupBy(
            "gateway",
            F.timestamp_millis(
                window_start(arrival_ms, HOUR * MILLIS_PER_SECOND)
            ).alias("arrival_hour"),
        )
        .agg(
            F.count("*").alias("reading_count"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
            F.max(delay_ms).alias("max_ms"),
        )
    )
    return publish_table(report_df, output, "delay_quantiles")
