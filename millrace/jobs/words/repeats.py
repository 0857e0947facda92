"""Counts of identical lines in a text feed, windowed by arrival time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import MICROS_PER_SECOND
from millrace.logs import TEXT_LINES
from millrace.operators.windows import aggregate_time_windows
from millrace.sinks.tables import publish_table
from millrace.sources.files import read_log
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions
from millrace.streaming.windows import emit_closed_sessions


def sliding_arrival(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    size: int = 3,
    slide: int = 2
) -> DataFrame:
    """Count the occurrences of each line in sliding processing-time windows."""
    lines = read_log(spark, source, TEXT_LINES, "line", "arrival_ts")
    counts = aggregate_time_windows(
        lines, F.col("arrival_ts"), size, slide, ["line"], line_count=F.count("*")
    )
    return publish_table(counts, output, "line_counts")


def session_arrival(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    gap: int = 3
) -> DataFrame:
    """Count the occurrences of each line per session window on a stream, emitting each session once it closes."""
    job = StreamJob(spark, output, options)

    def emit_sessions(batch: MicroBatch) -> DataFrame:
        return emit_closed_sessions(
            batch, ["line"], F.unix_micros("arrival_ts"), gap * MICROS_PER_SECOND
        ).select(
            "line",
            F.timestamp_micros("first_time").alias("session_start"),
            F.timestamp_micros(F.col("last_time") + gap * MICROS_PER_SECOND).alias(
                "session_end"
            ),
            F.col("row_count").alias("line_count"),
        )

    lines = job.read(source, TEXT_LINES, "line", "arrival_ts", order="arrival_ts")
    return job.append_results(lines, emit_sessions, "sessions", flush=True)
