"""App store event counts by channel and behaviour. A null channel or behaviour forms its own group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.logs import MARKETING
from millrace.sinks.tables import publish_table
from millrace.sources.files import read_log
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions

DOWNLOAD = "DOWNLOAD"


def count_events(events: DataFrame, *keys: str) -> DataFrame:
    """Return `event_count` grouped by `keys`, for a batch or streaming DataFrame."""
    return events.groupBy(*keys).agg(F.count("*").alias("event_count"))


def downloads_by_channel(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count app downloads per store channel, and write the download events to a second table."""
    downloads = read_log(spark, source, MARKETING).filter(F.col("behavior") == DOWNLOAD)
    counts = count_events(
        publish_table(downloads, output, "download_events"), "channel"
    )
    return publish_table(
        counts.withColumnRenamed("event_count", "downloads"), output, "downloads"
    )


def marketing_by_behavior(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count app events per behaviour across all store channels."""
    counts = count_events(read_log(spark, source, MARKETING, "behavior"), "behavior")
    return publish_table(counts, output, "events_by_behavior")


def marketing_by_channel(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
) -> DataFrame:
    """Maintain running counts of app events per store channel and behaviour on a stream."""
    job = StreamJob(spark, output, options)
    keys = ("channel", "behavior")
    events = job.read(source, MARKETING, *keys, order="ts_ms")
    return job.keep_current(count_events(events, *keys), "events_by_channel", keys)
