"""Streaming ingestion from live feeds, topics and custom data sources."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource

from millrace.logs import FEED_LINES, SENSOR_READINGS, SENSOR_TOPIC
from millrace.operators.records import map_records
from millrace.sources.custom import ArchiveSource, stream_source
from millrace.sources.files import resolve_log_path, filter_by_feed
from millrace.sources.topic import Subscription, decode_messages
from millrace.streaming.aggregates import deduplicate_batch, with_new_key_markers
from millrace.streaming.delivery import MicroBatch, BatchHandler
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions

_OFFSET_COLUMNS = ("shard", "msg_offset")

# Skip leading zeros so that the captured digits are never too long for `int()`.
_INTEGER_PATTERN = re.compile(r"([+-]?)0*([0-9]{1,19})")


def _parse_integer(text: str, bits: int) -> int | None:
    if not (match := _INTEGER_PATTERN.fullmatch(text)):
        return None
    value = int(match[1] + match[2])
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def parse_reading(line: str) -> tuple[str, int, int] | None:
    """Parse an `id,ts,vc` line into a sensor reading, or return None if it is malformed."""
    fields = line.split(",")
    if len(fields) < 3:
        return None
    reading = fields[0], _parse_integer(fields[1], 64), _parse_integer(fields[2], 32)
    return None if None in reading else reading


def ingest_sensor_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    parse: Callable[[str], tuple[str, int, int] | None] = parse_reading,
) -> DataFrame:
    """Parse a stream of sensor lines into readings using `parse`, and quarantine malformed lines."""
    job = StreamJob(spark, output, options)
    readings_table = job.append_table(SENSOR_READINGS.name)
    quarantine_table = job.append_table("quarantine")

    def parse_record(record: tuple) -> tuple:
        reading = parse(record.line)
        return record.seq, reading, record.line if reading is None else None

    def write_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        is_malformed = F.col("reading").isNull()
        readings_table.write(
            batch_df.filter(~is_malformed).select("seq", "reading.*"), batch.number
        )
        quarantine_table.write(
            batch_df.filter(is_malformed).select("seq", "line"), batch.number
        )

    lines = filter_by_feed(
        job.read(source, FEED_LINES, "seq", "feed", "line"), "sensor"
    )
    schema = f"seq bigint, reading struct<{SENSOR_READINGS.schema(*SENSOR_READINGS.fields)}>, line string"
    job.run(map_records(lines, parse_record, schema), write_batch)
    return readings_table.read()


def consume_topic(
    job: StreamJob,
    source: str,
    brokers: str | None,
    group: str | None,
    handler: BatchHandler,
) -> None:
    """Call `handler` on each batch of deduplicated, decoded messages. If `brokers` is set, `source` is a Kafka topic."""
    if brokers:
        stream = Subscription(brokers, source, group).stream(job.spark)
    else:
        # Spark fetches each Kafka offset once, but a stored topic also contains redelivered duplicates.
        stream = with_new_key_markers(
            job.read(source, SENSOR_TOPIC, *SENSOR_TOPIC.types, order="arrival_ts"),
            _OFFSET_COLUMNS,
        )

    def process_batch(batch: MicroBatch) -> None:
        messages = (
            batch.rows
            if brokers
            else deduplicate_batch(batch.cache(batch.rows), _OFFSET_COLUMNS)
        )
        batch.rows = decode_messages(messages)
        handler(batch)

    job.run(stream, process_batch, "update")


def consume_sensor_topic(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    brokers: str | None = None,
    group: str | None = None,
) -> DataFrame:
    """Ingest each message from a topic exactly once, as text. If `brokers` is set, `source` is a Kafka topic."""
    job = StreamJob(spark, output, options)
    messages_table = job.append_table("messages")
    consume_topic(
        job,
        source,
        brokers,
        group,
        lambda batch: messages_table.write(batch.rows.drop("payload"), batch.number),
    )
    return messages_table.read()


def custom_source_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    reader: type[DataSource] = ArchiveSource,
) -> DataFrame:
    """Ingest all records from a custom data source. `reader` receives the same options as `ArchiveSource`."""
    job = StreamJob(spark, output, options)
    records = stream_source(
        spark,
        reader,
        path=resolve_log_path(spark, source, SENSOR_READINGS).qualified(),
        columns=SENSOR_READINGS.schema("seq", *SENSOR_READINGS.fields),
        # When draining, Spark polls a Python source for new data only once.
        deliveries=1 if options.mode in ("drain", "finish") else options.deliveries,
        progress=(job.state / "source_progress.json").qualified(),
    )
    return job.append_all(records, "records")
