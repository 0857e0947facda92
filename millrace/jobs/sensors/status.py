"""Streaming jobs that maintain sensor summary and status tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.ingest.streams import consume_topic
from millrace.jobs.sensors.readings import (
    ALARM_LEVEL,
    READING_COLUMNS,
    SENSOR_KEYS,
    WARNING_LEVEL,
    build_band_rules,
)
from millrace.logs import SENSOR_READINGS
from millrace.operators.routing import tag_rows
from millrace.sources.delimited import is_ok, parse_delimited
from millrace.streaming.aggregates import merge_running_totals
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions

SENSOR_SUMMARY_SQL = """
    SELECT id, count(*) AS reading_count, max(ts) AS last_ts, max(vc) AS max_level
    FROM {table}
    WHERE id IS NOT NULL
    GROUP BY id
"""


def stream_as_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    table: str = "sensor",
    query: str = SENSOR_SUMMARY_SQL,
    key: str = "id",
) -> DataFrame:
    """Register the sensor stream as the temp view `table`, with columns id, ts and vc, and run `query` on it.

    `key` is a comma-separated list of upsert key columns. If it is empty, results are appended.
    The query may use `{table}` as a placeholder for the view name.
    """
    job = StreamJob(spark, output, options)
    job.read(source, SENSOR_READINGS, *READING_COLUMNS).createOrReplaceTempView(table)
    result_df = spark.sql(query.replace("{table}", table))
    if key:
        return job.keep_current(
            result_df, "result", [column.strip() for column in key.split(",")]
        )
    return job.append_all(result_df, "result")


def topic_to_sensor_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    brokers: str | None = None,
    group: str | None = None,
    warning: int = WARNING_LEVEL,
    alarm: int = ALARM_LEVEL,
) -> DataFrame:
    """Validate raw sensor messages and upsert each sensor's latest level and band into a status table.

    An older reading never overwrites a newer one. If `brokers` is set, `source` is a Kafka topic name.
    """
    job = StreamJob(spark, output, options)
    status_table = job.upsert_table("statuses", SENSOR_KEYS)
    quarantine_table = job.append_table("quarantine")
    order_columns = ("ts", "shard", "msg_offset")

    def process_batch(batch: MicroBatch) -> None:
        messages_df = batch.cache(_parse_messages(batch.rows))
        quarantine_table.write(
            messages_df.filter(~is_ok()).select(
                "shard", "msg_offset", "payload", "status"
            ),
            batch.number,
        )
        readings_df = messages_df.filter(is_ok()).select(
            "id", *order_columns, "vc", F.lit(1).alias("message_count")
        )
        latest_reading = F.max(F.struct(*order_columns, "vc")).alias("newest")
        merged_df = merge_running_totals(
            status_table,
            readings_df,
            batch.number,
            latest_reading,
            F.sum("message_count").alias("message_count"),
        )
        tagged_df = tag_rows(
            merged_df.select("id", "newest.*", "message_count"),
            build_band_rules(warning, alarm),
        )
        status_table.write(
            tagged_df.withColumn("band", F.get("tags", 0)).drop("tags"), batch.number
        )

    consume_topic(job, source, brokers, group, process_batch)
    return status_table.read().select(*READING_COLUMNS, "band", "message_count")


def _parse_messages(decoded_df: DataFrame) -> DataFrame:
    decoded_df = decoded_df.withColumn("fault", F.when(~is_ok(), F.col("status"))).drop(
        "status"
    )
    parsed_df = parse_delimited(decoded_df, SENSOR_READINGS, "message").withColumn(
        "status", F.coalesce("fault", "status")
    )
    return parsed_df.select(
        "shard", "msg_offset", "payload", "status", *READING_COLUMNS
    )
