"""Publish a text feed to a message topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.logs import TEXT_LINES
from millrace.sinks.topic import FolderTopic, KafkaTopic, to_keyless_messages
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions


def publish_lines_to_topic(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    brokers: str | None = None,
    topic: str = "lines",
) -> DataFrame:
    """Publish each line of a feed as a keyless message, and return the topic's contents.

    Without `brokers`, a file-backed topic in the output folder is used instead of Kafka.
    """
    job = StreamJob(spark, output, options)
    sink = (
        KafkaTopic(brokers, topic) if brokers else FolderTopic(str(job.output / topic))
    )
    messages = to_keyless_messages(job.read(source, TEXT_LINES, "line"), "line")
    job.run_writer(sink.attach(messages.writeStream))
    return sink.read(spark).select(
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message"),
    )
