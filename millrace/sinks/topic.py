"""Publish a stream to a message topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def to_keyless_messages(df: DataFrame, text_col: str) -> DataFrame:
    """Convert each row to a message with a null `key` and the UTF-8 bytes of `text_col` as its `value`."""
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        F.col(text_col).cast("binary").alias("value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's `spark-sql-kafka` package on the classpath."""

    brokers: str
    topic: str

    def attach(self, writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.format("kafka")
            .option("kafka.bootstrap.servers", self.brokers)
            .option("topic", self.topic)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").option(
            "kafka.bootstrap.servers", self.brokers
        )
        return reader.option("subscribe", self.topic).load().select("key", "value")


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed substitute for a topic, with exactly-once delivery."""

    path: str

    def attach(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("key binary, value binary").parquet(self.path)
