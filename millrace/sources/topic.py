"""Consume a Kafka topic. Requires Spark's `spark-sql-kafka` package on the classpath."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.delimited import STATUS_OK, is_ok


@dataclass(frozen=True)
class Subscription:
    """A consumer group's subscription. The first run starts at the latest offset; later runs resume where it stopped."""

    brokers: str
    topic: str
    group: str | None = None

    def options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": "latest",
        }
        return options | ({"kafka.group.id": self.group} if self.group else {})

    def stream(self, spark: SparkSession) -> DataFrame:
        return to_topic_schema(
            spark.readStream.format("kafka").options(**self.options()).load()
        )


def to_topic_schema(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the schema of a stored topic."""
    renames = {
        "partition": "shard",
        "offset": "msg_offset",
        "value": "payload",
        "timestamp": "arrival_ts",
    }
    return (
        kafka_df.select(*renames)
        .withColumnsRenamed(renames)
        .withColumn("shard", F.col("shard").cast("bigint"))
    )


def decode_messages(df: DataFrame) -> DataFrame:
    """Add `status` (`no_payload`, `not_utf8` or `ok`) and, for `ok` rows, the decoded payload as `message`."""
    text = F.col("payload").cast("string")
    status = (
        F.when(text.isNull(), "no_payload")
        .when(F.is_valid_utf8(text), STATUS_OK)
        .otherwise("not_utf8")
    )
    return df.withColumn("status", status).withColumn("message", F.when(is_ok(), text))
