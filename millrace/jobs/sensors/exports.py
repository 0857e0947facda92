"""Export readings to external stores. Without a server address, each job falls back to files in its output folder."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.sensors.readings import (
    READING_COLUMNS,
    read_readings,
    format_reading,
    stream_readings,
)
from millrace.logs import SENSOR_READINGS
from millrace.session import get_shuffle_partitions
from millrace.sinks.documents import FolderIndex, ElasticsearchIndex
from millrace.sinks.hashes import FolderHash, RedisHash
from millrace.sinks.rows import FolderSink, JdbcTable, RowSink
from millrace.sinks.tables import resolve_output_folder
from millrace.sources.files import read_log
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions


def upsert_latest_level(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    url: str | None = None,
    name: str = "sensor_levels",
    store: RedisHash | FolderHash | None = None,
) -> DataFrame:
    """Upsert each sensor's latest level, by arrival order, into the Redis hash `name` at `url`, or into `store`."""
    job = StreamJob(spark, output, options)
    store = store or (RedisHash(url, name) if url else FolderHash(job.output, name))

    def process_batch(batch: MicroBatch) -> None:
        latest_level = F.max_by("vc", "seq").cast("string").alias("value")
        store.upsert(
            batch.rows.groupBy(F.col("id").alias("field")).agg(latest_level),
            batch.number,
        )

    job.run(stream_readings(job, source, "seq", "id", "vc"), process_batch)
    return store.read(spark).toDF("id", "level_text")


def index_sensor_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    hosts: str | None = None,
    name: str = "sensor_documents",
    index: ElasticsearchIndex | FolderIndex | None = None,
) -> DataFrame:
    """Add one document per reading to the search index `name` on `hosts` (comma-separated URLs), or to `index`."""
    if index is None:
        index = (
            ElasticsearchIndex(hosts.split(","), name)
            if hosts
            else FolderIndex(str(resolve_output_folder(spark, output) / name))
        )
    # Duplicate readings get distinct ids, while task retries reuse the same ids and so stay idempotent.
    doc_id = F.concat_ws("-", F.lit(uuid.uuid4().hex[:12]), "seq")
    readings = read_readings(spark, source, "seq", *READING_COLUMNS)
    index.append(
        readings.select(doc_id.alias("doc_id"), format_reading().alias("data"))
    )
    return index.read(spark).select("data")


def insert_sensor_rows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    url: str | None = None,
    table: str = "sensor_rows",
    user: str | None = None,
    password: str | None = None,
    sink: RowSink | JdbcTable | None = None,
) -> DataFrame:
    """Append every reading to the SQL `table` at the JDBC `url`, or to a custom `sink`."""
    sink = sink or _create_table_sink(
        spark, output, url, table, user=user, password=password
    )
    sink.append(read_log(spark, source, SENSOR_READINGS, *READING_COLUMNS))
    return sink.read(spark)


def insert_sensor_rows_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    url: str | None = None,
    table: str = "sensor_rows",
    user: str | None = None,
    password: str | None = None,
    sink: RowSink | JdbcTable | None = None,
) -> DataFrame:
    """Append a stream's readings to a SQL table.

    A retried micro-batch reuses its idempotency key, so the sink writes it only once.
    """
    job = StreamJob(spark, output, options)
    sink = sink or _create_table_sink(
        spark, str(job.output), url, table, user=user, password=password
    )
    job_id = uuid.uuid5(uuid.NAMESPACE_URL, job.state.qualified()).hex

    def process_batch(batch: MicroBatch) -> None:
        # File splits depend on cluster size, which may change on restart; hash partitioning is deterministic.
        repartitioned = batch.rows.repartition(
            get_shuffle_partitions(batch.rows.sparkSession), "seq"
        )
        sink.append(repartitioned.drop("seq"), f"{job_id}-{batch.number}")

    job.run(job.read(source, SENSOR_READINGS, "seq", *READING_COLUMNS), process_batch)
    return sink.read(spark)


def _create_table_sink(
    spark: SparkSession,
    output: str | None,
    url: str | None,
    table: str,
    **credentials: str | None,
) -> FolderSink | JdbcTable:
    if url:
        return JdbcTable(
            url,
            table,
            {name: value for name, value in credentials.items() if value is not None},
        )
    return FolderSink(
        resolve_output_folder(spark, output) / table,
        SENSOR_READINGS.schema(*READING_COLUMNS),
    )
