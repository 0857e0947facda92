"""Jobs that route sensor readings to different outputs."""

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.sensors.readings import (
    ALARM_LEVEL,
    READING_COLUMNS,
    SENSOR_KEYS,
    WARNING_LEVEL,
    build_band_rules,
    read_readings,
    format_reading,
    stream_readings,
)
from millrace.operators.records import TaskFunction, map_with_task_function
from millrace.operators.routing import (
    Rules,
    split_by_condition,
    explode_tags,
    tag_rows,
    union_all,
)
from millrace.sinks.buckets import write_buckets
from millrace.sinks.tables import resolve_output_folder, publish_table
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions


def route_level_bands(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    warning: int = WARNING_LEVEL,
    alarm: int = ALARM_LEVEL,
    rules: Rules | None = None,
) -> DataFrame:
    """Write readings partitioned by level band, or by the tags that custom `rules` assign."""
    readings_df = read_readings(spark, source, "seq", "vc", optional=["id", "ts"])
    labelled_df = explode_tags(
        tag_rows(readings_df, rules or build_band_rules(warning, alarm))
    )
    return publish_table(
        labelled_df.select("seq", "label", *READING_COLUMNS),
        resolve_output_folder(spark, output),
        "bands",
        ["label"],
    )


def high_level_side_output(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    threshold: int = 5,
) -> DataFrame:
    """Route streaming readings above `threshold` to an alarm side output as text, and the rest to the main output."""
    job = StreamJob(spark, output, options)
    main_table = job.append_table("readings")
    alarms_table = job.append_table("alarms")

    def process_batch(batch: MicroBatch) -> None:
        normal_df, high_df = split_by_condition(batch.rows, F.col("vc") > threshold)
        main_table.write(normal_df, batch.number)
        alarms_table.write(
            high_df.select("seq", format_reading().alias("record_text")), batch.number
        )

    job.run(stream_readings(job, source, "seq", *READING_COLUMNS), process_batch)
    combined_df = union_all(
        {"main": main_table.read(), "alarm": alarms_table.read()}, "route", pad=True
    )
    return combined_df.select("seq", "route", *READING_COLUMNS, "record_text")


def key_by_sensor(
    spark: SparkSession, source: str, output: str | None = None, *, buckets: int = 8
) -> DataFrame:
    """Write readings bucketed by sensor id, so that all rows of a sensor are in the same bucket."""
    readings_df = read_readings(spark, source, "seq", optional=READING_COLUMNS)
    return write_buckets(
        readings_df, SENSOR_KEYS, buckets, resolve_output_folder(spark, output)
    )


class TaskNameMapper(TaskFunction):
    """Replaces each reading's id with its task name and adds a per-task row number."""

    def setup(self, context: TaskContext) -> None:
        self._name = f"readings-{context.partitionId()}"
        self._handled = 0

    def map(self, record: tuple) -> tuple:
        self._handled += 1
        return record.seq, self._name, self._handled, record.ts, record.vc


def map_with_task_context(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    function: TaskFunction | None = None,
    schema: str = "seq bigint, task_name string, task_row_no bigint, ts bigint, vc int",
) -> DataFrame:
    """Map readings with a function that has setup and teardown hooks; the default reports each row's task."""
    readings_df = read_readings(spark, source, "seq", optional=READING_COLUMNS)
    return publish_table(
        map_with_task_function(readings_df, function or TaskNameMapper(), schema),
        output,
        "mapped_readings",
    )
