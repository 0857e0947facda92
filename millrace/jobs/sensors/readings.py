"""Shared helpers for sensor jobs. A reading has a sensor `id`, an event time `ts` and a water level `vc`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.functions.text import format_record
from millrace.logs import SENSOR_READINGS
from millrace.sources.files import read_log
from millrace.streaming.job import StreamJob

SENSOR_KEYS = ("id",)
READING_COLUMNS = SENSOR_READINGS.fields

# Inclusive lower bounds of the warning and alarm bands.
WARNING_LEVEL = 50
ALARM_LEVEL = 80


def read_readings(
    spark: SparkSession, source: str, *required: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Read the `required` and `optional` columns of the sensor log, dropping rows with a null `required` column."""
    return read_log(spark, source, SENSOR_READINGS, *required, *optional).filter(
        all_not_null(*required)
    )


def stream_readings(
    job: StreamJob, source: str, *required: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Read the same rows as `read_readings`, as a stream in arrival order."""
    return job.read(source, SENSOR_READINGS, *required, *optional).filter(
        all_not_null(*required)
    )


def build_band_rules(warning: int, alarm: int) -> list[tuple[Column, list[str]]]:
    """Build the `tag_rows` rules that label each reading with its level band."""
    level = F.col("vc")
    return [
        (level < warning, ["normal"]),
        (level < alarm, ["Warn"]),
        (level >= alarm, ["alarm"]),
    ]


def format_reading() -> Column:
    """Format a reading as the text record that downstream systems expect."""
    return format_record("WaterSensor", *READING_COLUMNS)
