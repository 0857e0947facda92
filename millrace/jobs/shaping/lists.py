"""Jobs for records that contain an array of numbers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.logs import NUMBER_LISTS, SENSOR_READINGS, LogSpec
from millrace.operators.routing import Mapper, map_and_union, flatten
from millrace.sinks.tables import publish_table
from millrace.sources.collection import from_collection
from millrace.sources.files import read_log


def flatten_lists(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Explode each list into one row per element; null or empty lists produce no rows."""
    return publish_table(
        flatten(read_log(spark, source, NUMBER_LISTS), "numbers"), output, "elements"
    )


def sensor_ids(readings: DataFrame) -> DataFrame:
    return readings.select(
        "seq", F.lit(0).alias("element_index"), F.col("id").alias("mapped")
    )


def successors(lists: DataFrame) -> DataFrame:
    incremented_value = F.col("element_value").cast("bigint") + 1
    return flatten(lists, "numbers").select(
        "seq", "element_index", incremented_value.cast("string").alias("mapped")
    )


def connect_two_inputs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    readings: Iterable[tuple] | None = None,
    lists: Iterable[list] | None = None,
    map_readings: Mapper = sensor_ids,
    map_lists: Mapper = successors,
) -> DataFrame:
    """Map sensor readings and number lists with separate functions and union the results.

    If given, the in-memory `readings` or `lists` are used instead of the corresponding log.
    """

    def read_input(
        log: LogSpec, columns: tuple[str, ...], records: Iterable | None
    ) -> DataFrame:
        if records is None:
            return read_log(spark, source, log, "seq", *columns)
        return from_collection(spark, records, log.schema(*columns))

    mapped_df = map_and_union(
        sensor=(
            read_input(SENSOR_READINGS, SENSOR_READINGS.fields, readings),
            map_readings,
        ),
        number=(read_input(NUMBER_LISTS, ("numbers",), lists), map_lists),
    )
    return publish_table(mapped_df, output, "mapped")
