"""Create a Spark session, and read or temporarily set its configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "millrace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the UTC time zone and the Spark UI disabled. Jobs also run on any other session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every column costs more than planning a small micro-batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions for the session.

    If unset in local mode, use one per core, because Spark's default is meant for clusters.
    """
    conf_key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    if spark.conf.get(conf_key, None) is None and sc.master.startswith("local"):
        return sc.defaultParallelism
    return int(spark.conf.get(conf_key))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` for the duration of the block, skipping any that the session already sets."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
