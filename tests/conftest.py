from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace.plans import thresholds
from millrace.session import build_session, default_settings, get_shuffle_partitions
from tests.awkward_logs import write_edge_case_logs
from tests.feeds import Feed


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests run many tiny queries, so runtime is dominated by codegen, file creation and buffer zeroing.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.shuffle.sort.bypassMergeThreshold": "0",
        "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Reduce shuffle partitions: each streaming partition has its own state store and files, which slows tiny tests."""
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set("spark.sql.shuffle.partitions", 4)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def feed(spark: SparkSession, tmp_path: Path, few_partitions: None) -> Feed:
    return Feed(spark, tmp_path)


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Split hot keys regardless of their row count."""
    with default_settings(spark, {thresholds.MIN_SLICE_ROWS.setting: "1"}):
        yield


@pytest.fixture
def as_if_large(spark: SparkSession, tiny_slices: None) -> Iterator[None]:
    """Force the code paths that operators normally use only for large logs."""
    with default_settings(spark, {thresholds.MAX_RANKED_PAIRS_PER_TASK.setting: "0"}):
        yield


@pytest.fixture
def no_broadcasts(spark: SparkSession, tiny_slices: None) -> Iterator[None]:
    """Disable size-based broadcast joins."""
    settings = {
        thresholds.MAX_BROADCAST_BYTES.setting: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def awkward_logs(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_logs(folder, seed=1)
    return str(folder)
