"""Tests that query planning succeeds and results stay exact when a hot key is split into hundreds of slices.

All test data is synthetic.
"""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from millrace.jobs import logins, sensors, traffic, words
from millrace.logs import AD_CLICKS, LOGINS, SENSOR_READINGS, TEXT_LINES, USER_BEHAVIOR
from millrace.plans.slices import SLICE_COL, Slicing
from millrace.session import get_shuffle_partitions
from millrace.streaming.job import StreamOptions
from tests.support import get_physical_plan, collect_sorted_rows, write_log

NUM_ROWS = 900


@pytest.fixture(autouse=True)
def many_slices(spark: SparkSession, tiny_slices: None) -> Iterator[None]:
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set("spark.sql.shuffle.partitions", 300)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_slice_filter_does_not_duplicate_search_expression(spark):
    slicing = Slicing(
        (), ("id",), tuple((0, 3 * n + 2) for n in range(31)), frozenset([0])
    )
    labelled_df = slicing.label(spark.range(96))
    filtered_df = labelled_df.filter(labelled_df[SLICE_COL] == 7)
    assert len(get_physical_plan(filtered_df)) < 2 * len(get_physical_plan(labelled_df))
    assert collect_sorted_rows(filtered_df, "id") == [(21,), (22,), (23,)]


def test_sensor_forecast_with_hot_key(spark, tmp_path):
    readings = [(n, "busy", 4 * n, n % 150) for n in range(NUM_ROWS)]
    write_log(
        tmp_path / "sensor_readings.parquet",
        SENSOR_READINGS,
        readings,
        ["seq", "id", "ts", "vc"],
    )
    forecasts = collect_sorted_rows(sensors.sensor_level_forecast(spark, str(tmp_path)))
    expected = [
        (n, "busy", n % 150, (n - 1) % 150, 4 * n >= 2700) for n in range(3, NUM_ROWS)
    ]
    assert [row[:-1] for row in forecasts] == expected
    assert all(0 <= row[-1] <= 200 for row in forecasts)


def test_visitor_sessions_with_hot_key(spark, tmp_path):
    events = [
        (n, 1, n % 7, 1, "pv" if n % 2 else "cart", 1800 * n + n // 100)
        for n in range(NUM_ROWS)
    ]
    write_log(
        tmp_path / "user_behavior.parquet",
        USER_BEHAVIOR,
        events,
        ["seq", *USER_BEHAVIOR.fields],
    )
    expected = [
        (1, events[n][-1], events[n + 99][-1], 100, 50, 7)
        for n in range(0, NUM_ROWS, 100)
    ]
    assert (
        collect_sorted_rows(traffic.visitor_sessions(spark, str(tmp_path))) == expected
    )


def write_hot_key_logins(folder) -> list[int]:
    """Write one login per second for a single user, every fifth successful. Return the seqs that trigger an alert."""
    attempts = [
        (n, 1, "192.0.2.1", "fail" if n % 5 else "success", n) for n in range(NUM_ROWS)
    ]
    write_log(folder / "login_log.parquet", LOGINS, attempts, ["seq", *LOGINS.fields])
    return [n for n in range(NUM_ROWS) if n % 5 > 1]


def test_suspicious_users_with_hot_key(spark, tmp_path):
    alert_seqs = write_hot_key_logins(tmp_path)
    clicks = [(n, 1, 7, "north", "town", n) for n in range(103)]
    write_log(
        tmp_path / "ad_click_log.parquet", AD_CLICKS, clicks, ["seq", *AD_CLICKS.fields]
    )
    assert collect_sorted_rows(logins.suspicious_users(spark, str(tmp_path))) == [
        (1, len(alert_seqs), 1, 3, True)
    ]


def test_running_word_count_with_hot_key(spark, tmp_path):
    write_log(
        tmp_path / "text_lines.parquet",
        TEXT_LINES,
        [(n, "la la la") for n in range(NUM_ROWS // 3)],
        ["seq", "line"],
    )
    counts_df = words.word_count_running(
        spark, str(tmp_path), options=StreamOptions(deliveries=1)
    )
    assert collect_sorted_rows(counts_df) == [
        (n // 3, n % 3, "la", n + 1) for n in range(NUM_ROWS)
    ]


def test_login_failures_with_hot_key(spark, tmp_path):
    expected = [
        (n, 1, "192.0.2.1", n, n - 1, n - 1) for n in write_hot_key_logins(tmp_path)
    ]
    assert collect_sorted_rows(logins.login_failures(spark, str(tmp_path))) == expected


def test_login_failures_stream_with_hot_key(spark, tmp_path):
    expected = [(n, 1, n, n - 1) for n in write_hot_key_logins(tmp_path)]
    alerts_df = logins.login_failures_stream(
        spark, str(tmp_path), options=StreamOptions(deliveries=2)
    )
    assert collect_sorted_rows(alerts_df) == expected
