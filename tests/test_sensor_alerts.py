"""Tests for rising-level alerts, compared against a sequential reference implementation."""

import pytest

from millrace.jobs import sensors
from millrace.logs import SENSOR_READINGS
from millrace.streaming.job import StreamOptions
from tests.support import (
    assert_same_rows,
    get_data_folder,
    query_rows,
    collect_sorted_rows,
    write_log,
)

COMPLETE_READINGS_SQL = "SELECT seq, id, ts, vc FROM sensor_readings WHERE id NOTNULL AND ts NOTNULL AND vc NOTNULL ORDER BY seq"


def compute_expected_alerts(readings: list[tuple], shared_clock: bool) -> list[tuple]:
    last_levels = {}
    pending_timers = {}
    alerts = []
    watermark = float("-inf")
    for seq, sensor_id, ts, level in readings:
        if level >= last_levels.get(sensor_id, 0):
            pending_timers.setdefault(sensor_id, (seq, ts + 5))
        else:
            pending_timers.pop(sensor_id, None)
        last_levels[sensor_id], watermark = level, max(watermark, ts)
        for timer_sensor_id, (start_seq, deadline) in list(pending_timers.items()):
            if (
                deadline <= watermark
                if shared_clock
                else timer_sensor_id == sensor_id and deadline <= ts
            ):
                alerts.append(
                    (
                        start_seq,
                        timer_sensor_id,
                        deadline,
                        False if shared_clock else seq,
                    )
                )
                del pending_timers[timer_sensor_id]
    if shared_clock:
        alerts += [
            (start_seq, sensor_id, deadline, True)
            for sensor_id, (start_seq, deadline) in pending_timers.items()
        ]
    return alerts


def write_readings(folder, readings: list[tuple]) -> str:
    rows = [(seq, *reading) for seq, reading in enumerate(readings, 1)]
    write_log(
        folder / "sensor_readings.parquet",
        SENSOR_READINGS,
        rows,
        ["seq", "id", "ts", "vc"],
    )
    return str(folder)


@pytest.fixture(params=["sample", "awkward", "stuck"])
def folder(request, awkward_logs, tmp_path) -> str:
    if request.param == "stuck":
        return write_readings(
            tmp_path, [("stuck" if n % 4 else "other", n // 3, 7) for n in range(400)]
        )
    return awkward_logs if request.param == "awkward" else get_data_folder("sf0.01")


def test_batch_alerts_use_global_watermark(spark, folder, tiny_slices):
    expected = compute_expected_alerts(
        query_rows(folder, COMPLETE_READINGS_SQL), shared_clock=True
    )
    assert expected
    assert_same_rows(
        collect_sorted_rows(sensors.rising_level_alert(spark, folder)), expected
    )


def test_streaming_alerts_use_per_sensor_event_time(spark, folder, tiny_slices):
    expected = compute_expected_alerts(
        query_rows(folder, COMPLETE_READINGS_SQL), shared_clock=False
    )
    assert expected
    alerts_df = sensors.rising_level_alert_stream(
        spark, folder, options=StreamOptions(deliveries=2, restarts=True)
    )
    assert_same_rows(collect_sorted_rows(alerts_df), expected)


@pytest.mark.parametrize(
    ("readings", "alerts"),
    [
        ([(100, 5), (103, 6), (106, 4)], []),
        (
            [(100, 5), (103, 5), (106, 7), (107, 8), (112, 9)],
            [(105, False), (112, False)],
        ),
        ([(100, -1), (101, -1)], [(106, True)]),
    ],
    ids=[
        "a fall is handled before the clock moves",
        "equal levels count as rising",
        "the end fires what is pending",
    ],
)
def test_single_sensor_alerts(spark, tmp_path, readings, alerts):
    folder = write_readings(tmp_path, [("s", *reading) for reading in readings])
    assert (
        collect_sorted_rows(
            sensors.rising_level_alert(spark, folder), "alert_ts", "at_end"
        )
        == alerts
    )
