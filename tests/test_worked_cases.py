"""Tests for hand-computed results on small logs and for job side outputs. Malformed lines are synthetic."""

import pytest

from millrace.jobs import ads, marketing, orders, sensors, traffic
from millrace.logs import SENSOR_READINGS, SENSOR_TOPIC
from tests.support import collect_sorted_rows, write_lines, write_log

# Readings from one sensor: (sequence number, gateway, arrival time in seconds, event time).
ARRIVALS = [
    (1, "east", 0, 101),
    (2, "west", 1, 103),
    (3, "east", 1, 105),
    (4, "west", 2, 104),
    (5, "west", 3, 108),
    (6, "east", 4, 102),
    (7, "east", 7, 112),
]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            sensors.watermark_ascending,
            [(100, 2, 104_999), (105, 2, 111_999), (110, 1, None)],
        ),
        (
            sensors.watermark_bounded,
            [(100, 3, 105_000), (105, 2, None), (110, 1, None)],
        ),
        (sensors.watermark_periodic, [(100, 3, 1), (105, 2, 0), (110, 1, 0)]),
        (sensors.watermark_multi_input, [(100, 3, 1), (105, 2, 0), (110, 1, 0)]),
        (
            sensors.allowed_lateness,
            [(100, 1, None, 3), (100, 2, 6, 4), (105, 1, None, 2), (110, 1, None, 1)],
        ),
        (sensors.timer_event, [(1, 106, 5)]),
        (sensors.session_event, [(101, 111, 6), (112, 115, 1)]),
    ],
)
def test_out_of_order_readings_from_single_sensor(spark, tmp_path, job, expected):
    rows = [
        (seq, gateway, arrival_sec * 10**6, "s", event_time, 0)
        for seq, gateway, arrival_sec, event_time in ARRIVALS
    ]
    write_log(tmp_path / "sensor_readings.parquet", SENSOR_READINGS, rows)
    assert collect_sorted_rows(job(spark, str(tmp_path)).drop("id")) == expected


def test_purchase_is_attributed_to_last_click_within_one_day(spark, tmp_path):
    write_lines(
        tmp_path / "ad_click_log.csv",
        ["1,7,,,100", "1,8,,,100", "1,9,,,50", "2,7,,,101"],
    )
    purchases = [
        "1,5,1,buy,100",
        "1,5,1,buy,86500",
        "1,5,1,buy,86501",
        "2,5,1,buy,100",
        "1,5,1,pv,100",
    ]
    write_lines(tmp_path / "user_behavior.csv", purchases)
    attributed_df = ads.ad_click_attribution(spark, str(tmp_path))
    assert collect_sorted_rows(attributed_df, "seq", "ad_id") == [
        (1, 8),
        (2, 8),
        (3, None),
        (4, None),
    ]


def test_funnel_counts_only_steps_completed_in_order(spark, tmp_path):
    journeys = ["pv fav buy", "cart pv buy cart", "buy cart pv", "cart buy"]
    events = [
        f"{user_id},1,1,{step},0"
        for user_id, journey in enumerate(journeys)
        for step in journey.split()
    ]
    write_lines(tmp_path / "user_behavior.csv", [*events, "0,1,2,buy,0"])
    assert collect_sorted_rows(traffic.purchase_funnel(spark, str(tmp_path))) == [
        (1, 3, 2, 1, 2)
    ]


def test_retention_counts_days_from_first_install(spark, tmp_path):
    installs = [
        "1,INSTALL,b,86400000",
        "1,INSTALL,a,86400000",
        "2,INSTALL,a,90000000",
        "2,INSTALL,b,99000000",
    ]
    write_lines(tmp_path / "marketing_log.csv", installs)
    write_lines(
        tmp_path / "user_behavior.csv",
        ["1,1,1,pv,0", "1,1,1,pv,259200", "1,1,1,buy,259201", "3,1,1,pv,86400"],
    )
    retention_df = marketing.retention_by_channel(spark, str(tmp_path))
    assert collect_sorted_rows(retention_df.drop("install_day")) == [
        ("a", 0, 2, 0),
        ("a", 2, 2, 1),
    ]


def test_download_events_are_written_to_side_output(spark, tmp_path):
    write_lines(tmp_path / "marketing_log.csv", ["1,DOWNLOAD,a,5", "1,INSTALL,a,6"])
    marketing.downloads_by_channel(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/download_events"))
    ) == [(1, "DOWNLOAD", "a", 5)]


@pytest.mark.parametrize("job", [traffic.hot_pages, traffic.hot_pages_stream])
def test_malformed_requests_are_quarantined(spark, tmp_path, few_partitions, job):
    write_lines(
        tmp_path / "access_lines.log",
        ["10.0.0.1 - - 01/03/2024:00:00:00 +0000 GET /a", "cut short"],
    )
    assert job(spark, str(tmp_path), str(tmp_path / "out"), size=5).count() == 1
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")), "seq", "line"
    ) == [(2, "cut short")]


def test_malformed_order_and_receipt_lines_are_quarantined(spark, tmp_path):
    write_lines(tmp_path / "raw/order/1.csv", ["1,create,,0", "x,pay,t,5"])
    write_lines(tmp_path / "raw/receipt/1.csv", ["t,card"])
    orders.order_settlement_from_lines(
        spark, str(tmp_path / "raw"), str(tmp_path / "out")
    )
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")), "feed", "line", "status"
    )
    assert quarantined_rows == [
        ("order", "x,pay,t,5", "bad_number"),
        ("receipt", "t,card", "too_few_fields"),
    ]


def test_invalid_messages_are_deduplicated_and_quarantined(
    spark, tmp_path, few_partitions
):
    messages = [
        (0, offset, payload, offset * 10**6)
        for offset, payload in enumerate([b"s,1,60", None, b"\xff", b"s"])
    ]
    write_log(tmp_path / "sensor_topic.parquet", SENSOR_TOPIC, messages * 2)
    statuses_df = sensors.topic_to_sensor_status(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert collect_sorted_rows(statuses_df) == [("s", 1, 60, "Warn", 1)]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")),
        "msg_offset",
        "payload",
        "status",
    )
    assert quarantined_rows == [
        (1, None, "no_payload"),
        (2, b"\xff", "not_utf8"),
        (3, b"s", "too_few_fields"),
    ]
