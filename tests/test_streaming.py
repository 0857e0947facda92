"""Tests for when streaming jobs emit output: on live sources, across restarts and at end of input."""

import time
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.jobs import ads, ingest, logins, orders, sensors, traffic, words
from millrace.logs import (
    AD_CLICKS,
    LOGINS,
    ORDERS,
    RECEIPTS,
    SENSOR_READINGS,
    USER_BEHAVIOR,
)
from millrace.operators.windows import aggregate_time_windows
from millrace.sinks.tables import UpsertTable
from millrace.storage import SharedPath
from millrace.streaming.job import StreamJob, StreamOptions
from millrace.streaming.state import (
    EVENT_TIME,
    PROCESSING_TIME,
    StatefulLogic,
    with_keyed_state,
)
from tests.support import query_rows, collect_sorted_rows, write_lines


def test_word_count_streams_text_directory_and_resumes(feed):
    with feed.following(words.word_count_stream) as wait_until:
        write_lines(feed.source / "1.txt", ["red fox"])
        wait_until(lambda: feed.appended("word_counts") == [("fox", 1), ("red", 1)])
        write_lines(feed.source / "2.txt", ["red"])
        wait_until(
            lambda: feed.appended("word_counts") == [("fox", 1), ("red", 1), ("red", 2)]
        )
    write_lines(feed.source / "3.txt", ["fox hen"])
    assert feed.run(words.word_count_stream) == [("fox", 2), ("hen", 1), ("red", 2)]


def test_raw_lines_are_numbered_in_arrival_order(feed):
    def parse(line: str) -> tuple | None:
        return (line, 1, len(line)) if line else None

    with feed.following(ingest.ingest_sensor_stream, parse=parse) as wait_until:
        write_lines(feed.source / "z.txt", ["ab", ""])
        wait_until(lambda: feed.appended("quarantine") == [(2, "")])
    write_lines(feed.source / "a.txt", ["c"])
    assert feed.run(ingest.ingest_sensor_stream, parse=parse) == [
        (1, "ab", 1, 2),
        (3, "c", 1, 1),
    ]


def test_restart_does_not_reprocess_files(feed):
    write_lines(feed.source / "1.csv", ["a,1,1", "b,1,1"])
    assert feed.run(sensors.resumable_count) == [("a", 1), ("b", 1)]
    write_lines(
        feed.source / "1.csv", ["this would fail the job if the file were read again"]
    )
    write_lines(feed.source / "2.csv", ["a,2,1"])
    assert feed.run(sensors.resumable_count) == [("a", 2), ("b", 1)]
    assert feed.run(sensors.resumable_count) == [("a", 2), ("b", 1)]
    assert len(feed.appended("reading_counts")) == 3


def test_cancelled_source_resumes_from_checkpoint(feed):
    feed.deliver(SENSOR_READINGS, *[("s", 1, None)] * 90)
    with feed.following(ingest.custom_source_stream, interval=10**9) as wait_until:
        wait_until((feed.output / "_state/checkpoint/commits/0").exists)
    assert feed.spark.read.parquet(str(feed.output / "records")).count() == 30
    assert feed.run(ingest.custom_source_stream) == [
        (seq, "s", 1, None) for seq in range(1, 91)
    ]


def test_reads_catalog_table_as_streaming_source(feed):
    feed.deliver(SENSOR_READINGS, ("a", 1, 1), ("a", 2, 1))
    readings_df = feed.spark.readStream.schema("id string").parquet(
        str(feed.source / SENSOR_READINGS.name)
    )
    readings_df.createOrReplaceTempView("live_readings")
    counts_df = sensors.resumable_count(
        feed.spark, "table:live_readings", options=StreamOptions("drain")
    )
    assert collect_sorted_rows(counts_df) == [("a", 2)]


def test_query_failure_fails_job(feed):
    write_lines(feed.source / "1.csv", ["not a reading"])
    with pytest.raises(StreamingQueryException, match="too_few_fields"):
        feed.run(sensors.resumable_count)


def test_window_fires_updates_then_rejects_rows_past_allowed_lateness(feed):
    def read_emitted_counts() -> list[tuple]:
        return feed.appended("reading_counts", "window_start", "reading_count")

    feed.deliver(SENSOR_READINGS, ("s", 101, 0), ("s", 104, 0), ("s", 108, 0))
    assert (feed.run(sensors.late_side_output), read_emitted_counts()) == (
        [],
        [(100, 2)],
    )
    feed.deliver(SENSOR_READINGS, ("s", 102, 0), ("s", 110, 0), ("s", 103, None))
    assert (feed.run(sensors.late_side_output), read_emitted_counts()) == (
        [(6, "s", 103, None, 105)],
        [(100, 2), (100, 3)],
    )
    feed.run(sensors.late_side_output, "finish")
    counts_table = UpsertTable(
        SharedPath(feed.spark, str(feed.output / "reading_counts")),
        ["id", "window_start"],
    )
    assert collect_sorted_rows(counts_table.read()) == [
        ("s", 100, 3),
        ("s", 105, 1),
        ("s", 110, 1),
    ]


def test_output_is_immutable_after_end_of_input(feed):
    feed.deliver(SENSOR_READINGS, ("s", 101, 0))
    assert feed.run(sensors.bounded_flush, "finish") == [("s", 100, 1, True)]
    output_files = sorted(feed.output.glob("reading_counts/*/*"))
    assert feed.run(sensors.bounded_flush, "finish") == [("s", 100, 1, True)]
    feed.deliver(SENSOR_READINGS, ("s", 102, 0), ("s", 105, 0))
    with pytest.raises(StreamingQueryException, match="input has ended"):
        feed.run(sensors.bounded_flush)
    assert sorted(feed.output.glob("reading_counts/*/*")) == output_files


def test_window_close_emits_ranking_and_evicts_state(feed):
    feed.deliver(USER_BEHAVIOR, (1, 7, 1, "pv", 10), (1, 8, 1, "buy", 300))
    assert feed.run(traffic.hot_items_stream, size=600) == [(300, 1, 7, 1)]
    feed.deliver(USER_BEHAVIOR, (1, 7, 1, "pv", 20), (1, 8, 1, "buy", 600))
    assert feed.run(traffic.hot_items_stream, size=600) == [
        (300, 1, 7, 1),
        (600, 1, 7, 2),
    ]
    assert feed.spark.read.parquet(
        str(feed.output / "_state/carried/1/spans")
    ).isEmpty()


def test_unpaid_order_is_flagged_at_timeout_and_updated_on_late_payment(feed):
    feed.deliver(ORDERS, (1, "create", "", 0), (2, "create", "", 900))
    assert feed.run(orders.order_timeout_stream) == []
    feed.deliver(ORDERS, (2, "pay", "t", 901))
    assert feed.run(orders.order_timeout_stream) == [
        (1, "unpaid", 0, None),
        (2, "paid", 900, 901),
    ]
    feed.deliver(ORDERS, (1, "create", "", 0))
    feed.run(orders.order_timeout_stream)
    feed.deliver(ORDERS, (1, "pay", "u", 901), (3, "pay", "v", 902))
    statuses = [row[1] for row in feed.run(orders.order_timeout_stream, "finish")]
    assert statuses == ["paid_late", "paid", "pay_without_create"]
    timeouts = feed.appended("timeouts", "order_id", "status")
    assert timeouts == [(1, "paid_late"), (1, "unpaid"), (3, "pay_without_create")]


def test_payment_match_is_emitted_when_both_sides_arrive(feed):
    feed.deliver(ORDERS, (1, "pay", "t", 0), (2, "pay", "u", 0))
    feed.deliver(RECEIPTS, ("u", "card", 1801))
    assert feed.run(orders.reconcile_payments_stream) == []
    feed.deliver(RECEIPTS, ("t", "card", -1800))
    assert feed.run(orders.reconcile_payments_stream) == [
        (1, 4, "matched", "t", 1, 0, "card", -1800)
    ]
    for _ in range(2):
        statuses = [
            row[:3] for row in feed.run(orders.reconcile_payments_stream, "finish")
        ]
        assert statuses == [
            (None, 3, "no_payment"),
            (1, 4, "matched"),
            (2, None, "no_receipt"),
        ]


def test_login_alert_waits_for_out_of_order_success_between_failures(feed):
    feed.deliver(
        LOGINS,
        (1, None, "fail", 100),
        (1, None, "fail", 102),
        (2, None, "fail", 100),
        (2, None, "fail", 102),
    )
    assert feed.run(logins.login_failures_stream) == []
    feed.deliver(
        LOGINS,
        (1, None, "success", 101),
        (3, None, "success", 112),
        (2, None, "success", 101),
    )
    assert feed.run(logins.login_failures_stream) == [(4, 2, 102, 3)]
    assert feed.appended("late_attempts", "seq") == [(7,)]


def test_login_failure_at_watermark_matches_previous_failure(feed):
    feed.deliver(LOGINS, (1, None, "fail", 100), (2, None, "success", 112))
    assert feed.run(logins.login_failures_stream) == []
    feed.deliver(LOGINS, (1, None, "fail", 102))
    assert feed.run(logins.login_failures_stream) == [(3, 1, 102, 1)]


def test_click_cap_alerts_once_and_resets_daily(feed):
    def make_clicks(*timestamps: int) -> list[tuple]:
        return [(1, 1, None, None, ts) for ts in timestamps]

    feed.deliver(AD_CLICKS, *make_clicks(86_396, 86_397))
    feed.run(ads.click_cap_filter_stream, cap=2)
    assert feed.appended("alerts") == []
    for timestamps in ([86_398], [86_400, 86_399]):
        feed.deliver(AD_CLICKS, *make_clicks(*timestamps))
        accepted_clicks = feed.run(ads.click_cap_filter_stream, cap=2)
        assert feed.appended("alerts", "ts", "resets_at") == [(86_398, 86_400)]
    assert [row[-1] for row in accepted_clicks] == [86_396, 86_397, 86_400]


def test_hourly_traffic_emits_only_updated_hours(feed):
    feed.deliver(USER_BEHAVIOR, (1, 1, 1, "pv", 0), (1, 1, 1, "pv", 3600))
    feed.run(traffic.hourly_traffic_stream)
    feed.deliver(
        USER_BEHAVIOR, (1, 1, 1, "pv", 5), (None, 1, 1, "pv", 5), (2, 1, 1, "pv", 5)
    )
    assert feed.run(traffic.hourly_traffic_stream) == [(0, 4, 2), (3600, 1, 1)]
    assert feed.appended("hourly_traffic") == [(0, 1, 1), (0, 4, 2), (3600, 1, 1)]


def test_query_without_key_appends_rows(feed):
    feed.deliver(SENSOR_READINGS, ("s", 1, 5), ("s", 2, 90))
    query = "SELECT * FROM gauges WHERE vc > 50"
    assert feed.run(sensors.stream_as_table, table="gauges", query=query, key="") == [
        ("s", 2, 90)
    ]


def test_time_windows_support_native_spark_watermark(feed):
    def count_readings(spark, source, output, options):
        job = StreamJob(spark, output, options)
        readings_df = job.read(source, SENSOR_READINGS, "id", "ts").withColumn(
            "time", F.timestamp_seconds("ts")
        )
        counts_df = aggregate_time_windows(
            readings_df.withWatermark("time", "3 seconds"),
            F.col("time"),
            5,
            readings=F.count("*"),
        )
        return job.append_all(counts_df, "counts")

    feed.deliver(SENSOR_READINGS, ("s", 100, 0), ("s", 104, 0), ("s", 108, 0))
    assert feed.run(count_readings) == [(100, 105, 2)]


def test_old_state_snapshots_are_pruned(spark, awkward_logs, tmp_path):
    words.word_count_stream(
        spark, awkward_logs, str(tmp_path), StreamOptions(deliveries=5)
    )
    assert len(list(tmp_path.glob("word_counts/batch=*"))) > 2
    assert len(list((tmp_path / "_state/carried").iterdir())) == 2


def test_each_late_reading_retriggers_its_window(feed):
    feed.deliver(SENSOR_READINGS, ("s", 101, 0), ("s", 107, 0))
    assert feed.run(sensors.allowed_lateness_stream) == []
    feed.deliver(SENSOR_READINGS, ("s", 102, 0), ("t", 108, 0), ("s", 103, 0))
    assert feed.run(sensors.allowed_lateness_stream) == [
        ("s", 100, 1, None, 2),
        ("s", 100, 2, 5, 3),
    ]
    feed.deliver(
        SENSOR_READINGS, ("s", 100, 0), ("t", 104, 0), ("t", 110, 0), ("s", 100, 0)
    )
    assert feed.run(sensors.allowed_lateness_stream)[2:] == [
        ("s", 100, 3, 6, 4),
        ("t", 100, 1, 7, 1),
    ]
    assert feed.state("carried/2/windows", "id", "window_start") == [
        ("s", 105),
        ("t", 105),
        ("t", 110),
    ]


def test_window_state_is_stored_as_partial_aggregate(feed):
    feed.deliver(SENSOR_READINGS, ("s", 100, 2), ("s", 101, None), ("s", 109, 4))
    assert feed.run(sensors.window_aggregate_stream) == []
    assert feed.state("carried/0/partials") == [("s", 110, 3, 2, 6.0)]
    feed.deliver(SENSOR_READINGS, ("s", 105, 9), ("t", 110, None), ("s", 106, 50))
    assert feed.run(sensors.window_aggregate_stream) == [("s", 110, 4, 5.0)]
    assert feed.run(sensors.window_aggregate_stream, "finish") == [
        ("s", 110, 4, 5.0),
        ("t", 120, 1, None),
    ]


def test_clicks_within_cap_are_counted_in_open_windows(feed):
    def run_job(mode: str = "drain") -> list[tuple]:
        return feed.run(ads.capped_click_windows_stream, mode, cap=3, size=600)

    feed.deliver(
        AD_CLICKS,
        (1, 7, None, None, 10),
        (1, 7, None, None, 20),
        (None, 7, None, None, 300),
    )
    assert run_job() == [(300, 1, 7, 2)]
    feed.deliver(
        AD_CLICKS,
        (1, 7, None, None, 30),
        (1, 7, None, None, 600),
        (1, 7, None, None, 601),
    )
    assert run_job() == run_job("finish") == [(300, 1, 7, 2), (600, 1, 7, 3)]
    assert feed.appended("blacklist", "user_id", "seq") == [(1, 5)]
    assert feed.state("carried/1/spans") == []


def test_high_water_episode_spans_runs_and_goes_to_side_output(feed):
    feed.deliver(SENSOR_READINGS, ("s", 1, 79), ("s", 2, 80), ("t", 3, 99))
    feed.run(sensors.high_water_episodes)
    assert (feed.appended("main"), feed.appended("alarm")) == ([(1, "s", 1, 79)], [])
    feed.deliver(SENSOR_READINGS, ("s", 4, 95), ("s", 5, 10))
    feed.run(sensors.high_water_episodes, "finish")
    assert feed.appended("main", "seq") == [(1,), (5,)]
    assert feed.appended("alarm") == [(2, "s", 2, 95, 5), (3, "t", 1, 99, None)]


def test_inactivity_timer_fires_unless_cancelled(feed):
    feed.deliver(SENSOR_READINGS, ("silent", 100, 0), ("busy", 100, 0))
    assert feed.run(sensors.sensor_silence_alerts) == []
    feed.deliver(SENSOR_READINGS, ("busy", 106, 0), ("busy", 90, 0), ("late", 50, 0))
    assert feed.run(sensors.sensor_silence_alerts) == [
        (1, "silent", 105, False),
        (5, "late", 55, False),
    ]
    assert (3, "busy", 111, True) in feed.run(sensors.sensor_silence_alerts, "finish")
    assert len(feed.appended("alerts")) == 3


def make_timer_job(clock: str, delay_ms: int) -> Callable:
    """Build a job that registers a timer for each positive level and otherwise cancels the sensor's timers."""

    def update_state(key, batches, state):
        for pdf in batches:
            for event_time, level in zip(pdf.ts.tolist(), pdf.vc.tolist()):
                state.timers.add(
                    (event_time * 1000 if clock == EVENT_TIME else state.now) + delay_ms
                )
                if level <= 0:
                    state.clear()
        return []

    logic = StatefulLogic(
        update_state,
        "id string, due bigint",
        on_timer=lambda key, due_ms, _: [(*key, due_ms)],
        clock=clock,
    )

    def run_job(spark, source, output, options):
        job = StreamJob(spark, output, options)
        readings_df = job.read(source, SENSOR_READINGS, "id", "ts", "vc").withColumn(
            "time", F.timestamp_seconds("ts")
        )
        fired_timers_df = with_keyed_state(
            readings_df.withWatermark("time", "0 seconds"), ["id"], logic
        )
        return job.keep_current(fired_timers_df, "fired", ["id", "due"])

    return run_job


def test_event_time_timers_fire_once_unless_cancelled(feed):
    job = make_timer_job(EVENT_TIME, 5_000)
    feed.deliver(
        SENSOR_READINGS, ("a", 100, 1), ("a", 101, 1), ("a", 104, 1), ("b", 100, 1)
    )
    assert feed.run(job) == []
    feed.deliver(SENSOR_READINGS, ("b", 107, 0))
    assert feed.run(job) == [("a", 105_000), ("a", 106_000)]
    feed.deliver(SENSOR_READINGS, ("c", 200, 0))
    feed.run(job)
    assert feed.appended("fired") == [("a", 105_000), ("a", 106_000), ("a", 109_000)]


def test_processing_time_timer_fires_while_source_is_idle(feed):
    feed.deliver(SENSOR_READINGS, ("a", 100, 1))
    started_at = time.time()
    with feed.following(make_timer_job(PROCESSING_TIME, 1_000)) as wait_until:
        wait_until(lambda: feed.appended("fired"))
    [(_, due_ms)] = feed.appended("fired")
    assert started_at + 1 <= due_ms / 1000 <= time.time()


def test_wall_clock_triggers_windows_sessions_and_timers(spark, awkward_logs):
    started_at = time.time()
    results_df = sensors.live_clock_windows(spark, awkward_logs, size=2, gap=1, delay=3)
    expected_counts = query_rows(
        awkward_logs,
        "SELECT id, count(*) FROM sensor_readings WHERE id NOTNULL GROUP BY id",
    )
    totals = collect_sorted_rows(
        results_df.groupBy("kind", "id").agg(F.sum("reading_count"))
    )
    assert totals == sorted(
        (kind, *row)
        for kind in ("session", "timer", "window")
        for row in expected_counts
    )
    for kind, _, start, due_at, _, emitted_at in collect_sorted_rows(results_df):
        assert started_at < due_at <= emitted_at <= time.time()
        assert (
            due_at - start >= 0.999
            if kind == "session"
            else due_at - start == pytest.approx(2 if kind == "window" else 3)
        )
