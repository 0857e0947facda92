"""Tests for rerunning replays and for keeping micro-batch cost bounded in long-running streams."""

import pytest
from pyspark.sql import functions as F

from millrace.jobs import ingest, orders, sensors, traffic, words
from millrace.logs import ORDERS, RECEIPTS, SENSOR_READINGS
from millrace.sinks.tables import AppendTable
from millrace.storage import SharedPath
from millrace.streaming import keyed, timers
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.history import HistoryTable
from millrace.streaming.job import StreamOptions
from millrace.streaming.replay import SourceChangedError
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    write_lines,
    write_log,
)

pytestmark = pytest.mark.usefixtures("few_partitions")


@pytest.mark.parametrize(
    ("job", "line", "table"),
    [
        (sensors.resumable_count, "{},1,1", "reading_counts"),
        (words.word_count_stream, "{}", "word_counts"),
    ],
)
def test_rerun_with_default_options_processes_new_file(
    spark, tmp_path, job, line, table
):
    def run_job() -> list[tuple]:
        return collect_sorted_rows(
            job(spark, str(tmp_path / "feed"), str(tmp_path / "out"))
        )

    write_lines(tmp_path / "feed/m.csv", map(line.format, "ab"))
    assert run_job() == [("a", 1), ("b", 1)]
    write_lines(tmp_path / "feed/a.csv", map(line.format, "ac"))
    assert run_job() == [("a", 2), ("b", 1), ("c", 1)]
    output_files = sorted(tmp_path.glob(f"out/{table}/*/*"))
    assert run_job() == [("a", 2), ("b", 1), ("c", 1)]
    assert sorted(tmp_path.glob(f"out/{table}/*/*")) == output_files


def test_replayed_file_must_be_append_only(spark, tmp_path):
    def run_job(*rows: tuple) -> list[tuple]:
        write_log(tmp_path / "log.parquet", SENSOR_READINGS, rows, ["seq", "id"])
        return collect_sorted_rows(
            sensors.resumable_count(
                spark, str(tmp_path / "log.parquet"), str(tmp_path / "out")
            )
        )

    assert run_job((5, "a")) == [("a", 1)]
    assert run_job((5, "a"), (6, "a")) == [("a", 2)]
    with pytest.raises(SourceChangedError):
        run_job((4, "b"), (5, "a"), (6, "a"))


@pytest.mark.parametrize(
    "job",
    [
        sensors.keyed_process_count,
        sensors.count_sliding,
        sensors.rolling_level_extremes_stream,
        sensors.rising_level_alert_stream,
    ],
)
def test_micro_batch_writes_state_only_for_updated_keys(feed, job):
    feed.deliver(SENSOR_READINGS, *((f"s{n}", 1, 5) for n in range(20_000)))
    feed.run(job)
    feed.deliver(SENSOR_READINGS, ("s7", 9, 6))
    assert any("s7" in row and 20_001 in row for row in feed.run(job))
    assert feed.state("keyed/batch=1", "id") == [("s7",)]


def test_running_counts_use_state_store(feed):
    write_lines(feed.source / "1.txt", [f"w{n}" for n in range(20_000)])
    feed.run(words.word_count_running)
    write_lines(feed.source / "2.txt", ["w7 w7"])
    assert feed.run(words.word_count_running)[-2:] == [
        (20_001, 0, "w7", 2),
        (20_001, 1, "w7", 3),
    ]
    assert not [
        *feed.output.glob("_state/carried/**/*.parquet"),
        *feed.output.glob("_state/keyed"),
    ]


def test_state_retains_only_pending_timers(feed):
    feed.deliver(SENSOR_READINGS, ("a", 1, 0), ("b", 9, 0))
    assert feed.run(sensors.timer_event_stream) == [("a", 1, 6, 2)]
    feed.deliver(SENSOR_READINGS, ("a", 10, 0))
    assert feed.run(sensors.timer_event_stream) == [("a", 1, 6, 2)]
    assert feed.state("carried/1/timers", "id") == [("b",)]


def test_default_silence_alerts_skip_callbacks_and_retain_only_pending_timers(
    feed, monkeypatch
):
    monkeypatch.delattr(timers, "_firing_timers")
    feed.deliver(SENSOR_READINGS, ("a", 1, 0), ("b", 6, 0), ("c", 6, 0))
    assert feed.run(sensors.sensor_silence_alerts) == [(1, "a", 6, False)]
    feed.deliver(SENSOR_READINGS, ("b", 6, 0), ("c", 11, 0), ("a", 2, 0), ("b", 7, 0))
    fired_alerts = [(1, "a", 6, False), (2, "b", 11, False), (6, "a", 7, False)]
    assert feed.run(sensors.sensor_silence_alerts) == fired_alerts
    assert feed.state("carried/1/timers", "id") == [("b",), ("c",)]
    assert feed.run(sensors.sensor_silence_alerts, "finish") == sorted(
        [*fired_alerts, (5, "c", 16, True), (7, "b", 12, True)]
    )


def test_snapshots_drop_reconciled_keys(feed, monkeypatch):
    monkeypatch.setattr(keyed, "_SNAPSHOT_EVERY", 2)
    feed.deliver(ORDERS, (1, "pay", "t", 0), (2, "pay", "u", 0))
    for tx_id in "tvu":
        feed.deliver(RECEIPTS, (tx_id, "card", 0))
        matches = feed.run(orders.reconcile_in_arrival_order_stream)
    assert [match[2] for match in matches] == ["t", "u"]
    assert feed.state("keyed_snapshots/batch=1", "tx_id") == [("u",), ("v",)]


def test_old_keyed_state_is_cleaned_up_while_streaming(
    spark, awkward_logs, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "_SNAPSHOT_EVERY", 2)
    result = sensors.keyed_process_count(
        spark, awkward_logs, str(tmp_path), StreamOptions(deliveries=7)
    )
    assert_matches_sql(result, sensors.keyed_process_count, awkward_logs)
    assert len(list(tmp_path.glob("_state/keyed*/batch=*"))) == 4


def test_micro_batch_does_not_list_previous_batch_folders(
    spark, awkward_logs, monkeypatch
):
    listed_tables = []
    original_batches = AppendTable.batches
    monkeypatch.setattr(
        AppendTable,
        "batches",
        lambda table: listed_tables.append(table.path.name) or original_batches(table),
    )
    traffic.hourly_traffic_stream(spark, awkward_logs)
    assert sorted(listed_tables) == ["hourly_traffic", "hourly_traffic_snapshots"]


def test_very_late_row_reads_only_nearby_history_partitions(spark, tmp_path):
    folder = SharedPath(spark, str(tmp_path))
    seconds_per_day = 86_400
    history = HistoryTable(folder / "history", "ts", reach=1800)
    first_batch = MicroBatch(
        spark.range(30).select((F.col("id") * seconds_per_day + 1000).alias("ts")),
        0,
        folder,
    )
    history.add(first_batch)
    first_batch.commit()
    second_batch = MicroBatch(
        spark.createDataFrame([(0,), (29 * seconds_per_day,)], "ts bigint"), 1, folder
    )
    for _ in range(2):
        history.add(second_batch)
    assert collect_sorted_rows(history.near(second_batch)) == [
        (1000,),
        (29 * seconds_per_day + 1000,),
    ]
    assert len(history.near(second_batch).inputFiles()) == 4


def test_state_store_excludes_payload(spark, awkward_logs, tmp_path):
    ingest.consume_sensor_topic(
        spark, awkward_logs, str(tmp_path), StreamOptions(deliveries=1)
    )
    state_schemas = b"".join(
        path.read_bytes()
        for path in tmp_path.glob("_state/checkpoint/state/*/0/_metadata/schema")
    )
    assert b"msg_offset" in state_schemas and b"payload" not in state_schemas
