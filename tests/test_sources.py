"""Tests for reading logs from text files, tables, Kafka topics and custom sources. Malformed lines are synthetic."""

import gzip
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from millrace.functions.text import split_words, parse_log_timestamp
from millrace.jobs import ingest, orders, sensors, shaping, traffic, words
from millrace.logs import ORDERS, SENSOR_READINGS, TEXT_LINES
from millrace.session import default_settings
from millrace.sinks.loads import FileChangedError, IncrementalLoad
from millrace.sources.collection import from_collection
from millrace.sources.custom import ArchiveSource
from millrace.sources.files import LogNotFoundError, SchemaMismatchError, read_log
from millrace.sources.topic import Subscription, to_topic_schema, decode_messages
from tests.support import collect_sorted_rows, write_lines, write_log


def test_split_words_drops_only_trailing_empty_tokens(spark):
    tokens_by_line = {
        "a  b ": ["a", "", "b"],
        " a": ["", "a"],
        "": [""],
        "  ": [],
        "a\t": ["a\t"],
    }
    tokens_df = from_collection(spark, tokens_by_line, "line string").select(
        "line", split_words(F.col("line"))
    )
    assert dict(collect_sorted_rows(tokens_df)) == tokens_by_line


def test_parse_log_timestamp_applies_time_zone_and_returns_null_if_invalid(spark):
    raw_timestamps = [
        "29/02/2024:01:00:00",
        "29/02/2023:01:00:00",
        "01/01/0000:00:00:00",
        "01/01/2024:00:60:00",
        "01/01/2024",
    ]
    parsed_df = from_collection(spark, raw_timestamps, "text string").select(
        "seq", parse_log_timestamp(F.col("text"), "Europe/Paris")
    )
    assert [ts for _, ts in collect_sorted_rows(parsed_df)] == [
        datetime(2024, 2, 29, tzinfo=UTC).timestamp(),
        *[None] * 4,
    ]


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    write_lines(tmp_path / "a.txt", map(str, range(1, 40)))
    write_lines(tmp_path / "b.txt", map(str, range(40, 3_000)))
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress(b"3000\n3001\n"))
    with default_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = collect_sorted_rows(
            read_log(spark, str(tmp_path), TEXT_LINES, "seq", "line")
        )
    assert lines == [(number, str(number)) for number in range(1, 3_002)]


def test_csv_log_preserves_empty_strings(spark, tmp_path):
    write_lines(tmp_path / "order_log.csv", ["1,create,,100", "+1,pay,t 1,0160,extra"])
    assert collect_sorted_rows(read_log(spark, str(tmp_path), ORDERS)) == [
        (1, 1, "create", "", 100),
        (2, 1, "pay", "t 1", 160),
    ]


@pytest.mark.parametrize("line", ["s,oops,3", "s,1", "s, 1,3", "s,1,2147483648"])
def test_malformed_line_fails_job_with_line_and_file_in_error(spark, tmp_path, line):
    write_lines(tmp_path / "readings.csv", ["s,1,2", line])
    with pytest.raises(SparkRuntimeException, match=f"'{line}' of .*readings.csv"):
        sensors.tumbling_event(spark, str(tmp_path)).collect()


def test_rejects_table_with_mismatched_schema(spark):
    spark.sql("SELECT 's' AS id, 1 AS ts, 2.5 AS vc").createOrReplaceTempView("loose")
    assert read_log(spark, "table:loose", SENSOR_READINGS, "id", "ts").dtypes == [
        ("id", "string"),
        ("ts", "bigint"),
    ]
    with pytest.raises(
        SchemaMismatchError,
        match="seq must be bigint but is missing; vc must be int but is decimal",
    ):
        read_log(spark, "table:loose", SENSOR_READINGS, "seq", "vc")


def test_line_based_jobs_read_plain_text_folders(spark, tmp_path):
    write_lines(tmp_path / "one.txt", ["1,2,3,pv,9", "x y"])
    write_lines(tmp_path / "two.txt", ["x"])
    assert collect_sorted_rows(traffic.page_views_from_lines(spark, str(tmp_path))) == [
        (1, 2)
    ]
    assert collect_sorted_rows(words.word_count(spark, str(tmp_path))) == [
        ("1,2,3,pv,9", 1),
        ("x", 2),
        ("y", 1),
    ]


def test_ingest_parses_and_quarantines_feeds_idempotently(spark, tmp_path):
    source_dir = tmp_path / "raw feeds"
    output_dir = tmp_path / "typed"
    write_lines(source_dir / "sensor/1.csv", ["s,1,2", "s,x,2"])
    write_lines(source_dir / "receipt/day/1.csv", ["t,card,5"])
    write_lines(source_dir / "weather/1.csv", ["rain"])
    for _ in range(2):
        ingest.ingest_delimited_logs(spark, str(source_dir), str(output_dir))
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "receipt_log")).drop("batch")
    ) == [(1, "t", "card", 5)]
    assert collect_sorted_rows(
        read_log(spark, str(output_dir), SENSOR_READINGS, "id", "ts", "vc")
    ) == [("s", 1, 2)]
    assert read_log(spark, str(output_dir), ORDERS).isEmpty()
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(str(output_dir / "quarantine")), "line", "status"
    )
    assert quarantined_rows == [("rain", "unknown_feed"), ("s,x,2", "bad_number")]


def test_same_named_files_in_different_folders_are_validated_separately(
    spark, tmp_path
):
    write_lines(tmp_path / "sensor/day 1/part.csv", ["s,1,2", "s,2,2"])
    write_lines(tmp_path / "sensor/day+2/part.csv", ["s,oops,2"])
    assert collect_sorted_rows(
        ingest.ingest_log_files_strict(spark, str(tmp_path))
    ) == [
        ("sensor", "day 1/part.csv", 2, 0, None, 2),
        ("sensor", "day+2/part.csv", 1, 1, 1, 0),
    ]


@pytest.mark.parametrize(
    "job", [ingest.ingest_delimited_logs, ingest.ingest_log_files_strict]
)
def test_incremental_load_ingests_only_new_files(spark, tmp_path, monkeypatch, job):
    def run_load(folder: str) -> list[tuple]:
        job(spark, str(tmp_path / folder), str(tmp_path / "typed"))
        return collect_sorted_rows(
            read_log(spark, str(tmp_path / "typed"), SENSOR_READINGS, "seq", "id")
        )

    write_lines(tmp_path / "monday/sensor/part.csv", ["a,1,2", "b,1,2"])
    write_lines(tmp_path / "tuesday/sensor/part.csv", ["c,1,2"])
    assert run_load("monday") == [(1, "a"), (2, "b")]
    with monkeypatch.context() as patch:
        patch.setattr(IncrementalLoad, "commit", lambda *_, **__: None)
        run_load("tuesday")
    assert run_load("tuesday") == run_load("monday") == [(1, "a"), (2, "b"), (3, "c")]
    write_lines(tmp_path / "monday/sensor/part.csv", ["a,1,2", "b,1,2", "d,1,2"])
    with pytest.raises(FileChangedError, match="part.csv"):
        run_load("monday")


def test_rejected_file_is_loaded_once_fixed(spark, tmp_path):
    for line in ("s,1", "s,1,2"):
        write_lines(tmp_path / "raw/sensor/part.csv", [line])
        ingest.ingest_log_files_strict(
            spark, str(tmp_path / "raw"), str(tmp_path / "typed")
        )
    assert collect_sorted_rows(
        read_log(spark, str(tmp_path / "typed"), SENSOR_READINGS, "id", "vc")
    ) == [("s", 2)]


def test_rejects_source_with_wrong_or_ambiguous_log_type(spark, tmp_path):
    write_lines(tmp_path / "logs/login_log.csv", ["5,10.0.0.1,fail,100"])
    write_lines(tmp_path / "events.csv", ["1,pay,100,100"])
    for job, source in [
        (orders.order_timeout, "logs"),
        (orders.order_timeout, "logs/login_log.csv"),
        (shaping.log_disorder_report, "logs/login_log.csv"),
        (orders.reconcile_payments, "events.csv"),
    ]:
        with pytest.raises(LogNotFoundError):
            job(spark, str(tmp_path / source))
    with pytest.raises(
        SparkRuntimeException, match="whether events.csv holds orders or receipts"
    ):
        orders.order_settlement_from_lines(
            spark, str(tmp_path / "events.csv")
        ).collect()


def test_feed_is_inferred_from_file_name(spark, tmp_path):
    write_lines(tmp_path / "order_log.csv", ["1,create,,0", "1,pay,t,5"])
    write_lines(tmp_path / "receipt_log.csv", ["t,card,6"])
    assert collect_sorted_rows(
        orders.order_settlement_from_lines(spark, str(tmp_path))
    ) == [(1, "paid", "t", "card", 6)]
    assert collect_sorted_rows(traffic.page_views_from_lines(spark, str(tmp_path))) == [
        (0, 0)
    ]


def test_parquet_format_is_detected_from_file_content(spark, tmp_path):
    write_log(tmp_path / "table/000000_0", TEXT_LINES, [("red",)], ["line"])
    write_lines(tmp_path / "text/000000_0", ["PAR1 PAR1"])
    assert collect_sorted_rows(words.word_count(spark, str(tmp_path / "table"))) == [
        ("red", 1)
    ]
    assert collect_sorted_rows(words.word_count(spark, str(tmp_path / "text"))) == [
        ("PAR1", 2)
    ]


def test_access_log_outputs_contain_each_line_exactly_once(
    spark, awkward_logs, tmp_path
):
    status_df = ingest.ingest_access_log(spark, awkward_logs, str(tmp_path))
    requests_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("requests", "quarantine")
    )
    assert collect_sorted_rows(requests_df) == collect_sorted_rows(
        status_df.filter("status = 'ok'").drop("status")
    )
    assert collect_sorted_rows(quarantine_df, "seq", "status") == collect_sorted_rows(
        status_df.filter("status != 'ok'"), "seq", "status"
    )


def test_new_subscription_starts_at_latest_offset():
    assert Subscription("broker.example:9092", "levels", "readers").options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "levels",
        "startingOffsets": "latest",
        "kafka.group.id": "readers",
    }


def test_decodes_kafka_records_into_messages(spark):
    records_df = spark.sql(
        "SELECT null AS key, X'C3A9' AS value, 2 AS partition, 7L AS offset, now() AS timestamp"
    )
    messages_df = decode_messages(to_topic_schema(records_df))
    assert collect_sorted_rows(
        messages_df, "shard", "msg_offset", "status", "message"
    ) == [(2, 7, "ok", "é")]


def test_archive_source_reads_multiple_files_and_row_groups(spark, tmp_path):
    for name, numbers in (
        ("a.parquet", range(100)),
        ("b.parquet", range(0)),
        ("c", range(100, 130)),
        ("_d", [0]),
    ):
        pq.write_table(
            pa.table({"n": pa.array(numbers, pa.int64())}),
            tmp_path / name,
            row_group_size=7,
        )
    source = ArchiveSource(
        {
            "path": str(tmp_path),
            "deliveries": "7",
            "progress": str(tmp_path / "_progress"),
        }
    )
    schema, start_offset, numbers = spark.range(0).toDF("n").schema, {"position": 0}, []
    while (
        end_offset := (reader := source.streamReader(schema)).latestOffset()
    ) != start_offset:
        batches = (
            batch
            for partition in reader.partitions(start_offset, end_offset)
            for batch in reader.read(partition)
        )
        numbers, start_offset = (
            numbers
            + [number for batch in batches for number in batch["n"].to_pylist()],
            end_offset,
        )
    assert numbers == list(range(130))

    spark.dataSource.register(ArchiveSource)
    batch_df = spark.read.format(ArchiveSource.name()).load(
        str(tmp_path), columns="n bigint"
    )
    assert collect_sorted_rows(batch_df) == [(number,) for number in numbers]
