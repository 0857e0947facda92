"""Round-trip tests for each sink, using embedded databases and fake clients for other services."""

import json
import sqlite3
from functools import partial

import pytest
from pyspark.errors import PythonException, StreamingQueryException
from pyspark.sql import functions as F

from millrace.jobs import sensors
from millrace.logs import SENSOR_READINGS
from millrace.sinks.documents import ElasticsearchIndex
from millrace.sinks.hashes import RedisHash
from millrace.sinks.rows import NUM_READERS, DatabaseSink, FolderSink, JdbcTable
from millrace.sinks.tables import AppendTable, UpsertTable
from millrace.sinks.topic import KafkaTopic
from millrace.storage import SharedPath
from millrace.streaming.delivery import MicroBatch
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    write_lines,
)

READINGS_SCHEMA = "id string, ts bigint, vc int"


def create_sqlite_database(tmp_path, table_ddl: str):
    """Create a SQLite database with one table and return a connection factory for it."""
    connect = partial(sqlite3.connect, str(tmp_path / "store.db"), timeout=60)
    connection = connect()
    connection.execute(f"CREATE TABLE {table_ddl}")
    connection.close()
    return connect


def test_database_sink_round_trip(spark, awkward_logs, tmp_path):
    sink = DatabaseSink(
        create_sqlite_database(tmp_path, "levels (id TEXT, ts INTEGER, vc INTEGER)"),
        "levels",
        READINGS_SCHEMA,
        "?",
    )
    stored_df = sensors.insert_sensor_rows(spark, awkward_logs, sink=sink)
    assert_matches_sql(stored_df, sensors.insert_sensor_rows, awkward_logs)


def test_failed_task_commits_no_rows(spark, tmp_path):
    sink = DatabaseSink(
        create_sqlite_database(tmp_path, "numbers (id INTEGER CHECK (id < 5))"),
        "numbers",
        "id bigint",
        "?",
    )
    with pytest.raises(PythonException, match="CHECK constraint"):
        sink.append(spark.range(9, numPartitions=1))
    assert sink.read(spark).isEmpty()


def test_jdbc_sink_round_trip(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    write_lines(tmp_path / "log.csv", ["é ,1,2", ",3,-4", ",3,-4"])
    stored_df = sensors.insert_sensor_rows(
        spark, str(tmp_path / "log.csv"), url="jdbc:derby:memory:levels;create=true"
    )
    assert collect_sorted_rows(stored_df) == [("", 3, -4), ("", 3, -4), ("é ", 1, 2)]


@pytest.mark.parametrize("kind", ["python", "jdbc"])
def test_rows_are_written_exactly_once_after_crash_before_commit(
    spark, feed, tmp_path, monkeypatch, kind
):
    def fail_commit(batch: MicroBatch) -> None:
        raise OSError("the machine is lost")

    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    sink = JdbcTable("jdbc:derby:memory:retried;create=true", "levels")
    if kind == "python":
        sink = DatabaseSink(
            create_sqlite_database(
                tmp_path, "levels (id TEXT, ts INTEGER, vc INTEGER)"
            ),
            "levels",
            READINGS_SCHEMA,
            "?",
        )
    feed.deliver(SENSOR_READINGS, *[("s", 1, 2)] * 3)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is lost"
    ):
        patch.setattr(MicroBatch, "commit", fail_commit)
        feed.run(sensors.insert_sensor_rows_stream, sink=sink)
    assert sink.read(spark).count() == 3
    feed.deliver(SENSOR_READINGS, ("s", 1, 2))
    assert feed.run(sensors.insert_sensor_rows_stream, sink=sink) == [("s", 1, 2)] * 4


@pytest.mark.parametrize("kind", ["python", "jdbc"])
def test_read_partitions_are_balanced_despite_outliers_and_skew(spark, tmp_path, kind):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    sink = JdbcTable("jdbc:derby:memory:shared;create=true", "levels")
    if kind == "python":
        sink = DatabaseSink(
            create_sqlite_database(
                tmp_path, "levels (id TEXT, ts INTEGER, vc INTEGER)"
            ),
            "levels",
            READINGS_SCHEMA,
            "?",
        )
    outliers = [
        (None, None, None),
        ("s", -(2**63), -(2**31)),
        ("s", 2**63 - 1, None),
        ("s", -3, 2),
    ]
    readings = [
        *outliers,
        *(("s", 1_700_000_000, level) for level in range(100 * NUM_READERS)),
    ]
    sink.append(spark.createDataFrame(readings, READINGS_SCHEMA).coalesce(1))
    stored_df = sink.read(spark)
    assert_same_rows(collect_sorted_rows(stored_df), readings)
    assert max(
        collect_sorted_rows(stored_df.groupBy(F.spark_partition_id()).count(), "count")
    ) <= (100 + len(outliers),)


def test_jdbc_table_repr_omits_credentials():
    # Dummy password, used only in this test.
    assert "not-a-secret" not in repr(
        JdbcTable("jdbc:none", "levels", {"password": "not-a-secret"})
    )


def test_folder_sink_append_preserves_existing_rows(spark, tmp_path):
    sink = FolderSink(SharedPath(spark, str(tmp_path / "a table")), "id bigint")
    sink.append(spark.range(2))
    sink.append(spark.range(1))
    assert collect_sorted_rows(sink.read(spark)) == [(0,), (0,), (1,)]


def test_redis_hash_round_trip(spark, awkward_logs, tmp_path):
    connect = create_sqlite_database(
        tmp_path, "hashes (name, field, value, PRIMARY KEY (name, field))"
    )

    class FakeRedisClient:
        def __init__(self, url):
            self.connection = connect()

        def hset(self, name, mapping):
            fields = [(name, *item) for item in mapping.items()]
            with self.connection:
                self.connection.executemany(
                    "REPLACE INTO hashes VALUES (?, ?, ?)", fields
                )

        def hscan_iter(self, name, count):
            return (
                self.connection.execute(
                    "SELECT field, value FROM hashes WHERE name = ?", [name]
                ).fetchall()
                * 2
            )

        def close(self):
            self.connection.close()

    levels_df = sensors.upsert_latest_level(
        spark,
        awkward_logs,
        store=RedisHash("redis://unused", "levels", FakeRedisClient),
    )
    assert_matches_sql(levels_df, sensors.upsert_latest_level, awkward_logs)


def test_elasticsearch_bulk_round_trip_with_host_failover(
    spark, awkward_logs, tmp_path
):
    connect = create_sqlite_database(tmp_path, "documents (id PRIMARY KEY, source)")

    def fake_post(url, body, content_type):
        if url.startswith("http://down"):
            raise ConnectionRefusedError
        lines = [json.loads(line) for line in body.splitlines()]
        with connect() as connection:
            if "/levels/_bulk" in url:
                documents = zip(
                    (action["index"]["_id"] for action in lines[::2]),
                    map(json.dumps, lines[1::2]),
                )
                connection.executemany(
                    "REPLACE INTO documents VALUES (?, ?)", documents
                )
                return {"errors": False}
            scroll_slice, offset = lines[0].get("scroll_id") or (lines[0]["slice"], 0)
            page_sql = "SELECT id, source FROM documents WHERE rowid % ? = ? ORDER BY id LIMIT 100 OFFSET ?"
            rows = connection.execute(
                page_sql, [scroll_slice["max"], scroll_slice["id"], offset]
            ).fetchall()
        hits = [
            {"_id": doc_id, "_source": json.loads(source)} for doc_id, source in rows
        ]
        return {"_scroll_id": [scroll_slice, offset + 100], "hits": {"hits": hits}}

    index = ElasticsearchIndex(
        ["http://down.example", "http://up.example"],
        "levels",
        readers=2,
        post=fake_post,
    )
    documents_df = sensors.index_sensor_documents(spark, awkward_logs, index=index)
    assert_matches_sql(documents_df, sensors.index_sensor_documents, awkward_logs)


def test_rejected_documents_fail_job(spark):
    response = {"errors": True, "items": [{"index": {"error": "full"}}]}
    index = ElasticsearchIndex(
        ["http://up.example"], "levels", post=lambda *_: response
    )
    with pytest.raises(PythonException, match="refused 1 documents"):
        index.append(spark.sql("SELECT '1' AS doc_id, 'text' AS data"))


def test_kafka_topic_sets_writer_options():
    class FakeWriter(dict):
        def format(self, name):
            return FakeWriter(self, format=name)

        def option(self, name, value):
            return FakeWriter(self, **{name: value})

    expected = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "lines",
    }
    assert KafkaTopic("broker.example:9092", "lines").attach(FakeWriter()) == expected


def test_append_table_skips_uncommitted_batch(spark, tmp_path):
    table = AppendTable(SharedPath(spark, str(tmp_path)))
    for batch_id in (0, 1):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    (tmp_path / "batch=1/_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_upserts_with_snapshots_and_retries(spark, tmp_path):
    path = SharedPath(spark, str(tmp_path / "levels"))
    table = UpsertTable(path, ["key"], snapshot_every=2)
    expected = {}
    for batch_id, (key, value) in enumerate(
        [("a", 1), (None, 2), ("b", 3), ("a", None), (None, 5)]
    ):
        for attempt_value in (-1, value):
            table.write(
                spark.createDataFrame([(key, attempt_value)], "key string, value int"),
                batch_id,
            )
        assert (
            not batch_id
            or dict(collect_sorted_rows(table.read_before(batch_id))) == expected
        )
        expected[key] = value
    assert dict(collect_sorted_rows(UpsertTable(path, ["key"]).read())) == expected
    assert not any("levels/batch=3" in file for file in table.read().inputFiles())
