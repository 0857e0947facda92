"""Key-value hash sinks with last-write-wins semantics. Rows have the string columns `field` and `value`."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace.operators.records import map_partitions, to_tuples
from millrace.sinks.rows import RowSink
from millrace.sinks.tables import UpsertTable
from millrace.storage import SharedPath


def _connect_to_redis(url: str) -> Any:
    try:
        import redis
    except ImportError as error:
        raise RuntimeError(
            "writing to Redis needs the 'redis' package on every executor"
        ) from error
    return redis.Redis.from_url(url, decode_responses=True)


class RedisHash(RowSink):
    """A sink for one Redis hash. Each Arrow batch is written with a single `HSET`."""

    def __init__(
        self, url: str, name: str, connect: Callable[[str], Any] = _connect_to_redis
    ):
        self._url = url
        self._name = name
        self._connect = connect

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the given fields. Each field must be unique within `df`."""
        self.append(df)

    def open(self, write_id: str) -> None:
        self._client = self._connect(self._url)

    def write(self, batch: pa.RecordBatch) -> None:
        self._client.hset(
            self._name, mapping=dict(to_tuples(batch, ("field", "value")))
        )

    def close(self, error: BaseException | None) -> None:
        self._client.close()

    def read(self, spark: SparkSession) -> DataFrame:
        def scan_hash(_: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            client = self._connect(self._url)
            try:
                yield from client.hscan_iter(self._name, count=10_000)
            finally:
                client.close()

        # HSCAN has a single cursor and may return a field twice, so read in one partition and deduplicate.
        return map_partitions(
            spark.range(1, numPartitions=1), scan_hash, "field string, value string"
        ).distinct()


class FolderHash:
    """A file-backed substitute for a Redis hash."""

    def __init__(self, folder: SharedPath, name: str):
        self._table = UpsertTable(folder / name, ["field"])

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        self._table.write(df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read()
