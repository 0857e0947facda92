"""Append rows to SQL tables through JDBC or a user-defined sink."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from itertools import chain
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from millrace.operators.records import map_partitions, to_tuples
from millrace.storage import SharedPath, resolve_task_filesystem

# Name suffix of a table's commit log, which records the IDs of committed writes in its `piece` column.
_COMMIT_LOG_TABLE = "_pieces"
_PIECE_COLUMN_DDL = "piece VARCHAR(200)"

# Default number of parallel connections for reading a table, and the number of rows per fetch.
NUM_READERS = 8
_FETCH_SIZE = 10_000


def _shares(
    schema: StructType, readers: int, quote: Callable[[str], str] = str
) -> list[str]:
    """Build SQL predicates that assign each row of a table to exactly one of `readers` partitions.

    Rows are partitioned by modulo over all integer columns. With a single column, an outlier would skew range
    partitioning and a frequent value would skew modulo. A table without integer columns gets one partition.
    """
    integer_cols = [
        quote(column.name)
        for column in schema
        if isinstance(column.dataType, IntegralType)
    ]
    if readers < 2 or not integer_cols:
        return ["1 = 1"]
    mod_sum = " + ".join(
        f"COALESCE(ABS(MOD({name}, {readers})), 0)" for name in integer_cols
    )
    return [
        f"MOD({mod_sum}, {readers}) = {partition_id}" for partition_id in range(readers)
    ]


class RowSink:
    """Base class for user-defined sinks. Each non-empty task opens its own copy, writes to it and always closes it."""

    def open(self, write_id: str) -> None:
        """Open a connection. `write_id` identifies this partition of the append, and is stable across task retries."""

    def write(self, batch: pa.RecordBatch) -> None:
        """Write a batch of rows."""
        raise NotImplementedError

    def close(self, error: BaseException | None) -> None:
        """Commit unless there was an `error`, and disconnect."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read back the target's contents, for jobs that return them."""
        raise NotImplementedError

    def append(self, df: DataFrame, append_id: str | None = None) -> None:
        """Append `df`. An append that may be replayed, such as a micro-batch, should have a unique `append_id`."""
        append_id = append_id or uuid.uuid4().hex

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is not None:
                self._write_piece(
                    f"{append_id}-{TaskContext.get().partitionId()}",
                    chain([first_batch], batches),
                )
            return iter(())

        df.mapInArrow(write_partition, "nothing int").write.format("noop").mode(
            "append"
        ).save()

    def _write_piece(self, write_id: str, batches: Iterator[pa.RecordBatch]) -> None:
        self.open(write_id)
        try:
            for batch in batches:
                self.write(batch)
        except BaseException as error:
            self.close(error)
            raise
        self.close(None)


class DatabaseSink(RowSink):
    """Inserts rows through a Python DB-API connection in one transaction per task, so a failed task writes nothing.

    The same transaction records the write ID in the commit log `TABLE_pieces`, which makes task retries idempotent.
    The table is read back by `readers` tasks; pass 1 if the database has no `MOD` function.
    """

    def __init__(
        self,
        connect: Callable[[], Any],
        table: str,
        schema: str,
        placeholder: str = "%s",
        readers: int = NUM_READERS,
    ):
        self._connect, self._schema = connect, schema
        self._shares = _shares(StructType.fromDDL(schema), readers)
        self._columns = StructType.fromDDL(schema).names
        column_list = ", ".join(self._columns)
        placeholders = ", ".join([placeholder] * len(self._columns))
        self._insert = f"INSERT INTO {table} ({column_list}) VALUES ({placeholders})"
        self._select = f"SELECT {column_list} FROM {table}"
        self._ledger = table + _COMMIT_LOG_TABLE
        self._placeholder = placeholder

    def append(self, df: DataFrame, append_id: str | None = None) -> None:
        with closing(self._connect()) as connection:
            connection.cursor().execute(
                f"CREATE TABLE IF NOT EXISTS {self._ledger} ({_PIECE_COLUMN_DDL} PRIMARY KEY)"
            )
            connection.commit()
        super().append(df, append_id)

    def open(self, write_id: str) -> None:
        self._connection, self._piece, self._is_known = self._connect(), write_id, None

    def write(self, batch: pa.RecordBatch) -> None:
        cursor = self._connection.cursor()
        if self._is_known is None:
            cursor.execute(
                f"SELECT 1 FROM {self._ledger} WHERE piece = {self._placeholder}",
                [self._piece],
            )
            self._is_known = bool(cursor.fetchall())
            if not self._is_known:
                # If two task attempts run concurrently, the primary key lets only one of them commit.
                cursor.execute(
                    f"INSERT INTO {self._ledger} VALUES ({self._placeholder})",
                    [self._piece],
                )
        if not self._is_known:
            cursor.executemany(self._insert, list(to_tuples(batch, self._columns)))

    def close(self, error: BaseException | None) -> None:
        try:
            if error is None:
                self._connection.commit()
        finally:
            self._connection.close()

    def read(self, spark: SparkSession) -> DataFrame:
        def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for partition_id in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                with closing(self._connect()) as connection:
                    cursor = connection.cursor()
                    cursor.execute(f"{self._select} WHERE {self._shares[partition_id]}")
                    while rows := cursor.fetchmany(_FETCH_SIZE):
                        yield from map(tuple, rows)

        return map_partitions(
            spark.range(len(self._shares), numPartitions=len(self._shares)),
            read_partition,
            self._schema,
        )


class FolderSink(RowSink):
    """A file-backed substitute for a SQL table. A task's file appears only once complete, and a retry overwrites it."""

    def __init__(self, folder: SharedPath, schema: str):
        folder.make_folder()
        self._folder = folder.qualified()
        self._schema = schema

    def open(self, write_id: str) -> None:
        self._system, folder = resolve_task_filesystem(self._folder)
        self._draft, self._file = (
            f"{folder}/_{uuid.uuid4().hex}",
            f"{folder}/{write_id}.parquet",
        )
        self._writer = None

    def write(self, batch: pa.RecordBatch) -> None:
        if self._writer is None:
            self._writer = pq.ParquetWriter(
                self._draft, batch.schema, filesystem=self._system
            )
        self._writer.write_batch(batch)

    def close(self, error: BaseException | None) -> None:
        if self._writer is not None:
            self._writer.close()
        if error is None:
            self._system.move(self._draft, self._file)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._schema).parquet(self._folder)


@dataclass(frozen=True)
class JdbcTable:
    """A table accessed through JDBC. Spark opens one connection per task and inserts in batches.

    `options` holds `user`, `password` and any Spark JDBC option. Reads use `numPartitions` tasks, by default
    `NUM_READERS`, partitioned by range if a `partitionColumn` is given and by modulo otherwise.
    """

    url: str
    table: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def append(self, df: DataFrame, append_id: str | None = None) -> None:
        """Append `df`. With an `append_id`, rows are written exactly once, even if the append or its tasks are retried.

        In that case they are written to a staging table first. One transaction then moves them to the target and
        records the ID in the commit log `TABLE_pieces`.
        """
        if append_id is None:
            df.write.jdbc(self.url, self.table, "append", self.options)
            return
        spark = df.sparkSession
        commit_log = self.table + _COMMIT_LOG_TABLE
        empty_log_writer = spark.createDataFrame([], "piece string").write.option(
            "createTableColumnTypes", _PIECE_COLUMN_DDL
        )
        empty_log_writer.jdbc(self.url, commit_log, "ignore", self.options)
        df.limit(0).write.jdbc(self.url, self.table, "ignore", self.options)
        if (
            spark.read.jdbc(self.url, commit_log, properties=self.options)
            .filter(F.col("piece") == append_id)
            .isEmpty()
        ):
            staging_table = (
                f"{self.table}_{uuid.uuid5(uuid.NAMESPACE_URL, append_id).hex[:12]}"
            )
            df.write.jdbc(self.url, staging_table, "overwrite", self.options)
            self._move(df, staging_table, append_id)

    def _move(self, df: DataFrame, staging_table: str, append_id: str) -> None:
        java = df.sparkSession._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.options)
        expected_count = df.count()
        target_cols = {
            column.lower(): column for column in self.read(df.sparkSession).columns
        }
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            column_list = ", ".join(
                quote + target_cols[column.lower()] + quote for column in df.columns
            )
            connection.setAutoCommit(False)
            try:
                statement = connection.createStatement()
                inserted_count = statement.executeLargeUpdate(
                    f"INSERT INTO {self.table} ({column_list}) SELECT * FROM {staging_table}"
                )
                if inserted_count != expected_count:
                    raise OSError(
                        f"{staging_table} holds {inserted_count} rows instead of {expected_count}, as a task ran twice; try again"
                    )
                log_insert = connection.prepareStatement(
                    f"INSERT INTO {self.table}{_COMMIT_LOG_TABLE} VALUES (?)"
                )
                log_insert.setString(1, append_id)
                log_insert.executeUpdate()
                statement.executeUpdate(f"DROP TABLE {staging_table}")
                connection.commit()
            finally:
                connection.rollback()

    def read(self, spark: SparkSession) -> DataFrame:
        table_df = spark.read.jdbc(self.url, self.table, properties=self.options)
        options = {name.lower(): value for name, value in self.options.items()}
        if "partitioncolumn" in options:
            return table_df
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        predicates = _shares(
            table_df.schema,
            int(options.get("numpartitions", NUM_READERS)),
            dialect.quoteIdentifier,
        )
        return spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=self.options
        )
