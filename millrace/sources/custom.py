"""Custom sources built on Spark's Python Data Source API."""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.records import BATCH_ROWS
from millrace.storage import resolve_task_filesystem

_SPLIT_BYTES = 32 * 2**20


def stream_source(
    spark: SparkSession, source: type[DataSource], **options: object
) -> DataFrame:
    """Register a custom data source and read it as a stream with its declared schema."""
    spark.dataSource.register(source)
    return spark.readStream.format(source.name()).options(**options).load()


class ArchiveSource(DataSource):
    """Example source that reads an immutable Parquet archive as one batch or as a stream of micro-batches.

    Options: `path` and `columns` (a DDL schema). Streams also need `deliveries`, the number of micro-batches,
    and `progress`, a file that stores the latest reported offset so that it never regresses after a restart.
    """

    @classmethod
    def name(cls) -> str:
        return "millrace_archive"

    def schema(self) -> str:
        return self.options["columns"]

    def reader(self, schema: StructType) -> DataSourceReader:
        return _ArchiveBatchReader(
            _Archive(self.options["path"], to_arrow_schema(schema))
        )

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        archive = _Archive(self.options["path"], to_arrow_schema(schema))
        return _ArchiveStreamReader(
            archive, int(self.options["deliveries"]), self.options["progress"]
        )


@dataclass
class _FileSplit(InputPartition):
    """An input partition covering a file's rows between the fractions `start / size` and `end / size`."""

    file: str
    start: int
    end: int
    size: int


@dataclass
class _Archive:
    """Parquet files addressed by byte offset into their concatenation, so planning only needs a file listing."""

    path: str
    schema: pa.Schema

    def files(self) -> list[tuple[str, int]]:
        fs, root = resolve_task_filesystem(self.path)
        root_info = fs.get_file_info(root)
        if root_info.is_file:
            return [(root_info.path, root_info.size)]
        entries = fs.get_file_info(FileSelector(root, recursive=True))
        visible = (
            file
            for file in entries
            if not re.search("/[._]", file.path.removeprefix(root.rstrip("/")))
        )
        return sorted((file.path, file.size) for file in visible if file.is_file)

    def size(self) -> int:
        return sum(size for _, size in self.files())

    def shares(self, start: int, end: int) -> list[_FileSplit]:
        splits = []
        for file, size in self.files():
            stop = min(end, size)
            for split_start in range(max(start, 0), stop, _SPLIT_BYTES):
                splits.append(
                    _FileSplit(
                        file, split_start, min(split_start + _SPLIT_BYTES, stop), size
                    )
                )
            start, end = start - size, end - size
        return splits

    def read(self, split: _FileSplit | None) -> Iterator[pa.RecordBatch]:
        if split is None:
            return
        with pq.ParquetFile(
            split.file, filesystem=resolve_task_filesystem(self.path)[0]
        ) as file:
            start, end = (
                file.metadata.num_rows * offset // split.size
                for offset in (split.start, split.end)
            )
            for group_index in range(file.num_row_groups):
                num_rows = file.metadata.row_group(group_index).num_rows
                if start < num_rows and end > 0:
                    table = file.read_row_group(group_index, self.schema.names)[
                        max(start, 0) : end
                    ]
                    yield from table.cast(self.schema).to_batches(BATCH_ROWS)
                start, end = start - num_rows, end - num_rows


@dataclass
class _ArchiveBatchReader(DataSourceReader):
    archive: _Archive

    def partitions(self) -> list[_FileSplit]:
        return self.archive.shares(0, self.archive.size())

    def read(self, partition: _FileSplit | None) -> Iterator[pa.RecordBatch]:
        return self.archive.read(partition)


@dataclass
class _ArchiveStreamReader(DataSourceStreamReader):
    archive: _Archive
    deliveries: int
    progress: str

    def initialOffset(self) -> dict:
        return {"position": 0}

    def latestOffset(self) -> dict:
        fs, progress_path = resolve_task_filesystem(self.progress)
        offset = self.initialOffset()
        if fs.get_file_info(progress_path).is_file:
            with fs.open_input_stream(progress_path) as stream:
                offset = json.loads(stream.read())
        size = self.archive.size()
        if offset["position"] < size:
            offset = {
                "position": min(size, offset["position"] + size // self.deliveries + 1)
            }
            with fs.open_output_stream(f"{progress_path}.next") as stream:
                stream.write(json.dumps(offset).encode())
            fs.move(f"{progress_path}.next", progress_path)
        return offset

    def partitions(self, start: dict, end: dict) -> list[_FileSplit]:
        return self.archive.shares(start["position"], end["position"])

    def read(self, partition: _FileSplit | None) -> Iterator[pa.RecordBatch]:
        return self.archive.read(partition)
