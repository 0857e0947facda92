"""The shared file system: small file operations, and scratch space under `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_scoped_folders: ContextVar["OwnFolders | None"] = ContextVar(
    "scoped_folders", default=None
)


class SharedPath:
    """A path on any Hadoop-compatible file system, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self._text.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._text.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(self.spark, self._text.rstrip("/").rpartition("/")[0])

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, which resolves identically on every node."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of the files at or below this path."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def glob(self, pattern: str) -> list["SharedPath"]:
        fs, path = (self / pattern)._hadoop()
        return [
            SharedPath(self.spark, status.getPath().toString())
            for status in fs.globStatus(path) or []
        ]

    def data_files(self) -> Iterator[tuple["SharedPath", int]]:
        """Recursively yield each file and its size, excluding the hidden files that Spark skips."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return
        statuses = fs.listStatusIterator(path)
        while statuses.hasNext():
            status = statuses.next()
            entry = SharedPath(self.spark, status.getPath().toString())
            if not entry.name.startswith(("_", ".")):
                yield from (
                    entry.data_files()
                    if status.isDirectory()
                    else [(entry, status.getLen())]
                )

    def first_data_file(self) -> "SharedPath | None":
        return next((file for file, size in self.data_files() if size), None)

    def starts_and_ends_with(self, magic: bytes) -> bool:
        """Return whether this file starts and ends with a format's `magic` bytes."""
        fs, path = self._hadoop()
        if (length := fs.getFileStatus(path).getLen()) < 2 * len(magic):
            return False
        stream = fs.open(path)
        try:
            header = bytes(stream.readNBytes(len(magic)))
            stream.seek(length - len(magic))
            return header == magic == bytes(stream.readNBytes(len(magic)))
        finally:
            stream.close()

    def make_folder(self) -> None:
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def move_to(self, target: "SharedPath") -> None:
        fs, path = self._hadoop()
        if not fs.rename(path, target._hadoop()[1]):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        fs, path = self._hadoop()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def resolve_task_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a `SharedPath.qualified()` URI to an Arrow file system and path, for Python code running in a task."""
    return FileSystem.from_uri(
        quote(qualified_path.replace("s3a://", "s3://"), safe=":/@")
    )


class OwnFolders:
    """Creates and tracks folders, so that cleanup only ever deletes folders created by this run."""

    def __init__(self) -> None:
        self._made: list[SharedPath] = []

    def make(self, folder: SharedPath) -> SharedPath:
        if not folder.exists():
            folder.make_folder()
            self._made.append(folder)
        return folder

    def remove(self, keep_newest: int = 0) -> None:
        while len(self._made) > keep_newest:
            fs, path = self._made.pop(0)._hadoop()
            fs.delete(path, True)

    def remove_at_exit(self) -> None:
        for folder in self._made:
            fs, path = folder._hadoop()
            fs.deleteOnExit(path)


def _scratch_root(spark: SparkSession) -> SharedPath:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, root)


def create_scratch_folder(spark: SparkSession) -> SharedPath:
    """Create a shared folder that is deleted when the enclosing `scratch_scope`, or else the application, exits."""
    folder = _scratch_root(spark) / f"millrace-{uuid.uuid4().hex}"
    if scope := _scoped_folders.get():
        return scope.make(folder)
    app_scope = OwnFolders()
    app_scope.make(folder)
    app_scope.remove_at_exit()
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block, so that a long-running stream does not accumulate them."""
    folders = OwnFolders()
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        folders.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, which truncates lineage and survives executor loss."""
    return _write_scratch(rows)[0]


@dataclass(frozen=True)
class Stored:
    """A scratch table with the metrics observed on write: row count, size in bytes and any requested aggregates."""

    rows: DataFrame
    count: int
    size: int
    totals: dict[str, object]

    def select(self, *columns: Column | str) -> "Stored":
        """Select or alias a subset of the columns. `size` is unchanged and remains a valid upper bound."""
        return replace(self, rows=self.rows.select(*columns))


def materialize_with_metrics(rows: DataFrame, /, **aggregates: Column) -> Stored:
    """Like `materialize`, but also collect metrics during the write to avoid a second scan."""
    observation = Observation()
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    df, folder = _write_scratch(
        rows.observe(observation, F.count("*").alias("_count"), *agg_exprs)
    )
    metrics = observation.get
    return Stored(df, metrics.pop("_count"), folder.size(), metrics)


def _write_scratch(rows: DataFrame) -> tuple[DataFrame, SharedPath]:
    folder = create_scratch_folder(rows.sparkSession) / "rows"
    rows.write.parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder)), folder
