"""Read a declared log from a catalog table or from files.

A source is `table:NAME` for a catalog table, the path of the log's Parquet or text files, or a folder that
contains several logs by name (`NAME`, `NAME.parquet`, `NAME.csv`, `NAME.txt` or `NAME.log`). A path
named after one log is never read as a different log.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.logs import ALL_LOGS, FEED_LINES, TEXT_LINES, LogSpec
from millrace.sources.text import with_line_numbers, parse_text_columns
from millrace.storage import SharedPath

CATALOG_PREFIX = "table:"
_SUFFIXES = (".parquet", "", ".csv", ".txt", ".log")
_PARQUET_MAGIC = b"PAR1"
_UPCASTABLE_FROM = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
}


class SchemaMismatchError(ValueError):
    """Raised when a column declared by a log is missing from the table or has an incompatible type."""


class LogNotFoundError(ValueError):
    """Raised when a source does not contain the log that a job needs."""


def _find_log_entry(root: SharedPath, log: LogSpec) -> SharedPath | None:
    candidates = (root / f"{log.name}{suffix}" for suffix in _SUFFIXES)
    return next((path for path in candidates if path.exists()), None)


def resolve_log_path(spark: SparkSession, source: str, log: LogSpec) -> SharedPath:
    """Return the path of `log`: its entry in the `source` folder if there is one, otherwise `source` itself.

    The fallback is rejected if `source` is, or contains, a different log. There are two exceptions: raw feeds
    consist of other logs, and any single file can be read as text lines.
    """
    root = SharedPath(spark, source)
    if entry := _find_log_entry(root, log):
        return entry
    others = {
        f"{other.name}{suffix}"
        for other in ALL_LOGS
        if other.name != log.name
        for suffix in _SUFFIXES
    }
    found = root.glob("{" + ",".join(sorted(others)) + "}") or [root] * (
        root.name in others and log is not TEXT_LINES
    )
    if found and log is not FEED_LINES:
        raise LogNotFoundError(f"{source} holds {found[0].name}, but no {log.name}")
    return root


def resolve_sibling_source(spark: SparkSession, source: str, log: LogSpec) -> str:
    """Return the source of `log` for a job that reads several logs. Each must have its own entry in `source`."""
    if str(source).startswith(CATALOG_PREFIX) or not (
        entry := _find_log_entry(SharedPath(spark, source), log)
    ):
        raise LogNotFoundError(
            f"{source} has no entry for {log.name}, and one table or file cannot be several logs"
        )
    return str(entry)


def contains_parquet(path: SharedPath) -> bool:
    """Return whether the path is named `*.parquet` or its first data file is Parquet. Anything else is text."""
    if path.name.endswith(".parquet"):
        return True
    file = path.first_data_file()
    return file is not None and (
        file.name.endswith(".parquet") or file.starts_and_ends_with(_PARQUET_MAGIC)
    )


def list_files(spark: SparkSession, source: str, log: LogSpec) -> dict[str, int]:
    """Map each file of `log` to its size in bytes. The result is empty for a catalog table."""
    if str(source).startswith(CATALOG_PREFIX):
        return {}
    return {
        str(file): size
        for file, size in resolve_log_path(spark, source, log).data_files()
    }


def read_log(
    spark: SparkSession, source: str, log: LogSpec, *columns: str
) -> DataFrame:
    """Read the given columns of `log` (all by default) and validate them against the declared schema."""
    columns = columns or tuple(log.types)
    if str(source).startswith(CATALOG_PREFIX):
        return conform_to_schema(
            spark.table(source.removeprefix(CATALOG_PREFIX)), log, columns
        )
    return read_files(spark, source, log, (), columns)


def read_files(
    spark: SparkSession,
    source: str,
    log: LogSpec,
    files: Sequence[str],
    columns: Sequence[str],
    lines_before: int = 0,
) -> DataFrame:
    """Like `read_log`, but read only `files` (all if empty). Text line numbers start at `lines_before + 1`."""
    log_path = resolve_log_path(spark, source, log)
    paths = list(files) or [str(log_path)]
    if contains_parquet(log_path):
        reader = spark.read.option("basePath", str(log_path)) if files else spark.read
        return conform_to_schema(reader.parquet(*paths), log, columns)
    df = parse_text_columns(
        spark.read.text(paths, recursiveFileLookup=True), log_path, log, columns
    )
    return (
        with_line_numbers(df, lines_before).select(*columns) if "seq" in columns else df
    )


def stream_log(
    spark: SparkSession,
    source: str,
    log: LogSpec,
    *columns: str,
    max_files: int | None = None,
) -> DataFrame:
    """Read a table or folder as a stream. For text files, `seq` is handled as in `parse_text_columns`."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )
    if str(source).startswith(CATALOG_PREFIX):
        return conform_to_schema(
            reader.table(source.removeprefix(CATALOG_PREFIX)), log, columns
        )
    log_path = resolve_log_path(spark, source, log)
    if not contains_parquet(log_path):
        return parse_text_columns(
            reader.text(str(log_path), recursiveFileLookup=True), log_path, log, columns
        )
    if sample_file := log_path.first_data_file():
        conform_to_schema(spark.read.parquet(str(sample_file)), log, columns)
    return reader.schema(log.schema(*columns)).parquet(
        str(log_path), recursiveFileLookup=True
    )


def conform_to_schema(df: DataFrame, log: LogSpec, columns: Sequence[str]) -> DataFrame:
    """Select `columns` cast to their declared types. Integers may be upcast; any other mismatch is an error."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} must be {log.types[column]} but is {actual_types.get(column, 'missing')}"
        for column in columns
        if actual_types.get(column)
        not in (log.types[column], *_UPCASTABLE_FROM.get(log.types[column], ()))
    ]
    if mismatches:
        raise SchemaMismatchError(f"{log.name}: {'; '.join(mismatches)}")
    return df.select(*(F.col(column).cast(log.types[column]) for column in columns))


def filter_by_feed(df: DataFrame, feed: str) -> DataFrame:
    """Return the lines of one raw feed. Text files not named after any feed are assumed to belong to it."""
    return df.filter((F.col("feed") == feed) | F.col("feed").isNull()).drop("feed")
