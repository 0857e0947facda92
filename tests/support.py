"""Shared test helpers."""

import os
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from millrace.jobs import get_sql_definition
from millrace.logs import LogSpec

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}


def get_data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_log(
    path: Path, log_spec: LogSpec, rows: Iterable[tuple], columns: Iterable[str] = ()
) -> None:
    """Atomically write rows to a Parquet file, using the given columns or, by default, the log's full schema."""
    row_type = pa.struct(
        [
            (name, _ARROW_TYPES[log_spec.types[name]])
            for name in columns or log_spec.types
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_struct_array(pa.array(list(rows), row_type)), temp_path
    )
    temp_path.rename(path)


def write_lines(path: Path, lines: Iterable[str]) -> None:
    """Atomically write lines to a text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    temp_path.rename(path)


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    def column_to_list(column: pa.ChunkedArray) -> list:
        if not pa.types.is_timestamp(column.type):
            return column.to_pylist()
        return [
            None if micros is None else micros / 1e6
            for micros in column.cast(pa.int64()).to_pylist()
        ]

    return list(zip(*map(column_to_list, table.columns)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), converting timestamps to epoch seconds."""
    rows = _table_to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _run_duckdb_query(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def query_rows(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables in a folder and return the rows as tuples."""
    return _table_to_tuples(_run_duckdb_query(folder, sql))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = Counter(actual)
    expected = Counter(expected)
    extra = actual - expected
    missing = expected - actual
    assert not (
        extra or missing
    ), f"{extra.total()} extra, such as {list(extra)[:3]}; {missing.total()} missing, such as {list(missing)[:3]}"


def assert_matches_sql(result_df: DataFrame, job: Callable, folder: str) -> None:
    """Assert that a job's result matches its SQL definition run in DuckDB over the same tables."""
    expected = _run_duckdb_query(folder, get_sql_definition(job))
    assert result_df.columns == expected.column_names
    assert_same_rows(_table_to_tuples(result_df.toArrow()), _table_to_tuples(expected))
