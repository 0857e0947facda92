"""Record-at-a-time user-defined functions.

Input records are named tuples, and results are plain tuples in schema order. Both are transferred between
the JVM and Python in Arrow batches. Prefer column expressions whenever they can express the logic.
"""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.plans.slices import Slicing

GroupFunction = Callable[[tuple, Iterator[tuple]], Iterable[tuple]]

BATCH_ROWS = 10_000
_MAX_BUFFER_ROWS = 200_000


class TaskFunction:
    """A record function that holds a resource, such as a connection, for the lifetime of a task."""

    def setup(self, context: TaskContext) -> None:
        """Called once before the task's first record."""

    def map(self, record: tuple) -> tuple:
        """Return the result for one record."""
        raise NotImplementedError

    def teardown(self) -> None:
        """Called once after the task's last record, even if processing fails."""


def run_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal keys."""
    is_start = np.arange(batch.num_rows) == 0
    for key in keys:
        codes = (
            batch.column(key)
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        is_start[1:] |= codes[1:] != codes[:-1]
    return is_start


def positions_in_run(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return each row's zero-based position within its run of equal keys."""
    index = np.arange(batch.num_rows)
    return index - np.maximum.accumulate(index * run_start_mask(batch, keys))


def combine_batches(
    batches: Iterable[pa.RecordBatch],
    combiner: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run a map-side combine in bounded memory. `combiner` is also applied to its own output."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFER_ROWS:
            buffer = [combiner(pa.concat_batches(buffer))]
            if len(buffer[0]) > _MAX_BUFFER_ROWS // 2:
                yield buffer.pop()
    if buffer:
        yield combiner(pa.concat_batches(buffer))


def to_tuples(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
    """Convert the given columns of an Arrow batch to one tuple per row."""
    if not columns:
        return repeat((), batch.num_rows)
    return zip(*(_to_list(batch.column(name)) for name in columns))


def _to_list(values: pa.Array) -> list:
    """Equivalent to `values.to_pylist()`, but several times faster for common types."""
    if values.null_count:
        result = np.full(len(values), None)
        result[values.is_valid().to_numpy(zero_copy_only=False)] = np.fromiter(
            _to_list(values.drop_null()), object
        )
        return result.tolist()
    if (
        pa.types.is_string(values.type)
        or pa.types.is_integer(values.type)
        or pa.types.is_boolean(values.type)
    ):
        return values.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_timestamp(values.type):
        encoded = values.dictionary_encode()
        return list(
            map(encoded.dictionary.to_pylist().__getitem__, _to_list(encoded.indices))
        )
    return values.to_pylist()


def _make_record_factory(columns: Sequence[str]) -> Callable[[tuple], tuple]:
    return partial(tuple.__new__, namedtuple("Record", columns, rename=True))


def to_records(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[tuple]:
    """Convert Arrow batches to named tuples."""
    return map(
        _make_record_factory(columns),
        chain.from_iterable(to_tuples(batch, columns) for batch in batches),
    )


def to_groups(
    batches: Iterable[pa.RecordBatch], group_cols: Sequence[str], columns: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Yield (group key, record iterator) pairs from Arrow batches sorted by `group_cols`."""
    make_record = _make_record_factory(columns)

    def split_into_runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, list[tuple]]]:
        records = list(map(make_record, to_tuples(batch, columns)))
        run_starts = np.flatnonzero(run_start_mask(batch, group_cols))
        runs = (
            records[start:end]
            for start, end in pairwise([*run_starts.tolist(), len(records)])
        )
        return zip(to_tuples(batch.take(run_starts), group_cols), runs)

    for group_key, keyed_runs in groupby(
        chain.from_iterable(map(split_into_runs, batches)), itemgetter(0)
    ):
        yield group_key, chain.from_iterable(map(itemgetter(1), keyed_runs))


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow batches."""
    rows, row_type = iter(rows), pa.struct(schema)
    while chunk := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Map each partition's Arrow batches to zero or more tuples matching `schema`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: to_batches(func(batches), arrow_schema), schema
    )


def map_records(
    df: DataFrame, func: Callable[[tuple], tuple], schema: str
) -> DataFrame:
    """Map each record of a table or stream to exactly one row."""
    columns = df.columns
    return map_partitions(
        df, lambda batches: map(func, to_records(batches, columns)), schema
    )


def flat_map_records(
    df: DataFrame, func: Callable[[tuple], Iterable[tuple]], schema: str
) -> DataFrame:
    """Map each record of a table or stream to zero or more rows."""
    columns = df.columns

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return chain.from_iterable(map(func, to_records(batches, columns)))

    return map_partitions(df, process_partition, schema)


def map_with_task_function(
    df: DataFrame, task_func: TaskFunction, schema: str
) -> DataFrame:
    """Map each record of a table or stream to one row, calling `setup` and `teardown` once per task."""
    columns = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_func.setup(TaskContext.get())
        try:
            yield from to_batches(
                map(task_func.map, to_records(batches, columns)), arrow_schema
            )
        finally:
            task_func.teardown()

    return df.mapInArrow(process_partition, schema)


def flat_map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    func: GroupFunction,
    schema: StructType | str,
) -> DataFrame:
    """Call `func(group_key, records)` for each group. Records hold the other columns, sorted by `order_cols`.

    Small groups share an Arrow batch and large groups span several, so both are handled efficiently.
    """
    columns = [name for name in df.columns if name not in group_cols]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for group_key, records in to_groups(batches, group_cols, columns):
            yield from func(group_key, records)

    return map_partitions(
        Slicing(tuple(group_cols), tuple(order_cols)).sort(df),
        process_partition,
        schema,
    )
