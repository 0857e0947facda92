"""Keyed stateful processing: apply user logic to each key's records in order.

The logic is inherently sequential, but a hot key can still be split across tasks. With a `StateSummarizer`,
the key's slices are summarized in parallel, the summaries determine each slice's start state, and the slices
are then processed in parallel. Without one, each key is streamed through a single task in bounded memory.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from millrace.operators.records import (
    BATCH_ROWS,
    flat_map_groups,
    flat_map_records,
    map_partitions,
    to_groups,
)
from millrace.plans.slices import KEY_HASH_COL, SLICE_COL, Slicing

Handler = Callable[[tuple, tuple, tuple], tuple[tuple, Iterable[tuple]]]

# Merged inputs are sorted by arrival order, with ties broken in favor of the first input.
MERGED_ORDER = ("seq", "input_no")

MAIN_OUTPUT = "main"
STATE_COLUMN = "_state"
_EMITTED_COLUMN = "_emitted"
_END_COLUMN = "_end"


@dataclass(frozen=True)
class StateSummarizer:
    """Summarizes the state change caused by a sequence of records, independently of the start state.

    `summarize(key, records)` reduces one or more records to a compact summary. `advance(state, summary)`
    returns the state that would result from processing those records.
    """

    summarize: Callable[[tuple, Iterator[tuple]], Any]
    advance: Callable[[tuple, Any], tuple]


@dataclass(frozen=True)
class KeyedLogic:
    """User-defined stateful logic, applied per key.

    `handle(key, state, record)` returns the key's new state and the rows to emit. It must have no side effects.
    States and emitted rows are tuples of plain values in schema order.

    `on_end(key, state)` returns the rows to emit for any state remaining when a stream's input ends.

    `thin_out(df, group_cols, order_cols)` is an optional pre-filter. It uses column expressions to drop records
    that affect neither state nor output before they reach Python. Windows partitioned by `group_cols` and ordered
    by `order_cols` need no extra shuffle. It must keep rows whose order columns are null.
    """

    handle: Handler
    initial: tuple
    state_schema: str
    output_schema: str
    shortcut: StateSummarizer | None = None
    on_end: Callable[[tuple, tuple], Iterable[tuple]] | None = None
    thin_out: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame] | None = (
        None
    )

    def has_state(self) -> Column:
        """Return whether `STATE_COLUMN` differs from the initial state, which does not need to be stored."""
        return F.col(STATE_COLUMN) != F.struct(*map(F.lit, self.initial)).cast(
            StructType.fromDDL(self.state_schema)
        )


class SideOutput(NamedTuple):
    """Wraps an emitted `row` to route it to the named side output."""

    output: str
    row: tuple


def with_side_outputs(logic: KeyedLogic, **schemas: str) -> KeyedLogic:
    """Let `logic` emit `SideOutput` rows to named outputs with their own schemas. Read them with `select_output`."""
    schemas = {MAIN_OUTPUT: logic.output_schema, **schemas}
    output_indices = {name: index for index, name in enumerate(schemas)}

    def route(emitted: tuple) -> tuple:
        output, row = (
            emitted if isinstance(emitted, SideOutput) else (MAIN_OUTPUT, emitted)
        )
        return (
            *[None] * output_indices[output],
            row,
            *[None] * (len(output_indices) - output_indices[output] - 1),
        )

    def handle(key: tuple, state: tuple, record: tuple) -> tuple[tuple, list[tuple]]:
        state, emitted = logic.handle(key, state, record)
        return state, list(map(route, emitted))

    combined_schema = StructType(
        [
            StructField(name, StructType.fromDDL(schema))
            for name, schema in schemas.items()
        ]
    )
    on_end = logic.on_end and (lambda key, state: map(route, logic.on_end(key, state)))
    return replace(
        logic, handle=handle, output_schema=combined_schema.toDDL(), on_end=on_end
    )


def select_output(emitted_df: DataFrame, output_name: str = MAIN_OUTPUT) -> DataFrame:
    """Select one output's rows from a DataFrame with one struct column per output."""
    return emitted_df.where(F.col(output_name).isNotNull()).select(f"{output_name}.*")


@dataclass(frozen=True)
class ProcessResult:
    """Emitted rows and final states, held in one DataFrame so that both are computed in a single pass."""

    rows: DataFrame
    keys: tuple[str, ...]

    @property
    def emitted(self) -> DataFrame:
        return select_output(self.rows, _EMITTED_COLUMN)

    @property
    def states(self) -> DataFrame:
        """Each key and its `STATE_COLUMN` after its last record."""
        end_states = select_output(self.rows, _END_COLUMN)
        return (
            end_states.groupBy(*self.keys).agg(
                F.max_by(STATE_COLUMN, SLICE_COL).alias(STATE_COLUMN)
            )
            if SLICE_COL in end_states.columns
            else end_states
        )


def process_by_key(
    df: DataFrame,
    keys: Sequence[str],
    logic: KeyedLogic,
    order_cols: Sequence[str] = ("seq",),
) -> DataFrame:
    """Apply `logic` to each key's records in order and return the emitted rows. Records hold the non-key columns."""
    return _run_keyed_process(
        df, _plan_slicing(df, keys, order_cols, logic), logic, None, with_states=False
    ).emitted


def resume_by_key(
    df: DataFrame,
    keys: Sequence[str],
    logic: KeyedLogic,
    states: DataFrame | None,
    order_cols: Sequence[str] = ("seq",),
    outline: DataFrame | None = None,
) -> ProcessResult:
    """Like `process_by_key`, but resume from the `states` produced by an earlier part of the log.

    `outline` has the same key and order columns as `df` but is cheaper to read. If given, it is scanned
    instead of `df` to detect hot keys.
    """
    slicing = _plan_slicing(df if outline is None else outline, keys, order_cols, logic)
    return _run_keyed_process(df, slicing, logic, states, with_states=True)


def finalize_keys(
    states: DataFrame, keys: Sequence[str], logic: KeyedLogic
) -> DataFrame:
    """Return the rows that `logic.on_end` emits for the `states` remaining at the end of the input."""
    remaining_states = states.select(*keys, STATE_COLUMN)
    return flat_map_records(
        remaining_states,
        lambda row: logic.on_end(row[:-1], tuple(row[-1].values())),
        logic.output_schema,
    )


def merge_inputs(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Union two tables or streams with different schemas, for use with `dispatch_by_input` and `MERGED_ORDER`."""
    first_df = first_df.withColumn("input_no", F.lit(0))
    second_df = second_df.withColumn("input_no", F.lit(1))
    return first_df.unionByName(second_df, allowMissingColumns=True)


def dispatch_by_input(on_first: Handler, on_second: Handler) -> Handler:
    """Dispatch each merged record to the handler for its input. Both handlers share the key's state."""
    return lambda key, state, record: (on_second if record.input_no else on_first)(
        key, state, record
    )


def _plan_slicing(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], logic: KeyedLogic
) -> Slicing:
    return (
        Slicing.plan(df, keys, order_cols)
        if logic.shortcut
        else Slicing(tuple(keys), tuple(order_cols))
    )


def _run_keyed_process(
    df: DataFrame,
    slicing: Slicing,
    logic: KeyedLogic,
    states: DataFrame | None,
    with_states: bool,
) -> ProcessResult:
    records = slicing.label(df)
    # State rows have null order columns, so they sort before the records that resume from them.
    start_states = df.limit(0).withColumn(
        STATE_COLUMN, F.lit(None).cast(StructType.fromDDL(logic.state_schema))
    )
    start_states = slicing.label(
        start_states
        if states is None
        else start_states.unionByName(states, allowMissingColumns=True)
    )
    if slicing.cuts:
        start_states = start_states.unionByName(
            _compute_slice_start_states(records, start_states, slicing, logic),
            allowMissingColumns=True,
        )
    processed_df = _apply_logic_to_groups(
        records.unionByName(start_states, allowMissingColumns=True),
        slicing,
        logic,
        with_states,
    )
    return ProcessResult(processed_df, slicing.keys)


def _compute_slice_start_states(
    records: DataFrame, states: DataFrame, slicing: Slicing, logic: KeyedLogic
) -> DataFrame:
    """Compute the start state of each hot-key slice, except the slice that already holds the key's prior state."""
    key_offset = len(slicing.group) - len(slicing.keys)
    hot_states = states.where(slicing.is_hot).select(
        KEY_HASH_COL, *slicing.keys, SLICE_COL, STATE_COLUMN
    )
    hot_records = _partition_and_sort(records.where(slicing.is_hot), slicing, logic)
    group_cols = slicing.group
    columns = hot_records.drop(*slicing.group).columns

    def summarize_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for group_key, group_records in to_groups(batches, group_cols, columns):
            yield *group_key, pickle.dumps(
                logic.shortcut.summarize(group_key[key_offset:], group_records)
            )

    def propagate_state(key: tuple, slices: Iterator[tuple]) -> Iterator[tuple]:
        state, seeded_slice_id = logic.initial, None
        for slice_id, prior_state, summary in slices:
            if summary is None:
                state = tuple(prior_state.values())
                seeded_slice_id = slice_id
                continue
            if slice_id != seeded_slice_id:
                yield *key, slice_id, state
            state = logic.shortcut.advance(state, pickle.loads(summary))

    schema = (
        records.select(*slicing.group).schema.toNullable().add("_summary", "binary")
    )
    summaries = map_partitions(hot_records, summarize_slices, schema)
    states_and_summaries = hot_states.unionByName(summaries, allowMissingColumns=True)
    key_cols = (KEY_HASH_COL, *slicing.keys)
    return flat_map_groups(
        states_and_summaries,
        key_cols,
        (SLICE_COL, "_summary"),
        propagate_state,
        hot_states.schema.toNullable(),
    )


def _partition_and_sort(
    labeled_df: DataFrame, slicing: Slicing, logic: KeyedLogic
) -> DataFrame:
    """Partition records by group, sort within partitions, and apply the logic's pre-filter, if any."""
    sorted_df = slicing.sort(labeled_df)
    if logic.thin_out is None:
        return sorted_df
    return logic.thin_out(sorted_df, slicing.group, slicing.order).sortWithinPartitions(
        *slicing.group, *slicing.order
    )


def _apply_logic_to_groups(
    labeled_df: DataFrame, slicing: Slicing, logic: KeyedLogic, with_states: bool
) -> DataFrame:
    """Apply `logic` to every group defined by `slicing`."""
    group_cols = slicing.group
    key_offset = len(slicing.group) - len(slicing.keys)
    sorted_df = _partition_and_sort(labeled_df, slicing, logic)
    columns = [
        name for name in sorted_df.columns if name not in (*group_cols, STATE_COLUMN)
    ] + [STATE_COLUMN]
    end_state_schema = labeled_df.select(*group_cols, STATE_COLUMN).schema.toNullable()
    schema = (
        StructType()
        .add(_EMITTED_COLUMN, StructType.fromDDL(logic.output_schema))
        .add(_END_COLUMN, end_state_schema)
    )
    emitted_type, end_state_type = to_arrow_schema(schema).types

    def flush_buffers(emitted: list[tuple], end_states: list[tuple]) -> pa.RecordBatch:
        """Drain both buffers into a two-column batch, padding the shorter column with nulls."""
        arrays = [pa.array(emitted, emitted_type), pa.array(end_states, end_state_type)]
        emitted.clear()
        end_states.clear()
        num_rows = max(map(len, arrays))
        padded = [
            pa.concat_arrays([array, pa.nulls(num_rows - len(array), array.type)])
            for array in arrays
        ]
        return pa.RecordBatch.from_arrays(padded, [_EMITTED_COLUMN, _END_COLUMN])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        handle, emitted, end_states = logic.handle, [], []
        for group_key, records in to_groups(batches, group_cols, columns):
            key, state = group_key[key_offset:], logic.initial
            for record in records:
                if record[-1] is not None:
                    state = tuple(record[-1].values())
                    continue
                state, results = handle(key, state, record)
                if results:
                    emitted += results
                    if len(emitted) >= BATCH_ROWS:
                        yield flush_buffers(emitted, end_states)
            if with_states:
                end_states.append((*group_key, state))
                if len(end_states) >= BATCH_ROWS:
                    yield flush_buffers(emitted, end_states)
        yield flush_buffers(emitted, end_states)

    return sorted_df.mapInArrow(process_partition, schema)
