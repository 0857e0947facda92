"""Vectorized user-defined reductions and aggregates.

A user function is written as if for single records, e.g. `lambda a, b: {"total": a.total + b.total}`, but is
called with two pandas DataFrames holding many pairs from many groups. It must be row-wise and associative,
so that a group of n rows takes about log2(n) calls and can be split across any number of tasks.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.records import combine_batches, positions_in_run
from millrace.plans.slices import KEY_HASH_COL, SLICE_COL, Slicing

Fields = Mapping[str, Any]
Combine = Callable[[pd.DataFrame, pd.DataFrame], Fields]


@dataclass(frozen=True)
class Aggregate:
    """A user-defined aggregate function. Accumulators and results are mappings from field name to values."""

    create: Callable[[], Fields]
    add: Callable[[pd.DataFrame, pd.DataFrame], Fields]
    merge: Combine
    result: Callable[[pd.DataFrame], Fields]
    accumulator_schema: str
    result_schema: str


def reduce_by_key(df: DataFrame, keys: Sequence[str], combine: Combine) -> DataFrame:
    """Reduce each key's rows to one. `combine` receives the non-key columns and must be commutative."""
    schema = df.schema.toNullable()
    partials_df = df.mapInArrow(
        lambda batches: _reduce_unsorted(batches, keys, combine), schema
    )
    shuffled_df = Slicing(tuple(keys), ()).sort(partials_df)
    return shuffled_df.mapInArrow(
        lambda batches: _reduce_sorted(batches, keys, combine), schema
    )


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Apply `aggregate` per key. Rows are pre-aggregated map-side, so only accumulators are shuffled."""
    return finalize_accumulators(
        accumulate_by_key(df, keys, aggregate), keys, aggregate
    )


def accumulate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Aggregate,
    prior_accumulators: DataFrame | None = None,
) -> DataFrame:
    """Compute each key's accumulator over `df`, merging in any `prior_accumulators`."""
    acc_schema = StructType.fromDDL(aggregate.accumulator_schema)
    arrow_acc_schema = to_arrow_schema(acc_schema)
    schema = StructType(df.select(*keys).schema.toNullable().fields + acc_schema.fields)

    def init_accumulators(batch: pa.RecordBatch) -> pa.RecordBatch:
        initial_acc = pa.RecordBatch.from_pylist([aggregate.create()], arrow_acc_schema)
        accumulators = _call_pandas_function(
            aggregate.add,
            arrow_acc_schema,
            initial_acc.take(np.zeros(batch.num_rows, int)),
            batch,
        )
        return _concat_columns(batch.select(keys), accumulators)

    partials_df = df.mapInArrow(
        lambda batches: _reduce_unsorted(
            map(init_accumulators, batches), keys, aggregate.merge
        ),
        schema,
    )
    shuffled_df = Slicing(tuple(keys), ()).sort(
        partials_df
        if prior_accumulators is None
        else partials_df.unionByName(prior_accumulators)
    )
    return shuffled_df.mapInArrow(
        lambda batches: _reduce_sorted(batches, keys, aggregate.merge), schema
    )


def finalize_accumulators(
    accumulators: DataFrame, keys: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Return the keys and the final aggregate result for each accumulator from `accumulate_by_key`."""
    result_schema = StructType.fromDDL(aggregate.result_schema)
    arrow_result_schema = to_arrow_schema(result_schema)

    def finalize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _concat_columns(
            batch.select(keys),
            _call_pandas_function(aggregate.result, arrow_result_schema, batch),
        )

    schema = StructType(accumulators.select(*keys).schema.fields + result_schema.fields)
    return accumulators.mapInArrow(lambda batches: map(finalize_batch, batches), schema)


def rolling_reduce(
    df: DataFrame, keys: Sequence[str], combine: Combine, order_col: str = "seq"
) -> DataFrame:
    """Replace each row's value columns with the running reduction of its key's rows, ordered by `order_col`.

    A key's first row is unchanged. A row with a null `order_col` sorts first, seeds the reduction and is
    excluded from the output. Each slice of a hot key is seeded this way with the result of the preceding slices.
    """
    schema = df.schema.toNullable()
    value_cols = [name for name in df.columns if name not in (*keys, order_col)]
    slicing = Slicing.plan(df, keys, (order_col,))
    labeled_df = slicing.label(df)
    group_cols = slicing.group
    if slicing.cuts:
        labeled_df = labeled_df.unionByName(
            _compute_slice_prefixes(labeled_df, slicing, value_cols, combine),
            allowMissingColumns=True,
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.select(schema.names)
            for batch in _prefix_scan_sorted(batches, group_cols, value_cols, combine)
        )

    return (
        slicing.sort(labeled_df)
        .mapInArrow(scan_partition, schema)
        .where(F.col(order_col).isNotNull())
    )


def _compute_slice_prefixes(
    labeled_df: DataFrame, slicing: Slicing, value_cols: Sequence[str], combine: Combine
) -> DataFrame:
    """For each slice of a hot key except the first, compute the reduction of all preceding slices."""
    group_cols = slicing.group
    key_cols = (KEY_HASH_COL, *slicing.keys)
    hot_df = slicing.sort(labeled_df.where(slicing.is_hot)).drop(*slicing.order)
    schema = hot_df.schema.toNullable()
    slice_totals = hot_df.mapInArrow(
        lambda batches: _reduce_sorted(batches, group_cols, combine), schema
    )
    sorted_totals = Slicing(key_cols, (SLICE_COL,)).sort(slice_totals)
    running_totals = sorted_totals.mapInArrow(
        lambda batches: _prefix_scan_sorted(batches, key_cols, value_cols, combine),
        schema,
    )
    prefixes_df = running_totals.withColumn(
        SLICE_COL,
        F.lead(SLICE_COL).over(Window.partitionBy(*key_cols).orderBy(SLICE_COL)),
    )
    return prefixes_df.where(F.col(SLICE_COL).isNotNull())


def _reduce_unsorted(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], combine: Combine
) -> Iterator[pa.RecordBatch]:
    sort_keys = [(key, "ascending") for key in keys]
    return combine_batches(
        batches, lambda batch: _reduce_runs(batch.sort_by(sort_keys), keys, combine)
    )


def _reduce_sorted(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], combine: Combine
) -> Iterator[pa.RecordBatch]:
    carry: list[pa.RecordBatch] = []
    for batch in batches:
        reduced = _reduce_runs(pa.concat_batches([*carry, batch]), keys, combine)
        yield reduced[:-1]
        carry = [reduced[-1:]]
    yield from carry


def _prefix_scan_sorted(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    value_cols: Sequence[str],
    combine: Combine,
) -> Iterator[pa.RecordBatch]:
    """Compute an inclusive prefix scan per key by doubling the stride at each step (Hillis and Steele, 1986)."""
    carry: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*carry, batch])
        positions = positions_in_run(batch, keys)
        partials = batch.select(value_cols)
        stride = 1
        while len(right_indices := np.flatnonzero(positions >= stride)):
            partials = _combine_into(
                partials, right_indices - stride, right_indices, combine
            )
            stride *= 2
        scanned = _replace_value_columns(batch, partials)
        yield scanned[len(carry) :]
        carry = [scanned[-1:]]


def _reduce_runs(
    batch: pa.RecordBatch, keys: Sequence[str], combine: Combine
) -> pa.RecordBatch:
    """Tree-reduce each run of equal keys to one row by repeatedly combining adjacent pairs."""
    positions = positions_in_run(batch, keys)
    partials = batch.drop_columns(list(keys))
    first_rows = batch.filter(positions == 0)
    while len(right_indices := np.flatnonzero(positions % 2)):
        remaining_indices = np.delete(np.arange(len(positions)), right_indices - 1)
        partials = _combine_into(
            partials, right_indices - 1, right_indices, combine
        ).take(remaining_indices)
        positions = positions[remaining_indices] // 2
    return _replace_value_columns(first_rows, partials)


def _combine_into(
    values: pa.RecordBatch,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    combine: Combine,
) -> pa.RecordBatch:
    """Return `values` with each row at `right_indices` replaced by `combine(left_row, right_row)`."""
    combined = _call_pandas_function(
        combine, values.schema, values.take(left_indices), values.take(right_indices)
    )
    take_indices = np.arange(values.num_rows)
    take_indices[right_indices] = values.num_rows + np.arange(len(right_indices))
    return pa.concat_batches([values, combined]).take(take_indices)


def _call_pandas_function(
    func: Callable[..., Fields], schema: pa.Schema, *batches: pa.RecordBatch
) -> pa.RecordBatch:
    # Arrow-backed dtypes preserve nulls and 64-bit integers exactly, and raise on overflow.
    input_pdfs = [batch.to_pandas(types_mapper=pd.ArrowDtype) for batch in batches]
    result_pdf = pd.DataFrame(func(*input_pdfs), index=input_pdfs[0].index)
    table = pa.table({name: result_pdf[name] for name in schema.names}).cast(schema)
    return pa.RecordBatch.from_arrays(
        [column.combine_chunks() for column in table.columns], schema=schema
    )


def _replace_value_columns(
    batch: pa.RecordBatch, values: pa.RecordBatch
) -> pa.RecordBatch:
    columns = [
        (values if name in values.schema.names else batch).column(name)
        for name in batch.schema.names
    ]
    return pa.RecordBatch.from_arrays(columns, schema=batch.schema)


def _concat_columns(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        left.columns + right.columns, left.schema.names + right.schema.names
    )
