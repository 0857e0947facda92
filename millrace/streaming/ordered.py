"""Incremental versions of the operators that process each key's rows in arrival order.

Restored state rows have no position in the current micro-batch's order. They sort first and summarize all earlier
rows. Only the keys present in a micro-batch are sorted and written.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ordered import Running
from millrace.operators.process import KeyedLogic, finalize_keys, resume_by_key
from millrace.operators.ranking import top_n_per_group
from millrace.operators.reduce import Combine, rolling_reduce
from millrace.operators.rolling import with_running_aggregates
from millrace.operators.windows import with_trailing_values
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.keyed import KeyedStateTable


def incremental_running_aggregates(
    batch: MicroBatch,
    state: KeyedStateTable,
    order: Sequence[str] = ("seq",),
    **columns: Running,
) -> DataFrame:
    """Apply `with_running_aggregates` across micro-batches. The state holds each key's totals."""
    values_df = batch.rows.withColumns(
        {name: spec.value for name, spec in columns.items()}
    )
    values_df = state.with_recalled(batch, values_df)
    totals = (spec.aggregate(F.col(name)).alias(name) for name, spec in columns.items())
    state.save(batch, values_df.groupBy(*state.keys).agg(*totals))
    aggregates = {
        name: replace(spec, value=F.col(name)) for name, spec in columns.items()
    }
    return with_running_aggregates(values_df, state.keys, order, **aggregates).filter(
        F.col(order[0]).isNotNull()
    )


def incremental_count_windows(
    batch: MicroBatch,
    state: KeyedStateTable,
    value_col: str,
    size: int,
    slide: int,
    order: str = "seq",
) -> DataFrame:
    """Apply `sliding_count_windows` across micro-batches. The windows are tumbling when `slide == size`.

    The state holds each key's row count and its last `size` values.
    """
    keys = state.keys
    df = batch.rows.withColumns(
        {"_stands_for": F.lit(1).cast("bigint"), "_is_new": F.lit(True)}
    )
    if (state_df := state.recall(batch, df)) is not None:
        tail_df = state_df.select(
            "*", F.posexplode("contents").alias("_place", value_col)
        )
        pos = F.col("_place")
        offset = F.size("contents") - 1 - pos
        weight = F.when(pos == 0, F.col("row_no") - offset).otherwise(1)
        history_df = tail_df.select(
            *keys,
            (F.col(order) - offset).alias(order),
            value_col,
            weight.alias("_stands_for"),
        )
        df = df.unionByName(history_df, allowMissingColumns=True)
    new_df = batch.cache(
        with_trailing_values(
            df, value_col, size, keys, order, F.col("_stands_for")
        ).filter("_is_new")
    )
    state.save(
        batch,
        _last_row_per_key(new_df, keys, order).select(
            *keys, order, "row_no", "contents"
        ),
    )
    return new_df.filter(F.col("row_no") % slide == 0).drop("_stands_for", "_is_new")


def incremental_reduce(
    batch: MicroBatch, state: KeyedStateTable, combine: Combine, order: str = "seq"
) -> DataFrame:
    """Apply `rolling_reduce` across micro-batches. The state holds each key's latest result."""
    reduced_df = batch.cache(
        rolling_reduce(
            state.with_recalled(batch, batch.rows), state.keys, combine, order
        )
    )
    state.save(batch, _last_row_per_key(reduced_df, state.keys, order).drop(order))
    return reduced_df


def incremental_process(
    batch: MicroBatch,
    state: KeyedStateTable,
    logic: KeyedLogic,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """The rows that `logic` emits for this delivery, or for all keys once the input has ended."""
    if (
        batch.is_last
        and logic.on_end
        and (state_df := state.recall_all(batch)) is not None
    ):
        return batch.cache(finalize_keys(state_df, state.keys, logic))
    result = resume_by_key(
        batch.rows, state.keys, logic, state.recall(batch, batch.rows), order
    )
    batch.cache(result.rows)
    state.save(batch, result.states)
    return result.emitted


def _last_row_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    return top_n_per_group(df, keys, [F.desc(order)], 1, "_back").drop("_back")
