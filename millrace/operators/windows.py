"""Time-based and count-based windows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import window_index
from millrace.operators.ordered import OrderedLog, Running
from millrace.operators.records import flat_map_groups

WindowFunction = Callable[[tuple, datetime, datetime, Iterator[tuple]], Iterable[tuple]]


def _alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def _window_expr(time_col: Column, size: int, slide: int | None) -> Column:
    return F.window(time_col, f"{size} seconds", f"{slide or size} seconds")


def _window_bound_columns() -> list[Column]:
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]


def aggregate_time_windows(
    df: DataFrame,
    time_col: Column,
    size: int,
    slide: int | None = None,
    keys: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame per key in windows of `size` seconds, sliding by `slide` seconds.

    `time_col` is an event-time or arrival-time timestamp. Without `slide`, the windows are tumbling.
    """
    aggregated_df = df.groupBy(*keys, _window_expr(time_col, size, slide)).agg(
        *_alias_aggregates(aggregates)
    )
    return aggregated_df.select(*keys, *_window_bound_columns(), *aggregates)


def with_window(
    df: DataFrame, time_col: Column, size: int, slide: int | None = None
) -> DataFrame:
    """Emit each row once per window that contains it, adding `window_start` and `window_end`."""
    return df.withColumn("window", _window_expr(time_col, size, slide)).select(
        *df.columns, *_window_bound_columns()
    )


def process_windows(
    df: DataFrame,
    func: WindowFunction,
    schema: str,
    time_col: Column,
    size: int,
    slide: int | None = None,
    keys: Sequence[str] = (),
    order_cols: Sequence[str] = ("seq",),
) -> DataFrame:
    """Call `func(key, start, end, records)` for every key and window, and emit the rows it yields.

    `records` is an iterator sorted by `order_cols`, so a window is held in memory only if `func` buffers it.
    """

    def process_group(group_key: tuple, records: Iterator[tuple]) -> Iterable[tuple]:
        return func(group_key[2:], group_key[0], group_key[1], records)

    group_cols = ("window_start", "window_end", *keys)
    return flat_map_groups(
        with_window(df, time_col, size, slide),
        group_cols,
        order_cols,
        process_group,
        schema,
    )


def tumbling_count_windows(
    df: DataFrame,
    size: int,
    keys: Sequence[str] = (),
    order_col: str = "seq",
    **aggregates: Column,
) -> DataFrame:
    """Aggregate every `size` consecutive rows per key, numbered by `window_no`. Incomplete windows are dropped."""
    numbered_df = (
        OrderedLog.of(df, keys, (order_col,)).with_running(_row_no=Running.count()).rows
    )
    window_no = (window_index(F.col("_row_no") - 1, size) + 1).alias("window_no")
    aggregated_df = numbered_df.groupBy(*keys, window_no).agg(
        F.count("*").alias("_size"), *_alias_aggregates(aggregates)
    )
    return aggregated_df.filter(F.col("_size") == size).drop("_size")


def with_trailing_values(
    df: DataFrame,
    value_col: str,
    size: int,
    keys: Sequence[str] = (),
    order_col: str = "seq",
    row_weight: Column | int = 1,
) -> DataFrame:
    """Add a per-key `row_no` and `contents`: the last `size` values up to and including the row, oldest first.

    Each row increments `row_no` by `row_weight`, so a single row can represent a key's discarded history.
    """
    lag_cols = [f"_back_{offset}" for offset in range(1, size)]
    log = OrderedLog.of(df, keys, (order_col,))
    if lag_cols:
        log = log.with_previous(F.col(value_col), *lag_cols)
    numbered_df = log.with_running(row_no=Running.sum(F.lit(row_weight))).rows
    num_values = F.least("row_no", F.lit(size)).cast("int")
    contents = F.slice(F.array(*reversed(lag_cols), value_col), -num_values, num_values)
    return numbered_df.withColumn("contents", contents).drop(*lag_cols)


def sliding_count_windows(
    df: DataFrame,
    value_col: str,
    size: int,
    slide: int,
    keys: Sequence[str] = (),
    order_col: str = "seq",
) -> DataFrame:
    """Return every `slide`-th row per key with its window's `contents`. The first windows may be partial."""
    return with_trailing_values(df, value_col, size, keys, order_col).filter(
        F.col("row_no") % slide == 0
    )
