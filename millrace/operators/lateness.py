"""Watermarks and late-data handling for arrival-ordered logs.

A watermark tracks event-time progress. Here it advances after every row, so whether a row is late depends
only on the log and not on batch boundaries. Times and delays are whole seconds. Windows are `[start, end)`
and close when the watermark reaches their end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.functions.times import (
    MICROS_PER_SECOND,
    window_end,
    window_index,
    window_start,
)
from millrace.operators.ordered import OrderedLog, Running
from millrace.operators.progress import Progress
from millrace.operators.rolling import with_running_aggregates
from millrace.plans.joins import lookup_join
from millrace.storage import materialize, materialize_with_metrics


def with_watermark(
    df: DataFrame,
    time_col: str = "ts",
    delay: int = 0,
    *,
    announces: Column | None = None,
    start: int | None = None,
    resolution: int = 1,
    order: str = "seq",
) -> DataFrame:
    """Add the `watermark` at each row's arrival: the maximum event time of earlier rows, minus `delay`.

    If `announces` is given, only rows matching that condition advance the watermark. `start` is the maximum
    event time seen before this part of the log.

    If the watermark is only compared with multiples of some `resolution`, such as window ends, it can advance
    in steps of that size, which is cheaper.
    """
    progress = compute_watermark_progress(
        df, time_col, delay, announces, resolution, order
    )
    return attach_watermark(df, [progress], [None if start is None else start - delay])


def with_min_watermark(
    df: DataFrame,
    input_filters: Sequence[Column],
    time_col: str = "ts",
    delay: int = 0,
    *,
    resolution: int = 1,
) -> DataFrame:
    """Add the minimum `watermark` across merged inputs. It is null until every input has delivered a row.

    `input_filters` has one condition per input, selecting the rows from that input.
    """
    progress = [
        compute_watermark_progress(df, time_col, delay, input_filter, resolution)
        for input_filter in input_filters
    ]
    return attach_watermark(df, progress, [None] * len(input_filters))


def compute_watermark_progress(
    df: DataFrame,
    time_col: str = "ts",
    delay: int = 0,
    announces: Column | None = None,
    resolution: int = 1,
    order: str = "seq",
) -> Progress:
    """Compute how the watermark advances through the log. See `with_watermark` for the semantics."""
    watermark = window_start(F.col(time_col) - delay, resolution)
    return Progress.of(
        df, watermark if announces is None else F.when(announces, watermark), order
    )


def attach_watermark(
    df: DataFrame, inputs: Sequence[Progress], initial_watermarks: Sequence[int | None]
) -> DataFrame:
    """Add the minimum `watermark` across `inputs`, each starting from its entry in `initial_watermarks`."""
    input_cols = [f"_input_{i}" for i in range(len(inputs))]
    for input_col, progress, initial_watermark in zip(
        input_cols, inputs, initial_watermarks
    ):
        df = progress.attach(df, input_col).withColumn(
            input_col, F.greatest(input_col, F.lit(initial_watermark))
        )
    min_watermark = (
        F.when(all_not_null(*input_cols), F.least(*input_cols))
        if len(input_cols) > 1
        else F.col(input_cols[0])
    )
    return df.withColumn("watermark", min_watermark).drop(*input_cols)


def with_periodic_watermark(
    df: DataFrame,
    period: int,
    time_col: str = "ts",
    delay: int = 0,
    arrival_col: str = "arrival_ts",
) -> DataFrame:
    """Add a `watermark` that is emitted only once every `period` seconds of arrival time."""
    slotted_df = df.withColumn(
        "_slot", window_index(F.unix_micros(arrival_col), period * MICROS_PER_SECOND)
    )
    slot_max_times = materialize(
        slotted_df.groupBy("_slot").agg(F.max(time_col).alias(time_col))
    )
    slot_watermarks = with_watermark(
        slot_max_times, time_col, delay, order="_slot"
    ).drop(time_col)
    return lookup_join(slotted_df, slot_watermarks, ["_slot"]).drop("_slot")


def is_late(window_size: int, time_col: str = "ts", grace: int = 0) -> Column:
    """Return whether the row's `watermark` is at least `grace` past the end of its tumbling window."""
    return F.coalesce(
        F.col("watermark") >= window_end(time_col, window_size) + grace, F.lit(False)
    )


def find_first_rows_reaching(
    df: DataFrame, thresholds_df: DataFrame, time_col: str = "ts", order: str = "seq"
) -> DataFrame:
    """For each distinct `mark` in `thresholds_df`, find the first row to arrive with an event time at or after it.

    Returns `mark`, `reached_seq` and `reached_time`. The last two are null if no row reaches the threshold.
    The log is first aggregated to one row per distinct time, which avoids sorting the full log.
    """
    events_df = df.select(
        F.col(time_col).alias("mark"),
        F.col(order).alias("_seq"),
        F.lit(False).alias("_asked"),
    )
    probes_df = thresholds_df.select("mark", F.lit(True).alias("_asked"))
    unioned_df = events_df.unionByName(probes_df, allowMissingColumns=True)
    distinct_times = materialize_with_metrics(
        unioned_df.groupBy("mark").agg(
            F.min("_seq").alias("_seq"), F.max("_asked").alias("_asked")
        )
    )
    arrival = F.when(
        all_not_null("_seq"),
        F.struct(F.col("_seq").alias("seq"), F.col("mark").alias("time")),
    )
    descending_df = distinct_times.rows.withColumn("_descending", F.bitwise_not("mark"))
    summary = OrderedLog.of_summary(
        descending_df, ["_descending"], distinct_times.count
    )
    first_arrivals_df = summary.with_running(_first=Running.min(arrival)).rows
    return first_arrivals_df.filter("_asked").select(
        "mark",
        F.col("_first.seq").alias("reached_seq"),
        F.col("_first.time").alias("reached_time"),
    )


def count_until_window_close(
    df: DataFrame,
    window_size: int,
    delay: int,
    keys: Sequence[str],
    time_col: str = "ts",
    order: str = "seq",
) -> DataFrame:
    """Count the rows per key and window that arrived before the window closed.

    Returns the keys, `window_start`, `row_count` and the `watermark` that closed the window, which is null
    if the window was still open at the end of the log.
    """
    thresholds_df = df.withColumn("mark", window_end(time_col, window_size) + delay)
    joined_df = lookup_join(
        thresholds_df,
        find_first_rows_reaching(df, thresholds_df, time_col, order),
        ["mark"],
    )
    on_time_df = joined_df.filter(
        F.col("reached_seq").isNull() | (F.col(order) < F.col("reached_seq"))
    )
    return on_time_df.groupBy(
        *keys, _window_start_timestamp(time_col, window_size)
    ).agg(
        F.count("*").alias("row_count"),
        (F.max("reached_time") - delay).alias("watermark"),
    )


def count_on_time_and_late(
    watermarked_df: DataFrame,
    window_size: int,
    keys: Sequence[str],
    time_col: str = "ts",
) -> DataFrame:
    """Count on-time (`row_count`) and late (`dropped_count`) rows per key and `window_start`, using `watermark`."""
    is_late_row = is_late(window_size, time_col)
    return watermarked_df.groupBy(
        *keys, _window_start_timestamp(time_col, window_size)
    ).agg(
        F.count_if(~is_late_row).alias("row_count"),
        F.count_if(is_late_row).alias("dropped_count"),
    )


def compute_window_firings(
    watermarked_df: DataFrame,
    window_size: int,
    grace: int,
    keys: Sequence[str],
    time_col: str = "ts",
    order: str = "seq",
) -> DataFrame:
    """Compute every window firing for rows with a `watermark`, with an allowed lateness of `grace`.

    A window fires once for its on-time rows, then again with the cumulative count for each late row within the
    grace period. Returns the keys, `window_start`, `firing_no`, `late_seq` (null if on time) and `row_count`.
    """
    deltas_df = materialize(
        compute_firing_deltas(watermarked_df, window_size, grace, keys, time_col, order)
    )
    return accumulate_firings(deltas_df, keys)


def compute_firing_deltas(
    watermarked_df: DataFrame,
    window_size: int,
    grace: int,
    keys: Sequence[str],
    time_col: str = "ts",
    order: str = "seq",
) -> DataFrame:
    """Return one delta per firing: the keys, `window_start`, `late_seq`, `firings` (always 1) and `rows` added."""
    late_seq = F.when(is_late(window_size, time_col), F.col(order)).alias("late_seq")
    grouped = watermarked_df.filter(~is_late(window_size, time_col, grace)).groupBy(
        *keys, _window_start_timestamp(time_col, window_size), late_seq
    )
    return grouped.agg(
        F.lit(1).cast("bigint").alias("firings"), F.count("*").alias("rows")
    )


def accumulate_firings(deltas_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Accumulate `compute_firing_deltas` output into the `compute_window_firings` schema, keeping extra columns."""
    window_keys = (*keys, "window_start")
    sum_cols = {"firing_no": "firings", "row_count": "rows"}
    firings_df = with_running_aggregates(
        deltas_df,
        window_keys,
        ("late_seq",),
        **{name: Running.sum(F.col(delta_col)) for name, delta_col in sum_cols.items()},
    )
    extra_cols = deltas_df.drop(*window_keys, "late_seq", *sum_cols.values()).columns
    return firings_df.select(
        *window_keys, "firing_no", "late_seq", "row_count", *extra_cols
    )


def _window_start_timestamp(time_col: str, window_size: int) -> Column:
    return F.timestamp_seconds(window_start(time_col, window_size)).alias(
        "window_start"
    )
