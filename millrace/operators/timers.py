"""Compute the processing-time and event-time timers triggered by a stored event log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import MICROS_PER_SECOND
from millrace.operators.lateness import find_first_rows_reaching
from millrace.plans.joins import lookup_join
from millrace.storage import materialize


def arrival_timers(
    df: DataFrame, keys: Sequence[str], delay: int, arrival_col: str = "arrival_ts"
) -> DataFrame:
    """Register a timer `delay` seconds after each arrival, deduplicated by key and `fire_at`.

    `registrations` counts the timers that were merged into each firing.
    """
    fire_at = F.timestamp_micros(
        F.unix_micros(arrival_col) + delay * MICROS_PER_SECOND
    ).alias("fire_at")
    return df.groupBy(*keys, fire_at).agg(F.count("*").alias("registrations"))


def first_row_timers(
    df: DataFrame,
    keys: Sequence[str],
    delay: int,
    time_col: str = "ts",
    order_col: str = "seq",
) -> DataFrame:
    """Register one timer per key that fires once global event time is more than `delay` past the key's first row.

    Returns the keys, `first_seq`, `deadline_ts` and `fired_seq`: the row after which the timer fired, or
    null if it was still pending at the end of the log.
    """
    return with_fired_seq(
        materialize(first_row_deadlines(df, keys, delay, time_col, order_col)),
        df,
        time_col,
        order_col,
    )


def first_row_deadlines(
    df: DataFrame, keys: Sequence[str], delay: int, time_col: str, order_col: str
) -> DataFrame:
    """Return each key with its `first_seq` and `deadline_ts`, the event time of its first row plus `delay`."""
    deadline = F.min_by(time_col, order_col) + delay
    return df.groupBy(*keys).agg(
        F.min(order_col).alias("first_seq"), deadline.alias("deadline_ts")
    )


def with_fired_seq(
    timers_df: DataFrame, events_df: DataFrame, time_col: str, order_col: str
) -> DataFrame:
    """Add `fired_seq`: the first event, at or after `first_seq`, by which event time has passed the deadline."""
    targets_df = timers_df.withColumn("mark", F.col("deadline_ts") + 1)
    joined_df = lookup_join(
        targets_df,
        find_first_rows_reaching(events_df, targets_df, time_col, order_col),
        ["mark"],
    )
    fired_seq = F.when(
        F.col("reached_seq").isNotNull(), F.greatest("reached_seq", "first_seq")
    )
    return joined_df.select(*timers_df.columns, fired_seq.alias("fired_seq"))
