"""Session windows: group each key's rows into sessions separated by an inactivity gap.

Times and gaps are integers in the same unit. Rows exactly one gap apart belong to the same session.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import is_gap_within_limit, window_start
from millrace.operators.ordered import OrderedLog, Running


def to_partial_sessions(
    df: DataFrame, keys: Sequence[str], event_time: Column
) -> DataFrame:
    """Convert each row to a single-row session with the keys, `first_time`, `last_time` and `row_count`."""
    row_count = F.lit(1).cast("bigint")
    return df.select(
        *keys,
        event_time.alias("first_time"),
        event_time.alias("last_time"),
        row_count.alias("row_count")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Merge each key's partial sessions. The result has the same schema, so it can be merged with later data.

    Partial sessions that start in the same gap-sized time bucket always belong to one session, so they are
    pre-aggregated before the shuffle. This leaves at most one row per key and bucket, even for hot keys.
    """
    agg_exprs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("row_count").alias("row_count"),
    ]
    bucketed_df = partial_sessions.groupBy(
        *keys, window_start("first_time", gap + 1).alias("_stretch")
    ).agg(*agg_exprs)
    log = OrderedLog.of_small_keys(bucketed_df, keys, ("_stretch",))
    labeled_df = _with_session_start(log, "first_time", "last_time", gap)
    return (
        labeled_df.groupBy(*keys, "session_start").agg(*agg_exprs).drop("session_start")
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], event_time: Column, gap: int
) -> DataFrame:
    """Return one row per session with the keys, `first_time`, `last_time` and `row_count`."""
    return merge_partial_sessions(to_partial_sessions(df, keys, event_time), keys, gap)


def with_session(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: int,
    tiebreaker_col: str = "seq",
) -> DataFrame:
    """Add `session_start` to every row, for aggregations that need the individual rows."""
    return _with_session_start(
        OrderedLog.of(df, keys, (time_col, tiebreaker_col)), time_col, time_col, gap
    )


def _with_session_start(
    log: OrderedLog, start_col: str, end_col: str, gap: int
) -> DataFrame:
    is_same_session = is_gap_within_limit(F.col(start_col), F.col("_reached"), gap)
    new_session_start = F.when(is_same_session, None).otherwise(F.col(start_col))
    log = log.with_earlier(_reached=Running.max(F.col(end_col))).with_running(
        session_start=Running.max(new_session_start)
    )
    return log.rows.drop("_reached")
