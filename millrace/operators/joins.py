"""Time-based joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import is_gap_within_limit, window_index
from millrace.operators.ordered import Running
from millrace.operators.rolling import with_running_aggregates
from millrace.plans.joins import salted_join


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: int,
) -> DataFrame:
    """Join rows with equal keys whose times differ by at most `tolerance`. Supports two tables or two streams.

    A time bucket is added to the join key, so each row is compared only with rows close in time rather than
    with the key's entire history.
    """
    bucket_width = 2 * tolerance + 1
    right_ts = F.col(right_time)
    candidate_buckets = F.sequence(
        window_index(right_ts - tolerance, bucket_width),
        window_index(right_ts + tolerance, bucket_width),
    )
    left = left.withColumn("_stretch", window_index(left_time, bucket_width))
    right = right.withColumn("_stretch", F.explode(candidate_buckets))
    keys = [*keys, "_stretch"]
    joined_df = (
        left.join(right, keys)
        if left.isStreaming or right.isStreaming
        else salted_join(left, right, keys)
    )
    is_within_tolerance = is_gap_within_limit(
        F.greatest(left_time, right_time), F.least(left_time, right_time), tolerance
    )
    return joined_df.filter(is_within_tolerance).drop("_stretch")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    output_col: str = "match",
) -> DataFrame:
    """Match each `left` row to the latest `right` row with the same key that is at most `tolerance` earlier.

    The match is added as the struct `output_col`. Rows with equal times can match, and ties are broken by the
    largest values in the other columns of `right`. Keys and times must not be null. Both sides are unioned and
    scanned as one ordered log, so no candidate pairs are generated and hot keys are split.
    """
    value_cols = right.drop(*keys, time_col).columns
    candidates_df = right.select(
        *keys,
        time_col,
        F.lit(0).alias("_side"),
        F.struct(time_col, *value_cols).alias("_offer")
    )
    unioned_df = left.withColumn("_side", F.lit(1)).unionByName(
        candidates_df, allowMissingColumns=True
    )
    matched_df = with_running_aggregates(
        unioned_df, keys, (time_col, "_side"), _latest=Running.max(F.col("_offer"))
    ).filter("_side = 1")
    is_within_tolerance = is_gap_within_limit(
        F.col(time_col), F.col("_latest")[time_col], tolerance
    )
    return matched_df.select(
        *left.columns, F.when(is_within_tolerance, F.col("_latest")).alias(output_col)
    )
