"""Aggregation over heavily overlapping sliding windows without duplicating every row per window.

Each row is represented by a span: the indices of the first and last windows that include it. Spans can be
aggregated, clipped and carried across micro-batches, and are only exploded into windows in the final step.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import window_index
from millrace.session import get_shuffle_partitions

FIRST_WINDOW_COL = "first_window"
LAST_WINDOW_COL = "last_window"

# Time buckets are wide enough that few spans cross a bucket boundary.
_SPANS_PER_TIME_BUCKET = 8


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of `size` seconds, where window `n` starts `n * slide` seconds after the epoch."""

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError(
                f"the slide must be between 1 and the size, {self.size}, not {self.slide}"
            )

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain any one timestamp."""
        return -(-self.size // self.slide)

    @property
    def resolution(self) -> int:
        """The pane size in seconds. Every window starts and ends at a multiple of it."""
        return math.gcd(self.size, self.slide)

    def first_open(self, watermark: int) -> int:
        """Return the index of the first window that ends after `watermark`."""
        return (watermark - self.size) // self.slide + 1

    def spans(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        time_col: str = "ts",
        watermark: str | None = None,
        **weights: Column,
    ) -> DataFrame:
        """Return each row's keys, span and `weights`. With a `watermark` column, spans cover only open windows."""
        effective_time = (
            F.greatest(time_col, watermark) if watermark else F.col(time_col)
        )
        spans = rows.select(
            *keys,
            (window_index(effective_time - self.size, self.slide) + 1).alias(
                FIRST_WINDOW_COL
            ),
            window_index(time_col, self.slide).alias(LAST_WINDOW_COL),
            *(weight.cast("bigint").alias(name) for name, weight in weights.items()),
        )
        return (
            spans.filter(F.col(FIRST_WINDOW_COL) <= F.col(LAST_WINDOW_COL))
            if watermark
            else spans
        )

    def totals(self, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum the weights per key and `window_end`.

        Spans are repartitioned before being exploded, so the exploded rows are never shuffled. A key's spans in
        the same time bucket go to one task, so call `aggregate_spans` first unless their number is already bounded.
        """
        bucket_size = _SPANS_PER_TIME_BUCKET * self.overlap
        bucket = F.col("_stretch")
        overlapping_buckets = F.explode(
            F.sequence(
                window_index(FIRST_WINDOW_COL, bucket_size),
                window_index(LAST_WINDOW_COL, bucket_size),
            )
        )
        bucketed_df = clip(
            spans.withColumn("_stretch", overlapping_buckets),
            bucket * bucket_size,
            (bucket + 1) * bucket_size - 1,
        )
        partitioned_df = bucketed_df.repartition(
            get_shuffle_partitions(spans.sparkSession), "_stretch", *keys
        )
        exploded_df = partitioned_df.withColumn(
            "_window", F.explode(F.sequence(FIRST_WINDOW_COL, LAST_WINDOW_COL))
        )
        totals_df = exploded_df.groupBy("_stretch", "_window", *keys).agg(
            *_sum_exprs(spans, keys)
        )
        window_end = F.timestamp_seconds(F.col("_window") * self.slide + self.size)
        return totals_df.select(window_end.alias("window_end"), "*").drop(
            "_stretch", "_window"
        )


def aggregate_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the weights of each key's identical spans, so the row count per key is bounded by the time range."""
    return spans.groupBy(*keys, FIRST_WINDOW_COL, LAST_WINDOW_COL).agg(
        *_sum_exprs(spans, keys)
    )


def clip(
    spans: DataFrame,
    first: Column | int | None = None,
    last: Column | int | None = None,
) -> DataFrame:
    """Clip spans to the windows from `first` to `last` inclusive, dropping spans that become empty."""
    clipped_df = spans.withColumns(
        {
            FIRST_WINDOW_COL: F.greatest(FIRST_WINDOW_COL, F.lit(first)),
            LAST_WINDOW_COL: F.least(LAST_WINDOW_COL, F.lit(last)),
        }
    )
    return clipped_df.filter(F.col(FIRST_WINDOW_COL) <= F.col(LAST_WINDOW_COL))


def _sum_exprs(spans: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [
        F.sum(name).alias(name)
        for name in spans.columns
        if name not in (*keys, FIRST_WINDOW_COL, LAST_WINDOW_COL)
    ]
