"""Tests for sliding-window rankings, compared against a brute-force count per window."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.operators.contenders import prune_top_k_spans
from millrace.operators.ranking import first_n_by_arrival, top_n_per_window
from millrace.operators.sliding import SlidingWindows
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_top_n(
    log: list[tuple], size: int, slide: int, limit: int
) -> list[tuple]:
    counts_by_window = defaultdict(Counter)
    for key, ts, watermark in log:
        for window_start in range(ts // slide * slide, ts - size, -slide):
            if watermark is None or window_start + size > watermark:
                counts_by_window[window_start + size][key] += 1
    return [
        (window_end, rank, key, count)
        for window_end, key_counts in counts_by_window.items()
        for rank, (key, count) in enumerate(
            sorted(key_counts.items(), key=lambda item: (-item[1], item[0]))[:limit], 1
        )
    ]


def make_log(is_flat: bool) -> list[tuple]:
    """Generate a log with an event-time gap and late rows.

    Keys are uniform if `is_flat`, otherwise long-tailed with hot keys that change every 40 seconds.
    """
    rng, log = random.Random(3), []
    for _ in range(12_000):
        ts = rng.choice([rng.randrange(-100, 150), rng.randrange(300, 400)])
        key = (
            rng.randrange(900)
            if is_flat
            else int(rng.paretovariate(0.4)) % 5000 + ts // 40
        )
        log.append((key, ts, rng.choice([None, ts - 3, ts + rng.randrange(80)])))
    return log


@pytest.mark.parametrize(
    ("size", "slide", "limit"), [(60, 5, 3), (50, 7, 1), (20, 5, 5), (25, 5, 2)]
)
@pytest.mark.parametrize("is_flat", [False, True], ids=["skewed", "flat"])
def test_pruning_preserves_rankings(spark, as_if_large, size, slide, limit, is_flat):
    log = make_log(is_flat)
    windows = SlidingWindows(size, slide)
    df = spark.createDataFrame(log, "key bigint, ts bigint, watermark bigint")
    spans_df = windows.spans(df, ["key"], watermark="watermark", views=F.lit(1))
    ranked_df = top_n_per_window(spans_df, windows, ["key"], "views", limit)
    assert_same_rows(
        collect_sorted_rows(ranked_df), brute_force_top_n(log, size, slide, limit)
    )


def test_pruning_removes_most_long_tail_keys(spark):
    windows = SlidingWindows(60, 5)
    id_col = F.col("id")
    key_col = F.when(id_col % 5 == 0, id_col % 3).otherwise(id_col).alias("key")
    spans_df = windows.spans(
        spark.range(60_000).select(key_col, F.expr("id div 20 AS ts")),
        ["key"],
        views=F.lit(1),
    )
    pruned_df = prune_top_k_spans(
        spans_df, windows, ["key"], "views", limit=3, leaders=60
    )
    assert pruned_df.filter("key < 3").count() == spans_df.filter("key < 3").count()
    assert pruned_df.filter("key >= 3").count() < 48_000 / 10


def test_first_n_by_arrival_above_window_group_limit_threshold(spark):
    df = spark.range(9_000).select(
        (-F.col("id")).alias("seq"), F.lit("only").alias("key")
    )
    first_n_df = first_n_by_arrival(df, ["key"], 2_500)
    assert collect_sorted_rows(first_n_df, "arrival_no", "seq") == [
        (n + 1, n - 8_999) for n in range(2_500)
    ]


def test_rejects_slide_longer_than_window():
    with pytest.raises(ValueError, match="slide"):
        SlidingWindows(5, 6)
