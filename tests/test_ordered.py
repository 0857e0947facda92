"""Tests that sliced scans match a sequential scan per key and distribute hot keys across tasks."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.operators.lateness import with_min_watermark, with_watermark
from millrace.operators.ordered import OrderedLog, Running
from millrace.operators.rolling import with_running_distinct_count
from millrace.operators.windows import sliding_count_windows, tumbling_count_windows
from millrace.plans.slices import LONG_MAX, LONG_MIN, MAX_SLICES, SLICE_COL, Slicing
from millrace.sources.collection import from_collection
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

LOGS = st.dictionaries(
    st.integers(LONG_MIN, LONG_MAX),
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", None, None, "", "cold"]),
        st.none() | st.integers(-9, 9),
    ),
    max_size=60,
)
FEW_EXAMPLES = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@FEW_EXAMPLES
@given(LOGS, st.booleans())
def test_sliced_scans_match_sequential_scan(spark, tiny_slices, log, is_keyed):
    df = spark.createDataFrame(
        [(seq, *row) for seq, row in log.items()], "seq bigint, key string, value int"
    )
    value_col = F.col("value")
    scanned_log = (
        OrderedLog.of(df, ["key"] if is_keyed else [])
        .with_running(total=Running.sum(value_col), least=Running.min(value_col))
        .with_earlier(greatest=Running.max(value_col))
        .with_previous(value_col, "one_back", "two_back", "three_back")
    )
    history_by_key, expected = defaultdict(list), []
    for seq, (key, value) in sorted(log.items()):
        history = history_by_key[key if is_keyed else None]
        prior_values = [x for x in history if x is not None]
        running_values = prior_values if value is None else [*prior_values, value]
        aggregates = (
            sum(running_values) if running_values else None,
            min(running_values, default=None),
            max(prior_values, default=None),
        )
        expected.append(
            (seq, key, value, *aggregates, *[*reversed(history), None, None, None][:3])
        )
        history.append(value)
    assert_same_rows(collect_sorted_rows(scanned_log.rows), expected)


def test_only_hot_keys_are_split_across_slices(spark):
    id_col = F.col("id")
    df = spark.range(90_000).select(
        (id_col * id_col * id_col).alias("seq"),
        F.when(id_col % 3 == 0, -1).otherwise(id_col % 500).alias("key"),
    )
    sliced_df = Slicing.plan(df, ["key"], ["seq"]).label(df)
    assert (
        max(
            count
            for _, count in collect_sorted_rows(sliced_df.groupBy(SLICE_COL).count())
        )
        < 90_000 / 5
    )
    slices_per_key = dict(
        collect_sorted_rows(sliced_df.groupBy("key").agg(F.count_distinct(SLICE_COL)))
    )
    assert slices_per_key.pop(-1) >= 3
    assert set(slices_per_key.values()) == {1}


def test_slicing_supports_max_slice_count(spark):
    slicing = Slicing(
        (),
        ("id",),
        tuple((0, 3 * n + 2) for n in range(MAX_SLICES - 1)),
        frozenset([0]),
    )
    sliced_df = slicing.label(spark.range(3 * MAX_SLICES))
    assert all(
        row_id // 3 == slice_id
        for row_id, slice_id in collect_sorted_rows(sliced_df, "id", SLICE_COL)
    )


def make_dense_log(spark, seq_gap: int = 0):
    """Build a log with many rows per second, returned as tuples in arrival order and as a randomly ordered DataFrame."""
    rng = random.Random(5)
    log = [
        (
            2**61 + 7 * n + seq_gap * (n > 2995),
            rng.choice(["a", None]),
            n // 20 - rng.choice([0, 0, 9]),
        )
        for n in range(3000)
    ]
    return log, spark.createDataFrame(
        rng.sample(log, len(log)), "seq bigint, name string, ts bigint"
    )


@pytest.mark.parametrize("leap", [0, 2**60], ids=["even", "uneven"])
@pytest.mark.parametrize("is_broadcast", [True, False])
def test_watermarks_on_dense_log(spark, request, leap, is_broadcast):
    if not is_broadcast:
        request.getfixturevalue("no_broadcasts")
    log, df = make_dense_log(spark, leap)
    watermarked_df = with_watermark(
        df, delay=2, announces=F.col("ts") % 50 != 0, start=10
    )
    assert (
        "hashpartitioning(_cell" not in get_physical_plan(watermarked_df)
    ) == is_broadcast

    max_ts, expected = 10, []
    for seq, name, ts in log:
        expected.append((seq, name, ts, max_ts - 2))
        if ts % 50:
            max_ts = max(max_ts, ts)
    assert collect_sorted_rows(watermarked_df) == expected


def test_min_watermark_tracks_slowest_input_on_dense_log(spark):
    log, df = make_dense_log(spark)
    watermarked_df = with_min_watermark(
        df, [F.col("name").isNull(), F.col("name").isNotNull()]
    )
    assert "hashpartitioning" not in get_physical_plan(watermarked_df)

    max_ts_by_input, expected = {}, []
    for seq, name, ts in log:
        expected.append(
            (
                seq,
                name,
                ts,
                min(max_ts_by_input.values()) if len(max_ts_by_input) == 2 else None,
            )
        )
        max_ts_by_input[name] = max(max_ts_by_input.get(name, ts), ts)
    assert collect_sorted_rows(watermarked_df) == expected


def test_running_distinct_count_ignores_nulls(spark):
    values = [None, 4, 4, 7, None, 4, 9]
    counts_df = with_running_distinct_count(
        from_collection(spark, values, "value int"), "value", "distinct"
    )
    expected = [
        len(seen - {None})
        for seen in accumulate(({value} for value in values), set.union)
    ]
    assert [
        count for _, count in collect_sorted_rows(counts_df, "seq", "distinct")
    ] == expected


@pytest.mark.parametrize(
    ("size", "slide", "contents"),
    [
        (3, 2, [[1, 2], [2, 3, 4], [4, 5, 6]]),
        (1, 3, [[3], [6]]),
        (5, 7, [[3, 4, 5, 6, 7]]),
    ],
)
def test_sliding_count_windows_emit_partial_windows(
    spark, tiny_slices, size, slide, contents
):
    windows_df = sliding_count_windows(
        from_collection(spark, range(1, 8), "value int"), "value", size, slide
    )
    assert [
        values for _, values in collect_sorted_rows(windows_df, "seq", "contents")
    ] == contents


def test_tumbling_count_windows_drop_incomplete_window(spark):
    windows_df = tumbling_count_windows(
        from_collection(spark, range(1, 8), "value int"), 3, total=F.sum("value")
    )
    assert collect_sorted_rows(windows_df) == [(1, 6), (2, 15)]


@pytest.mark.parametrize("keys", [(), ("key",)])
def test_running_distinct_count_carries_across_slices_without_new_values(
    spark, tiny_slices, keys
):
    def value_at(seq: int) -> int | None:
        return None if seq < 200 else seq % 7 if 700 <= seq < 730 else 0

    log = [
        (seq, "rare" if seq % 50 == 0 else "hot" if seq % 2 else None, value_at(seq))
        for seq in range(1200)
    ]
    seen_by_key, expected = {}, []
    for seq, key, value in log:
        distinct_values = seen_by_key.setdefault(key if keys else None, set())
        distinct_values |= {value} - {None}
        expected.append((seq, len(distinct_values)))
    counts_df = with_running_distinct_count(
        spark.createDataFrame(log, "seq bigint, key string, value int"),
        "value",
        "kinds",
        keys,
    )
    assert collect_sorted_rows(counts_df, "seq", "kinds") == expected
