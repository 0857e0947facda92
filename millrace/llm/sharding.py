"""Range partitioning into shards of nearly equal byte size, using histogram sort (Kale and Krishnan, 1993).

No sampling is used. Each pass computes exact byte totals between candidate boundaries on a narrow table of keys and
sizes, and the next pass refines only the boundaries that still miss their targets. The full rows are shuffled once.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.frames import carry, column, restore_columns
from millrace.plans.slices import LONG_MAX, LONG_MIN, MAX_SLICES, SLICE_COL, Slicing
from millrace.session import get_shuffle_partitions
from millrace.storage import materialize_with_metrics

SortKey = tuple[int, int]

_MIN_SORT_KEY: SortKey = (LONG_MIN, LONG_MIN)
_MAX_SORT_KEY: SortKey = (LONG_MAX, LONG_MAX)
_PROBES_PER_TARGET = 16
_TASK_BYTES = 2**30

# Boundaries within a shard only split work between tasks, so they may be off by this fraction of a task's bytes.
_TASK_TOLERANCE = 0.2


class SplitPoint(NamedTuple):
    """A boundary in `(key, tie)` sort order, with exact cumulative row and byte counts up to and including it."""

    point: SortKey
    rows: int
    bytes: int


class _RangeStats(NamedTuple):
    """Statistics for the rows between two adjacent probes, including the min and max key and tiebreaker."""

    before: SplitPoint
    after: SplitPoint
    keys: tuple[int, int]
    ties: tuple[int, int]

    def probes(self, count: int) -> set[SortKey]:
        """Return evenly spaced candidate boundaries within the range, or none if all rows share one sort key.

        The range is split on the tiebreaker only when it contains a single key.
        """
        is_single_key = self.keys[0] == self.keys[1]
        low, high = self.ties if is_single_key else self.keys
        split_values = (
            {low + (high - low) * i // count for i in range(1, count)}
            if low < high
            else ()
        )
        return {
            (self.keys[0], value) if is_single_key else (value, LONG_MAX)
            for value in split_values
        }


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    size: Column,
    key: Column | None = None,
    doc_id: str = "doc_id",
    tolerance: float = 0.001,
) -> DataFrame:
    """Sort rows by the integer `key` into `shards` shards and add zero-based `shard` and `slot` columns.

    Without a key, rows are in a deterministic random order. Ties are broken by a hash of the id, so even a heavily
    skewed key can be split; this happens only when no boundary between keys is close enough. Each boundary is within
    `tolerance` (a fraction of a shard's bytes) of its ideal position, or otherwise as close as whole rows allow.

    Null keys sort first, and a null or negative `size` is treated as 0. Rows with the same key and id share a shard
    and get consecutive slots. With fewer rows than shards, some shards are empty.

    All input rows are returned, so empty input gives empty output. Added columns overwrite any with the same name.
    """
    if not 1 <= shards <= MAX_SLICES or not 0 <= tolerance < 0.5:
        raise ValueError(
            f"need 1 to {MAX_SLICES} shards and a tolerance from 0 to under 0.5"
        )
    tiebreaker = F.greatest(F.xxhash64(column(doc_id)), F.lit(LONG_MIN + 1))
    key = tiebreaker if key is None else F.coalesce(key.cast("bigint"), F.lit(LONG_MIN))
    keyed_df = carry(
        docs, key=key, tie=tiebreaker, size=F.greatest(size.cast("bigint"), F.lit(0))
    )
    materialized_keys = materialize_with_metrics(
        keyed_df.select("key", "tie", "size"), bytes=F.sum("size")
    )
    total_bytes = materialized_keys.totals["bytes"] or 0

    # Split each shard into partitions, one per task, so that task size does not grow with shard size.
    num_tasks = max(
        get_shuffle_partitions(docs.sparkSession), total_bytes // _TASK_BYTES
    )
    partitions_per_shard = min(-(-num_tasks // shards), MAX_SLICES // shards)
    num_partitions = shards * partitions_per_shard
    shard_tolerance = min(tolerance * partitions_per_shard, _TASK_TOLERANCE)
    targets = [
        (
            total_bytes * i // num_partitions,
            total_bytes
            / num_partitions
            * (_TASK_TOLERANCE if i % partitions_per_shard else shard_tolerance),
        )
        for i in range(1, num_partitions)
    ]
    lower_bounds = [
        SplitPoint(_MIN_SORT_KEY, 0, 0),
        *(
            find_split_points(materialized_keys.rows, targets)
            if materialized_keys.count
            else []
        ),
    ]

    partitioned_df = _with_range_index(
        keyed_df, [bound.point for bound in lower_bounds]
    ).repartitionById(len(lower_bounds), "stretch")
    slot_offsets = [
        bound.rows - lower_bounds[i - i % partitions_per_shard].rows
        for i, bound in enumerate(lower_bounds)
    ]
    slot_offsets = F.split(F.lit(",".join(map(str, slot_offsets))), ",").cast(
        "array<bigint>"
    )
    row_number = F.row_number().over(
        Window.partitionBy("stretch").orderBy("key", "tie")
    )
    shard = F.call_function("div", F.col("stretch"), F.lit(partitions_per_shard)).cast(
        "int"
    )
    return restore_columns(
        partitioned_df,
        docs,
        shard=shard,
        slot=F.get(slot_offsets, "stretch") + row_number - 1,
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` to a new `folder` as Parquet partitioned by `shard`, without a shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        folder, partitionBy="shard"
    )


def find_split_points(
    keys_df: DataFrame, targets: Sequence[tuple[int, float]]
) -> list[SplitPoint]:
    """Find a split point in `keys_df` (`key`, `tie`, `size`) for each (cumulative bytes, allowed error) target."""
    split_points: list[SplitPoint] = []
    probes: set[SortKey] = set()
    while targets:
        ranges = _compute_range_stats(keys_df, probes)
        unmet_targets, probes_per_range = [], Counter()
        for target_bytes, max_error in targets:
            key_range = ranges[
                bisect_left(ranges, target_bytes, key=lambda stats: stats.after.bytes)
            ]
            error, nearest = min(
                (abs(bound.bytes - target_bytes), bound)
                for bound in (key_range.before, key_range.after)
            )
            if error <= max_error or not key_range.probes(2):
                split_points.append(nearest)
            else:
                unmet_targets.append((target_bytes, max_error))
                probes_per_range[key_range] += _PROBES_PER_TARGET
        targets, probes = unmet_targets, set()
        for key_range, count in probes_per_range.items():
            probes |= {
                key_range.before.point,
                key_range.after.point,
                *key_range.probes(count),
            }
    return sorted(split_points)


def _compute_range_stats(
    keys_df: DataFrame, probes: Iterable[SortKey]
) -> list[_RangeStats]:
    """Return statistics for the non-empty ranges, in sort order. Collects at most one row per range."""
    boundaries = sorted({_MIN_SORT_KEY, *probes, _MAX_SORT_KEY})
    min_max_aggs = (
        agg_func(name) for name in ("key", "tie") for agg_func in (F.min, F.max)
    )
    histogram = (
        _with_range_index(keys_df, boundaries)
        .groupBy("stretch")
        .agg(F.count("*"), F.sum("size"), *min_max_aggs)
    )
    ranges = []
    lower_bound = SplitPoint(_MIN_SORT_KEY, 0, 0)
    for range_index, num_rows, num_bytes, min_key, max_key, min_tie, max_tie in sorted(
        histogram.collect()
    ):
        upper_bound = SplitPoint(
            boundaries[range_index + 1],
            lower_bound.rows + num_rows,
            lower_bound.bytes + num_bytes,
        )
        ranges.append(
            _RangeStats(
                lower_bound, upper_bound, (min_key, max_key), (min_tie, max_tie)
            )
        )
        lower_bound = upper_bound
    return ranges


def _with_range_index(df: DataFrame, boundaries: Sequence[SortKey]) -> DataFrame:
    """Add the range index as `stretch`: the index of the last of the sorted `boundaries` that precedes the row."""
    slicing = Slicing(
        (), ("key", "tie"), tuple((0, *boundary) for boundary in boundaries)
    )
    return slicing.label(df).withColumn("stretch", F.col(SLICE_COL) - 1)
