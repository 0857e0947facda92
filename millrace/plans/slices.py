"""Range-partition an ordered log into slices that each fit in one task.

Order-dependent processing normally puts all rows of a key in one task. This module samples the data to find
keys that are too large for that, and splits them into contiguous ranges. A row's slice is a pure function
of its own values, so it is the same in every branch of a query plan and in every task retry.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.plans.thresholds import MIN_SLICE_ROWS
from millrace.session import get_shuffle_partitions

SLICE_COL = "_slice"
KEY_HASH_COL = "_key_hash"

_MAX_ROWS = 20_000_000

# These two limits bound all data that is collected or broadcast, regardless of input size.
MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 60

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. Colliding keys are only co-located, never merged."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")


def key_hash_in(hashes: Iterable[int]) -> Column:
    """Return a predicate that checks whether `KEY_HASH_COL` is one of `hashes`."""
    return F.expr(f"{KEY_HASH_COL} IN ({', '.join(f'{value}L' for value in hashes)})")


@dataclass(frozen=True)
class Sample:
    """Sorted `(key hash, *order)` points sampled from a log, and the target number of tasks for that log."""

    points: list[tuple[int, ...]]
    tasks: int

    def hot_hashes(self) -> frozenset[int]:
        """Return the hashes of keys with more than one task's share of rows; there are fewer of them than tasks."""
        counts = Counter(point[0] for point in self.points)
        return frozenset(
            value
            for value, count in counts.items()
            if count * self.tasks > len(self.points)
        )


def sample_log(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str] = (),
    row_count: int | None = None,
) -> Sample:
    """Sample `df`, counting it first unless `row_count` is given. Only the key and order columns are read."""
    row_count = df.count() if row_count is None else row_count
    target_tasks = max(get_shuffle_partitions(df.sparkSession), row_count // _MAX_ROWS)
    num_tasks = min(target_tasks, MAX_SLICES, row_count // MIN_SLICE_ROWS.of(df))
    if not keys:
        num_tasks = max(num_tasks, 2)
    if num_tasks < 2 or row_count == 0:
        return Sample([], 1)
    fraction = min(1.0, num_tasks * _SAMPLES_PER_SLICE / row_count)
    sample_cols = [
        key_hash(keys),
        *(F.coalesce(column, F.lit(LONG_MIN)) for column in order_cols),
    ]
    return Sample(
        sorted(map(tuple, df.sample(fraction, seed=1).select(*sample_cols).collect())),
        num_tasks,
    )


@dataclass(frozen=True)
class Slicing:
    """A range partitioning of a log by `(key hash, *order)`; `cuts[i]` is the inclusive upper bound of slice `i`.

    Order columns hold integers, and nulls sort first. Only the keys in `hot` can span multiple slices.
    If `cuts` is empty, no key is split and Spark's regular hash partitioning applies.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...] = ()
    hot: frozenset[int] = frozenset()

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        row_count: int | None = None,
    ) -> "Slicing":
        """Choose slices of roughly equal size. `df` is scanned twice, so materialize it if it is expensive."""
        keys, order_cols = tuple(keys), tuple(order_cols)
        sample = sample_log(df, keys, order_cols, row_count)
        hot_hashes = sample.hot_hashes()
        if not hot_hashes:
            return cls(keys, order_cols)
        boundaries = set()
        for i in range(1, sample.tasks):
            point = sample.points[i * (len(sample.points) - 1) // sample.tasks]
            boundaries.add(
                point
                if point[0] in hot_hashes
                else (point[0], *[LONG_MAX] * len(order_cols))
            )
        return cls(keys, order_cols, tuple(sorted(boundaries)), hot_hashes)

    @property
    def group(self) -> tuple[str, ...]:
        """The grouping columns that identify one key's rows within one slice."""
        return (KEY_HASH_COL, SLICE_COL, *self.keys) if self.cuts else self.keys

    @property
    def is_hot(self) -> Column:
        """Whether a labelled row's key may span multiple slices."""
        return key_hash_in(sorted(self.hot))

    def label(self, df: DataFrame) -> DataFrame:
        """Add `KEY_HASH_COL` and `SLICE_COL`, finding the slice by binary search over the boundaries."""
        if not self.cuts:
            return df
        df = df.withColumns({KEY_HASH_COL: key_hash(self.keys), SLICE_COL: F.lit(0)})
        for height in reversed(range(len(self.cuts).bit_length())):
            level_bounds = self.cuts[2**height - 1 :: 2 ** (height + 1)]
            df = df.withColumn(
                SLICE_COL,
                F.expr(f"{SLICE_COL} * 2 + if({self._is_beyond(level_bounds)}, 1, 0)"),
            )
        # Each step references the previous one several times, so a join or filter on the slice would make Spark inline
        # them into one exponentially large expression. Exploding the column prevents that and keeps the steps in codegen.
        return df.withColumn(SLICE_COL, F.explode(F.array(SLICE_COL)))

    def distribute(self, labelled_df: DataFrame) -> DataFrame:
        """Repartition so that each slice has its own partition."""
        return labelled_df.repartitionById(len(self.cuts) + 1, SLICE_COL)

    def sort(self, labelled_df: DataFrame) -> DataFrame:
        """Repartition and sort so that each group is contiguous and ordered, for per-partition processing."""
        if self.cuts:
            partitioned_df = self.distribute(labelled_df)
        else:
            partitioned_df = labelled_df.repartition(
                get_shuffle_partitions(labelled_df.sparkSession),
                *(self.keys or [key_hash(())]),
            )
        return partitioned_df.sortWithinPartitions(*self.group, *self.order)

    def _is_beyond(self, level_bounds: Sequence[tuple[int, ...]]) -> str:
        """Build a SQL predicate for whether a row sorts after the binary search's current boundary in `level_bounds`."""
        bounds_by_column = list(zip((KEY_HASH_COL, *self.order), zip(*level_bounds)))
        predicate = "false"
        for name, values in reversed(
            bounds_by_column if self.keys else bounds_by_column[1:]
        ):
            # One string that is constant-folded into an array plans much faster than thousands of literals.
            bound = f"get(cast(split('{','.join(map(str, values))}', ',') AS array<bigint>), {SLICE_COL})"
            predicate = f"`{name}` > {bound} OR `{name}` = {bound} AND ({predicate})"
        return predicate
