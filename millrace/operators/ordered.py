"""Skew-resistant running aggregates and lags over each key's ordered rows.

Hot keys are split into slices, and each slice runs a regular window function. The carry-over from a hot key's
earlier slices is aggregated separately and added with a broadcast join of at most two rows per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.plans.slices import KEY_HASH_COL, LONG_MAX, SLICE_COL, Slicing
from millrace.plans.thresholds import MIN_SLICE_ROWS

# Row capacity of a summary slice, as a multiple of the minimum slice size for a log.
_SUMMARY_SLICES = 100


@dataclass(frozen=True)
class Running:
    """A running aggregate of `value` with mergeable partial results. Nulls are ignored."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> "Running":
        return cls(
            value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
        )

    @classmethod
    def count(cls) -> "Running":
        return cls.sum(F.lit(1))

    @classmethod
    def min(cls, value: Column) -> "Running":
        return cls(value, F.min, F.least)

    @classmethod
    def max(cls, value: Column) -> "Running":
        return cls(value, F.max, F.greatest)


@dataclass(frozen=True)
class OrderedLog:
    """Rows ordered within each key. Chained operations share one shuffle and one sort."""

    _labelled: DataFrame
    _slicing: Slicing
    _distributed: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = (),
        order: Sequence[str] = ("seq",),
        total: int | None = None,
    ) -> "OrderedLog":
        """Order `df` by integer columns that are unique within each key. With no keys, the ordering is global.

        This samples `df`, and also counts its rows unless `total` is given.
        """
        slicing = Slicing.plan(df, keys, order, total)
        return cls(slicing.label(df), slicing)

    @classmethod
    def of_summary(
        cls, df: DataFrame, order: Sequence[str], total: int
    ) -> "OrderedLog":
        """Globally order a narrow summary table of `total` rows, splitting it only if it exceeds one slice."""
        if total > _SUMMARY_SLICES * MIN_SLICE_ROWS.of(df):
            return cls.of(df, (), order, total)
        return cls(df, Slicing((), tuple(order)))

    @classmethod
    def of_small_keys(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedLog":
        """Order `df` without hot key detection, for input whose rows per key are already bounded by an aggregation."""
        return cls(df, Slicing(tuple(keys), tuple(order)))

    @property
    def rows(self) -> DataFrame:
        return self._labelled.drop(KEY_HASH_COL, SLICE_COL)

    def with_running(self, **columns: Running) -> "OrderedLog":
        """Add running aggregates per key, including the current row."""
        return self._with_aggregates(columns, Window.currentRow)

    def with_earlier(self, **columns: Running) -> "OrderedLog":
        """Add running aggregates per key, excluding the current row. They are null for a key's first row."""
        return self._with_aggregates(columns, -1)

    def with_mark_count(self, name: str, condition: Column) -> "OrderedLog":
        """Add a running count per key of the rows matching `condition`, including the current row.

        Unlike `with_running`, this computes the carry-over from earlier slices by reading only the matching rows.
        """
        running_count = F.count_if(condition).over(
            self._within_slice().rowsBetween(Window.unboundedPreceding, 0)
        )
        if not self._slicing.cuts:
            return self._continue(self._labelled.withColumn(name, running_count))
        df = self._attach(
            self._placed().withColumn(name, running_count),
            self._earlier_marks(condition),
        )
        return self._continue(
            df.withColumn(name, F.col(name) + F.coalesce("_marks", F.lit(0))).drop(
                "_marks"
            )
        )

    def with_previous(self, value: Column, *names: str) -> "OrderedLog":
        """Add lags of `value` per key: lag 1 as `names[0]`, lag 2 as `names[1]`, and so on."""
        slice_window = self._within_slice()
        lags = {
            name: F.lag(value, offset).over(slice_window)
            for offset, name in enumerate(names, 1)
        }
        if not self._slicing.cuts:
            return self._continue(self._labelled.withColumns(lags))

        row_number = F.col("_place")
        df = self._placed().withColumns(
            {**lags, "_place": F.row_number().over(slice_window)}
        )
        df = self._attach(df, self._earlier_tails(value, len(names)))
        filled_lags = {
            name: F.when(row_number > offset, F.col(name)).otherwise(
                F.get("_tail", offset - row_number)
            )
            for offset, name in enumerate(names, 1)
        }
        return self._continue(df.withColumns(filled_lags).drop("_place", "_tail"))

    def _with_aggregates(
        self, columns: dict[str, Running], frame_end: int
    ) -> "OrderedLog":
        frame = self._within_slice().rowsBetween(Window.unboundedPreceding, frame_end)
        local_aggs = {
            name: running.aggregate(running.value).over(frame)
            for name, running in columns.items()
        }
        if not self._slicing.cuts:
            return self._continue(self._labelled.withColumns(local_aggs))

        carryover_aggs = {
            f"_carried_{name}": running for name, running in columns.items()
        }
        slice_totals_df = self._per_hot_slice(
            self._labelled,
            *(
                running.aggregate(running.value).alias(name)
                for name, running in carryover_aggs.items()
            ),
        )
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carryover_df = slice_totals_df.withColumns(
            {
                name: running.aggregate(F.col(name)).over(preceding_slices)
                for name, running in carryover_aggs.items()
            }
        )
        merged_aggs = {
            name: running.merge(F.col(f"_carried_{name}"), F.col(name))
            for name, running in columns.items()
        }
        df = self._attach(self._placed().withColumns(local_aggs), carryover_df)
        return self._continue(df.withColumns(merged_aggs).drop(*carryover_aggs))

    def _earlier_marks(self, condition: Column) -> DataFrame:
        """Return `_marks` for each slice of a hot key: the number of matching rows in earlier slices, if any.

        Each count is forward-filled through the next slice with a match, or else through the key's last slice.
        """
        cross_slice_window = self._across_slices()
        counts_df = self._per_hot_slice(
            self._labelled.filter(condition), F.count("*").alias("_marks")
        ).withColumns(
            {
                "_marks": F.sum("_marks").over(cross_slice_window),
                "_first": F.col(SLICE_COL) + 1,
                "_next": F.lead(SLICE_COL).over(cross_slice_window),
            }
        )
        counts_with_last_slice = self._slicing.label(
            counts_df.withColumns(dict.fromkeys(self._slicing.order, F.lit(LONG_MAX)))
        )
        first_slice = F.col("_first")
        last_slice = F.coalesce("_next", SLICE_COL)
        target_slice = F.explode(
            F.when(first_slice <= last_slice, F.sequence(first_slice, last_slice))
        )
        return counts_with_last_slice.select(
            *self._slicing.keys, "_marks", target_slice.alias(SLICE_COL)
        )

    def _earlier_tails(self, value: Column, max_lag: int) -> DataFrame:
        """Return `_tail` for each slice of a hot key: the last `max_lag` values before the slice, latest first."""
        descending_window = Window.partitionBy(*self._slicing.group).orderBy(
            *map(F.desc, self._slicing.order)
        )
        last_rows_df = (
            self._labelled.filter(self._slicing.is_hot)
            .withColumn("_back", F.row_number().over(descending_window))
            .filter(F.col("_back") <= max_lag)
        )
        ranked_values = F.collect_list(F.struct("_back", value.alias("value")))
        tails_df = self._per_hot_slice(
            last_rows_df, F.sort_array(ranked_values, asc=False)["value"].alias("_tail")
        )
        preceding_tails = F.collect_list("_tail").over(
            self._across_slices().rowsBetween(-max_lag, -1)
        )
        return tails_df.withColumn(
            "_tail", F.slice(F.reverse(F.flatten(preceding_tails)), 1, max_lag)
        )

    def _per_hot_slice(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        hot_df = df.filter(self._slicing.is_hot)
        return hot_df.groupBy(SLICE_COL, *self._slicing.keys).agg(
            F.max(KEY_HASH_COL).alias(KEY_HASH_COL), *aggregates
        )

    def _attach(self, df: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        key_aliases = {name: f"_of_{name}" for name in (SLICE_COL, *self._slicing.keys)}
        join_condition = [
            F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
        ]
        per_slice_df = F.broadcast(
            per_slice_df.drop(KEY_HASH_COL).withColumnsRenamed(key_aliases)
        )
        return df.join(per_slice_df, join_condition, "left").drop(*key_aliases.values())

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._slicing.group).orderBy(*self._slicing.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(KEY_HASH_COL, *self._slicing.keys).orderBy(SLICE_COL)

    def _placed(self) -> DataFrame:
        return (
            self._labelled
            if self._distributed
            else self._slicing.distribute(self._labelled)
        )

    def _continue(self, df: DataFrame) -> "OrderedLog":
        return replace(self, _labelled=df, _distributed=True)
