"""The largest time among a log's earlier rows, found without sorting the log.

A running maximum is a staircase with at most one step per distinct time, so its size follows the time that
the log spans and not the number of rows. The log is reduced to that table, and each row looks up its step.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.ordered import OrderedLog, Running
from millrace.plans.joins import lookup_join
from millrace.plans.slices import LONG_MAX, LONG_MIN
from millrace.storage import Stored, materialize_with_metrics

# Quantiles of the steps' places. They are finer at the ends, where stray arrival numbers would lie.
_QUANTILES = (0.0, 0.002, 0.02, 0.2, 0.4, 0.6, 0.8, 0.98, 0.998, 1.0)


@dataclass(frozen=True)
class Progress:
    """For each distinct time of a log, the place in `order` of its first row."""

    _sightings: Stored
    _order: str

    @classmethod
    def of(cls, rows: DataFrame, time: Column, order: str = "seq") -> "Progress":
        """Read `rows` once. A row whose `time` is null makes no progress."""
        firsts = (
            rows.groupBy(time.alias("_time"))
            .agg(F.min(order).alias("_after"))
            .filter("_time IS NOT NULL")
        )
        places = F.percentile_approx(F.col("_after").cast("double"), _QUANTILES)
        return cls(
            materialize_with_metrics(firsts, latest=F.max("_time"), places=places),
            order,
        )

    @property
    def latest(self) -> int | None:
        """The largest time of the whole log."""
        return self._sightings.totals["latest"]

    def attach(self, rows: DataFrame, name: str) -> DataFrame:
        """Add to any of the log's `rows` the largest time before them, as `name`."""
        count = self._sightings.count
        places = self._sightings.totals["places"]
        if not count:
            return rows.withColumn(name, F.lit(None).cast("bigint"))
        reach = f"sequence({_quantile_bucket_sql(f'coalesce(_after, {LONG_MIN}L)', places, count)}, {_quantile_bucket_sql('_until', places, count)})"
        steps = self._steps().selectExpr(
            f"_time AS {name}", "_after", "_until", f"explode({reach}) AS _cell"
        )
        # There are as many cells as sightings, so the steps come to about twice as many rows.
        table = replace(
            self._sightings, rows=steps, count=2 * count, size=2 * self._sightings.size
        )
        placed = rows.withColumn(
            "_cell", F.expr(_quantile_bucket_sql(self._order, places, count))
        )
        on_step = (
            f"(_after IS NULL OR {self._order} > _after) AND {self._order} <= _until"
        )
        return (
            lookup_join(placed, table, ["_cell"], "inner")
            .filter(on_step)
            .select(*rows.columns, name)
        )

    def _steps(self) -> DataFrame:
        """Each `_time` is the maximum for the rows `_after` its first one `_until` the first of a later time.

        A step without a time covers the rows before any.
        """
        sightings = self._sightings.rows
        start = sightings.sparkSession.sql(
            f"SELECT bigint(null), bigint(null), {LONG_MAX}L"
        )
        latest_first = sightings.selectExpr(
            "_time", "_after", "~_time AS _descending"
        ).union(start)
        scanned = OrderedLog.of_summary(
            latest_first, ["_descending"], self._sightings.count + 1
        )
        steps = scanned.with_earlier(_until=Running.min(F.col("_after"))).rows
        steps = steps.withColumn("_until", F.coalesce("_until", F.lit(LONG_MAX)))
        return steps.filter("_after IS NULL OR _after < _until")


def _quantile_bucket_sql(place: str, quantiles: Sequence[float], cells: int) -> str:
    """SQL for a number up to about `cells` that never falls as `place` rises, and that about one step shares."""
    branches = [f"WHEN {place} <= {quantiles[0]!r}D THEN 0D"]
    first = 0
    for (low, high), (lower, upper) in zip(pairwise(quantiles), pairwise(_QUANTILES)):
        if low < high:
            share = int(cells * (upper - lower))
            within = f"({place} - {low!r}D) * {share / (high - low)!r}D"
            branches.append(f"WHEN {place} <= {high!r}D THEN {first}D + {within}")
            first += share + 1
    # A cell that cannot be null saves the join a second copy of this expression.
    return f"coalesce(bigint(CASE {' '.join(branches)} ELSE {first}D END), 0)"
