"""Running aggregates: one result per input row, computed in arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ordered import OrderedLog, Running
from millrace.storage import materialize_with_metrics


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str] = (),
    order: Sequence[str] = ("seq",),
    **columns: Running
) -> DataFrame:
    """Add running sum, count, min or max columns per key."""
    return OrderedLog.of(rows, keys, order).with_running(**columns).rows


def with_running_distinct_count(
    rows: DataFrame,
    value_col: str,
    output_col: str,
    keys: Sequence[str] = (),
    order: str = "seq",
) -> DataFrame:
    """Add `output_col`, the exact running count of distinct non-null values of `value_col` per key.

    A marker row is inserted just before each value's first occurrence, and the markers are counted cumulatively.
    No set of values is held in memory, and frequent values cost no more than rare ones.
    """
    first_seen = rows.groupBy(*keys, value_col).agg(
        F.min(order).alias(order), F.count("*").alias("_rows")
    )
    first_seen = materialize_with_metrics(
        first_seen.select(*keys, order, "_rows", F.isnull(value_col).alias("_is_null")),
        rows=F.sum("_rows"),
    )
    markers_df = first_seen.rows.filter(~F.col("_is_null")).select(
        *keys, order, F.lit(0).alias("_is_row")
    )
    merged_df = rows.withColumn("_is_row", F.lit(1)).unionByName(
        markers_df, allowMissingColumns=True
    )
    log = OrderedLog.of(
        merged_df,
        keys,
        (order, "_is_row"),
        total=first_seen.count + (first_seen.totals["rows"] or 0),
    )
    counted_df = log.with_mark_count(output_col, F.col("_is_row") == 0).rows
    return counted_df.filter(F.col("_is_row") == 1).drop("_is_row")
