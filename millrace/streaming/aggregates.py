"""Streaming aggregations for the `update` output mode that also report what each micro-batch changed.

State lives in Spark's state store, so the cost of a batch depends only on the keys it updates. Unlike
`dropDuplicates`, these partially aggregate before the shuffle, so a hot key does not overload one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.operators.ordered import Running
from millrace.operators.ranking import first_n_by_arrival
from millrace.operators.rolling import with_running_aggregates
from millrace.sinks.tables import UpsertTable

_TOTAL_COL = "_total"


def micro_batch_marker() -> Column:
    """Return the micro-batch timestamp in milliseconds, which is unique per batch and stable across retries."""
    return F.unix_millis(F.current_timestamp())


def _aggregate_and_mark_new(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    is_new = F.min("_stamp") == F.max("_stamp")
    return (
        df.withColumn("_stamp", micro_batch_marker())
        .groupBy(*keys)
        .agg(*agg_exprs, is_new.alias("is_new"))
    )


def count_and_mark_new(df: DataFrame) -> DataFrame:
    """Emit each distinct row in a batch with its cumulative `row_count` and an `is_new` flag."""
    return _aggregate_and_mark_new(df, df.columns, row_count=F.count("*"))


def aggregate_first_seen_keys(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Emit each key once, in the batch where it first appears, with `aggregates` over its rows in that batch."""
    return (
        _aggregate_and_mark_new(df, keys, **aggregates).filter("is_new").drop("is_new")
    )


def with_new_key_markers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the stream with a marker row for each key first seen in a batch. Only keys are kept in state."""
    markers_df = aggregate_first_seen_keys(df, keys).withColumn(
        "_is_marker", F.lit(True)
    )
    return df.withColumn("_is_marker", F.lit(False)).unionByName(
        markers_df, allowMissingColumns=True
    )


def deduplicate_batch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key not seen in an earlier batch, given a batch from `with_new_key_markers`."""
    row = F.when(~F.col("_is_marker"), F.struct(*df.drop("_is_marker").columns))
    deduped_df = df.groupBy(*keys).agg(
        F.first(row, ignorenulls=True).alias("_row"), F.max("_is_marker").alias("_new")
    )
    return deduped_df.filter("_new").select("_row.*")


def with_totals_above(
    df: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Union the stream with the cumulative row count of each group in a batch whose count exceeds `limit`."""
    totals_df = (
        df.groupBy(*group_cols)
        .agg(F.count("*").alias(_TOTAL_COL))
        .filter(F.col(_TOTAL_COL) > limit)
    )
    return df.unionByName(totals_df, allowMissingColumns=True)


def with_running_counts(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a per-group running count across batches, given a batch from `with_totals_above` with a limit of zero.

    Rows are numbered in descending order from the group's total, which sorts before them.
    """
    desc_keys = {f"_back_{column}": F.bitwise_not(column) for column in order_cols}
    running_count = Running.sum(F.coalesce(F.col(_TOTAL_COL) + 1, F.lit(-1)))
    counted_df = with_running_aggregates(
        df.withColumns(desc_keys), group_cols, list(desc_keys), **{name: running_count}
    )
    return counted_df.filter(~all_not_null(_TOTAL_COL)).drop(_TOTAL_COL, *desc_keys)


def take_through_first_excess(
    df: DataFrame, group_cols: Sequence[str], limit: int, order_col: str = "seq"
) -> DataFrame:
    """Keep the rows among their group's first `limit + 1` in the stream, given a batch from `with_totals_above`.

    `is_excess` is true for the row that exceeds the limit. The group columns must not be null.
    """
    prior_count = (F.max(_TOTAL_COL) - F.count(order_col)).alias("_earlier")
    over_limit_df = (
        df.groupBy(*group_cols).agg(prior_count).filter(F.col("_earlier").isNotNull())
    )
    ranked_df = first_n_by_arrival(
        df.filter(F.col(_TOTAL_COL).isNull()).drop(_TOTAL_COL),
        group_cols,
        limit + 1,
        order_col,
    )
    row_number = F.col("arrival_no") + F.coalesce("_earlier", F.lit(0))
    limited_df = ranked_df.join(over_limit_df, list(group_cols), "left").filter(
        row_number <= limit + 1
    )
    return limited_df.withColumn("is_excess", row_number > limit).drop(
        "arrival_no", "_earlier"
    )


def merge_running_totals(
    table: UpsertTable, updates_df: DataFrame, batch_id: int, *totals: Column
) -> DataFrame:
    """For each key in `updates_df`, compute `totals` over its new rows and its stored row from before `batch_id`."""
    combined_df = updates_df.withColumn("_is_added", F.lit(True))
    if (existing_df := table.read_before(batch_id, among=updates_df)) is not None:
        combined_df = combined_df.unionByName(existing_df, allowMissingColumns=True)
    merged_df = combined_df.groupBy(*table.keys).agg(
        *totals, F.max("_is_added").alias("_is_added")
    )
    changed_df = merged_df.filter("_is_added") if table.keys else merged_df
    return changed_df.drop("_is_added")
