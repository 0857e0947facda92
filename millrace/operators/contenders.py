"""Prune keys that cannot reach a sliding window's top k before their spans are exploded.

Uses the threshold technique from Cao and Wang, "Efficient top-k query calculation in distributed networks"
(2004). Windows are grouped into blocks of half a span's length, and each span is assigned to the *cell* of the
block in which it ends. Only the top keys of each cell are tracked, which gives two bounds per block:

* a lower bound (`_floor`) that at least k keys reach in every window of the block, computed from the spans
  that cover the whole block;
* an upper bound (`_ceiling`) per key: the sum of its totals in the cells near the block, substituting a cell's
  smallest tracked total (`_cutoff`) wherever the key is untracked.

A key whose upper bound is below the lower bound cannot reach the block's top k. If a key that is untracked in
every cell could still reach the lower bound, the block is not pruned, so the result is always exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import window_index
from millrace.operators.sliding import FIRST_WINDOW_COL, LAST_WINDOW_COL, SlidingWindows
from millrace.plans.joins import lookup_join
from millrace.plans.slices import key_hash


def prune_top_k_spans(
    spans: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    metric_col: str,
    limit: int,
    leaders: int,
) -> DataFrame:
    """Return the spans that may contribute to a window's top `limit`, tracking the top `leaders` keys per cell."""
    block_size = windows.overlap // 2
    cell = F.col("_cell")
    lookback_blocks = -(-(windows.overlap - 1) // block_size)
    spans_with_cell = spans.withColumn(
        "_cell", window_index(LAST_WINDOW_COL, block_size)
    )
    covers_previous_block = F.col(FIRST_WINDOW_COL) <= (cell - 1) * block_size
    totals_df = spans_with_cell.groupBy("_cell", *keys).agg(
        F.sum(metric_col).alias("_total"),
        F.sum(F.when(covers_previous_block, F.col(metric_col))).alias("_covering"),
    )
    rank = F.row_number().over(
        Window.partitionBy("_cell").orderBy(F.desc("_total"), *keys)
    )
    top_keys_df = totals_df.withColumn("_place", rank).filter(
        F.col("_place") <= leaders
    )

    candidates_df = _find_cell_candidates(
        _find_block_candidates(top_keys_df, keys, limit, leaders, lookback_blocks),
        lookback_blocks,
    )
    joined_df = lookup_join(spans_with_cell, candidates_df, ["_cell"])
    is_candidate = F.col("_shortlist").isNull() | F.array_contains(
        "_shortlist", key_hash(keys)
    )
    return joined_df.filter(is_candidate).select(*spans.columns)


def _find_block_candidates(
    top_keys_df: DataFrame,
    keys: Sequence[str],
    limit: int,
    leaders: int,
    lookback_blocks: int,
) -> DataFrame:
    """Return each block's candidate key hashes, only for blocks where the bounds prove the list is complete."""
    cell = F.col("_cell")
    lower_bound = F.col("_floor")

    def sum_at_rank(rank: int, value_col: str, partition_col: str) -> Column:
        return F.sum(
            F.when(F.col("_place") == rank, F.col(value_col)).otherwise(0)
        ).over(Window.partitionBy(partition_col))

    block_keys_df = (
        top_keys_df.withColumn("_cutoff", sum_at_rank(leaders, "_total", "_cell"))
        .withColumn("_block", F.explode(F.sequence(cell - lookback_blocks, cell)))
        .withColumn("_unnoted_ceiling", sum_at_rank(1, "_cutoff", "_block"))
    )
    bounds_df = block_keys_df.groupBy("_block", "_unnoted_ceiling", *keys).agg(
        (F.col("_unnoted_ceiling") + F.sum(F.col("_total") - F.col("_cutoff"))).alias(
            "_ceiling"
        ),
        F.max(F.when(cell == F.col("_block") + 1, F.col("_covering"))).alias(
            "_covering"
        ),
    )
    blocks_df = bounds_df.groupBy("_block", "_unnoted_ceiling").agg(
        F.get(F.sort_array(F.collect_list("_covering"), asc=False), limit - 1).alias(
            "_floor"
        ),
        F.collect_list(F.struct("_ceiling", key_hash(keys).alias("hash"))).alias(
            "_keys"
        ),
    )
    candidate_hashes = F.filter("_keys", lambda key: key["_ceiling"] >= lower_bound)[
        "hash"
    ]
    return blocks_df.filter(F.col("_unnoted_ceiling") < lower_bound).select(
        "_block", candidate_hashes.alias("_shortlist")
    )


def _find_cell_candidates(blocks_df: DataFrame, lookback_blocks: int) -> DataFrame:
    """Union the candidate lists of the blocks each cell's spans overlap, omitting cells where any block has no list."""
    block_cells_df = blocks_df.withColumn(
        "_cell", F.explode(F.sequence("_block", F.col("_block") + lookback_blocks))
    )
    candidate_hashes = F.array_distinct(F.flatten(F.collect_list("_shortlist")))
    cells_df = block_cells_df.groupBy("_cell").agg(
        F.count("*").alias("_blocks"), candidate_hashes.alias("_shortlist")
    )
    return cells_df.filter(F.col("_blocks") > lookback_blocks).drop("_blocks")
