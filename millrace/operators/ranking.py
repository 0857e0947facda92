"""Top-N rows per group and top-N keys per sliding window."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.contenders import prune_top_k_spans
from millrace.operators.ordered import Running
from millrace.operators.rolling import with_running_aggregates
from millrace.operators.sliding import (
    FIRST_WINDOW_COL,
    LAST_WINDOW_COL,
    SlidingWindows,
    aggregate_spans,
)
from millrace.plans.thresholds import MAX_RANKED_PAIRS_PER_TASK
from millrace.session import get_shuffle_partitions
from millrace.storage import Stored, materialize_with_metrics

# Up to this many windows per row, exploding every row costs no more than pruning keys first.
_CHEAP_WINDOWS_PER_ROW = 3

_MIN_CANDIDATES_PER_RANK = 20
_MAX_CANDIDATES = 1_000


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows of each group by `order_cols`, numbered from 1 in `rank_col`.

    Spark pushes limits of up to `spark.sql.optimizer.windowGroupLimitThreshold` below the shuffle,
    so each task shuffles at most `limit` rows per group, even for very large groups.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "seq"
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the smallest `order_col`."""
    return top_n_per_group(df, keys, [order_col], 1, "_place").drop("_place")


def first_n_by_arrival(
    df: DataFrame, group_cols: Sequence[str], limit: int, order_col: str = "seq"
) -> DataFrame:
    """Return the first `limit` rows to arrive in each group, numbered by `arrival_no`. Scales to any limit."""
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return top_n_per_group(df, group_cols, [order_col], limit, "arrival_no")
    return with_running_aggregates(
        df, group_cols, (order_col,), arrival_no=Running.count()
    ).filter(F.col("arrival_no") <= limit)


def materialize_panes(spans: DataFrame, keys: Sequence[str]) -> Stored:
    """Aggregate and materialize spans in one pass, counting their (key, window) pairs in the `pairs` metric."""
    return materialize_with_metrics(
        aggregate_spans(spans, keys),
        pairs=F.sum(F.col(LAST_WINDOW_COL) - F.col(FIRST_WINDOW_COL) + 1),
    )


def top_n_per_window(
    spans: DataFrame | Stored,
    windows: SlidingWindows,
    keys: Sequence[str],
    weight_col: str,
    limit: int,
) -> DataFrame:
    """Return the `limit` keys with the largest positive sum of `weight_col` in each window.

    Ties are broken by ascending key. Weights must be non-negative. `spans` is materialized in one pass unless it
    already comes from `materialize_panes`. The result has `window_end`, `rank`, the keys and each weight's total.
    """
    panes = spans if isinstance(spans, Stored) else materialize_panes(spans, keys)
    spans = panes.rows
    num_rows = panes.count
    num_pairs = panes.totals["pairs"]
    pair_budget = get_shuffle_partitions(
        spans.sparkSession
    ) * MAX_RANKED_PAIRS_PER_TASK.of(spans)
    if num_rows and num_pairs > max(pair_budget, _CHEAP_WINDOWS_PER_ROW * num_rows):
        # More candidates prune more keys, and a larger input justifies the extra cost.
        num_candidates = min(
            max(_MIN_CANDIDATES_PER_RANK * limit, math.isqrt(num_rows) // 5),
            _MAX_CANDIDATES,
        )
        spans = prune_top_k_spans(
            spans, windows, keys, weight_col, limit, num_candidates
        )
    totals_df = windows.totals(spans, keys).filter(F.col(weight_col) > 0)
    ranked_df = top_n_per_group(
        totals_df, ["window_end"], [F.desc(weight_col), *keys], limit
    )
    return ranked_df.select("window_end", "rank", *totals_df.columns[1:])
