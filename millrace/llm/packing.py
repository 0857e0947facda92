"""Build training batches using length buckets whose boundaries minimize padding."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import counts_to_offsets
from millrace.llm.frames import column
from millrace.operators.ordered import OrderedLog, Running
from millrace.storage import materialize_with_metrics


def pack_batches(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    length: str = "n_tokens",
    ids: str | None = None,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign every document's tokens to batches of at most `batch_tokens` tokens, including padding.

    Documents longer than `max_length` are split into multiple sequences rather than truncated. A null or
    non-positive length yields one sequence of 0 tokens, and duplicate rows are each packed separately. The
    result has one row per sequence and drops all other input columns:

    * `doc_id`, `part`, `token_start`, `n_tokens`: the source document and token range;
    * `bucket`, `padded_length`: the zero-based bucket index and the length that bucket pads to;
    * `batch_id`, `slot`: the batch and position within it, both consecutive from 0. Only a bucket's last batch
      can be partial.

    If `ids` names a column of token IDs, its array size is used instead of `length`, and each sequence also gets
    its own `ids` slice for `pad_batches`.

    Within a bucket, sequences are assigned in a random order determined by `seed`. Only the length histogram, at
    most `max_length` rows, is collected to the driver; large buckets are ranked across multiple tasks. Empty input
    produces no batches.
    """
    if not 1 <= max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "need 1 <= max_length <= batch_tokens, and at least one bucket"
        )
    sequences = materialize_with_metrics(
        _split_into_sequences(docs, doc_id, length, ids, max_length)
    )
    effective_length = F.greatest("n_tokens", F.lit(1))
    histogram = dict(sequences.rows.groupBy(effective_length).count().collect())
    boundaries = find_optimal_boundaries(histogram, buckets) or [max_length]

    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        np.fromiter(histogram.values(), np.int64),
    )
    batch_sizes = batch_tokens // np.array(boundaries)
    batch_offsets = counts_to_offsets(-(-bucket_sizes // batch_sizes))

    bucket = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < effective_length)
    )
    bucketed_df = sequences.rows.withColumns(
        {"bucket": bucket, "draw": F.xxhash64(F.lit(seed), *sequences.rows.columns)}
    )
    ranked_df = (
        OrderedLog.of(bucketed_df, ["bucket"], ["draw"], sequences.count)
        .with_running(rank=Running.count())
        .rows
    )
    position = F.col("rank") - 1
    batch_size = _lookup_by_bucket(batch_sizes)
    return ranked_df.select(
        *sequences.rows.columns,
        "bucket",
        _lookup_by_bucket(boundaries).alias("padded_length"),
        (
            _lookup_by_bucket(batch_offsets)
            + F.call_function("div", position, batch_size)
        ).alias("batch_id"),
        (position % batch_size).alias("slot"),
    )


def pad_batches(packed_df: DataFrame, pad_id: int = 0) -> DataFrame:
    """Collate the output of `pack_batches`, which must include `ids`, into one row per batch for a data loader.

    Each row has `batch_id`, `padded_length` and three arrays ordered by slot: `doc_ids`, `lengths` and
    `input_ids`, whose sequences are right-padded with `pad_id`. The token budget bounds the size of each row,
    and padding is added only after the shuffle. Empty input produces no batches.
    """

    def pad_sequence(sequence: Column) -> Column:
        n_padding = F.col("padded_length") - sequence["n_tokens"]
        return F.concat(
            sequence["ids"], F.array_repeat(F.lit(pad_id), n_padding.cast("int"))
        )

    sequences = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", "ids"))
    )
    batches_df = packed_df.groupBy("batch_id", "padded_length").agg(
        sequences.alias("members")
    )
    return batches_df.select(
        "batch_id",
        "padded_length",
        F.col("members.doc_id").alias("doc_ids"),
        F.col("members.n_tokens").alias("lengths"),
        F.transform("members", pad_sequence).alias("input_ids"),
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` ascending boundaries that minimize the total padding up to the next boundary.

    Uses dynamic programming: `cost[j]` is the minimum padded size of the `j` shortest lengths with the buckets
    used so far. The optimal start of the last bucket is non-decreasing in its end, so each additional bucket is
    solved by divide and conquer.
    """
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cum_counts = counts_to_offsets([histogram[length] for length in lengths[1:]])
    cost = lengths * cum_counts
    backpointers = [np.zeros(len(lengths), np.int64)]
    for _ in range(min(buckets, len(histogram)) - 1):
        prev_cost, cost, best_start = cost, np.zeros_like(cost), np.zeros_like(cost)
        stack = [(1, len(histogram), 0, len(histogram))]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            if min_end <= max_end:
                end = (min_end + max_end) // 2
                candidates = slice(min_start, min(max_start + 1, end))
                candidate_costs = prev_cost[candidates] + lengths[end] * (
                    cum_counts[end] - cum_counts[candidates]
                )
                best_start[end], cost[end] = (
                    min_start + candidate_costs.argmin(),
                    candidate_costs.min(),
                )
                stack += [
                    (min_end, end - 1, min_start, best_start[end]),
                    (end + 1, max_end, best_start[end], max_start),
                ]
        backpointers.append(best_start)

    boundaries, end = [], len(histogram)
    while end:
        boundaries.append(int(lengths[end]))
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _split_into_sequences(
    docs: DataFrame, doc_id: str, length: str, ids: str | None, max_length: int
) -> DataFrame:
    token_ids = F.coalesce(column(ids), F.array()) if ids else F.array()
    total_tokens = F.greatest(
        (F.size(token_ids) if ids else column(length)).cast("bigint"), F.lit(0)
    )
    last_part = F.call_function(
        "div", F.greatest(total_tokens - 1, F.lit(0)), F.lit(max_length)
    )
    parts_df = docs.select(
        column(doc_id).alias("doc_id"),
        token_ids.alias("ids"),
        total_tokens.alias("total"),
        F.sequence(F.lit(0), last_part).alias("parts"),
    ).withColumn("part", F.explode("parts"))
    start = F.col("part") * max_length
    n_tokens = F.least(F.col("total") - start, F.lit(max_length))
    ids_columns = (
        [F.slice("ids", (start + 1).cast("int"), max_length).alias("ids")]
        if ids
        else []
    )
    return parts_df.select(
        "doc_id",
        "part",
        start.alias("token_start"),
        n_tokens.alias("n_tokens"),
        *ids_columns,
    )


def _lookup_by_bucket(values: Sequence[int]) -> Column:
    return F.get(F.lit([int(value) for value in values]), "bucket").cast("bigint")
