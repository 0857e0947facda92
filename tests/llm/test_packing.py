"""Tests for length bucket boundaries against an exhaustive search, and for batch packing invariants."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.packing import find_optimal_boundaries, pack_batches, pad_batches
from tests.support import get_data_folder, collect_sorted_rows


def padded_size(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(boundary for boundary in boundaries if boundary >= length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 5),
)
@settings(max_examples=300, deadline=None)
def test_boundaries_minimize_padding(histogram, num_buckets):
    candidates = (
        candidate
        for count in range(num_buckets)
        for candidate in combinations(histogram, count)
    )
    boundaries = find_optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets and boundaries == sorted(set(boundaries))
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*candidate, max(histogram)]) for candidate in candidates
    )


def test_packs_each_token_exactly_once_within_batch_budget(spark, tiny_slices):
    rng = random.Random(3)
    lengths = [
        None,
        0,
        -4,
        64,
        65,
        5000,
        *[20] * 900,
        *(rng.randrange(150) for _ in range(900)),
    ]
    docs = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id bigint, n_tokens bigint"
    )
    rows = pack_batches(docs, max_length=64, buckets=4, batch_tokens=500).collect()

    tokens_by_doc = Counter()
    batches = defaultdict(list)
    boundaries = find_optimal_boundaries(
        Counter(max(row.n_tokens, 1) for row in rows), 4
    )
    for row in sorted(rows):
        assert row.token_start == tokens_by_doc[row.doc_id]
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(boundary for boundary in boundaries if boundary >= row.n_tokens)
        )
        tokens_by_doc[row.doc_id] += row.n_tokens
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert dict(tokens_by_doc) == {
        doc_id: max(length or 0, 0) for doc_id, length in enumerate(lengths)
    }
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, padded_length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * padded_length <= 500
        )
        assert (
            len(slots) == 500 // padded_length
            or (batch_id + 1, padded_length) not in batches
        )
    repacked_df = pack_batches(
        docs.repartition(3), max_length=64, buckets=4, batch_tokens=500
    )
    assert sorted(repacked_df.collect()) == sorted(rows)


def test_packing_preserves_token_counts_on_sample_data(spark):
    folder = get_data_folder("sf0.001")
    token_totals_df = (
        queries.training_batches(spark, folder).groupBy("doc_id").sum("n_tokens")
    )
    assert collect_sorted_rows(token_totals_df) == collect_sorted_rows(
        queries.document_token_counts(spark, folder), "doc_id", "n_tokens"
    )


def test_padded_batches_preserve_all_token_ids(spark):
    rows = [
        (1, None),
        (2, []),
        (None, [7]),
        (3, [8, 9]),
        (3, [8, 9]),
        *((n, list(range(n))) for n in range(4, 30)),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, tokens array<int>")
    packed_df = pack_batches(
        docs, ids="tokens", max_length=8, buckets=3, batch_tokens=32
    )
    sequence_counts = Counter()
    for batch in pad_batches(packed_df, pad_id=-1).collect():
        assert len(batch.input_ids) * batch.padded_length <= 32
        for doc_id, length, ids in zip(
            batch.doc_ids, batch.lengths, batch.input_ids, strict=True
        ):
            assert ids[length:] == [-1] * (batch.padded_length - length)
            sequence_counts[doc_id, *ids[:length]] += 1
    full_sequences = [(doc_id, ids or []) for doc_id, ids in rows]
    assert sequence_counts == Counter(
        (doc_id, *ids[start : start + 8])
        for doc_id, ids in full_sequences
        for start in range(0, len(ids) or 1, 8)
    )
    assert pad_batches(pack_batches(docs.limit(0), ids="tokens")).collect() == []
