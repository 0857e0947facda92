"""Test that shards are balanced and sorted, have contiguous slots and preserve all rows."""

import random
import zlib
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, load_sample_texts, write_corpus
from tests.support import get_physical_plan, collect_sorted_rows


def assert_balanced_and_gapless(
    rows: list[tuple[int, int, int]], num_shards: int, tolerance: float
) -> None:
    """Assert that shard sizes are balanced and slots are contiguous, given sorted (shard, slot, size) tuples."""
    for _, shard_rows in groupby(rows, lambda row: row[0]):
        slots = [slot for _, slot, _ in shard_rows]
        assert slots == list(range(len(slots)))
    prefix_sums = list(accumulate((size for _, _, size in rows), initial=0))
    for boundary in range(1, num_shards):
        target_offset, actual_offset = prefix_sums[-1] * boundary // num_shards, sum(
            size for shard, _, size in rows if shard < boundary
        )
        assert abs(actual_offset - target_offset) <= max(
            tolerance * prefix_sums[-1] / num_shards,
            min(abs(offset - target_offset) for offset in prefix_sums),
        )


def test_manifest_is_complete_and_balanced_on_samples_and_edge_cases(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *load_sample_texts(),
        *["one text, many times " * 20] * 700,
    ]
    manifest_df = queries.balanced_shards(spark, write_corpus(tmp_path, texts))
    encoded_texts = [(text or "").encode() for text in texts]
    assert collect_sorted_rows(
        manifest_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in enumerate(encoded_texts)
    ]
    assert_balanced_and_gapless(
        collect_sorted_rows(manifest_df, "shard", "slot", "size"), 40, 0.001
    )


@pytest.mark.parametrize("shards, tolerance", [(1, 0.01), (3, 0.01), (11, 0)])
def test_sorts_skewed_keys_with_single_shuffle(spark, shards, tolerance):
    rng = random.Random(shards)
    keys = [
        *[7] * 1000,
        None,
        -(2**63),
        2**63 - 1,
        *(int(1.02 ** rng.randrange(2000)) for _ in range(2000)),
    ]
    rows = [
        (doc_id, key, rng.choice([0, 5, 40, 900])) for doc_id, key in enumerate(keys)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, key bigint, size bigint")
    sharded_df = assign_shards(
        docs, shards, size=F.col("size"), key=F.col("key"), tolerance=tolerance
    )
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    assignments = collect_sorted_rows(sharded_df, "shard", "slot", "size", "key")
    assert [key for *_, key in assignments if key is not None] == sorted(
        key for key in keys if key is not None
    )
    assert_balanced_and_gapless([row[:3] for row in assignments], shards, tolerance)


def test_writes_shard_files_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(1000), 2, size=F.lit(1), doc_id="id"),
        str(tmp_path / "shards"),
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(500))
