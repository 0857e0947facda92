"""Spark column expressions and jobs for text similarity: signatures, shingles and tiled exact comparison."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    BATCH_BYTES,
    slice_by_bytes,
    expand_counts,
    make_text_udf,
)
from millrace.llm.darts import (
    compute_band_hashes,
    compute_dart_signatures,
    build_shingle_sets,
)
from millrace.plans.joins import lookup_join

# Even for the shortest text, the DartMinHash darts use as much memory as the shingles of a text of this many bytes.
_SIGNATURE_BYTES = 4096

# Approximate probe and member shingle counts per tile, and the minimum shingle count charged for each text.
_TILE_PROBES = 2**20
_TILE_MEMBERS = 2**17
_LEAST_LOAD = 2**10

_TILE_KEYS = ("group", "probe_block", "member_block")
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters for near-duplicate detection.

    Texts are lowercased and split on ASCII whitespace. Similarity is the weighted Jaccard similarity of their
    shingles of `shingle_words` words: the sum of the minimum counts divided by the sum of the maximum counts. A pair
    with similarity `s` shares no band with probability `(1 - s^band_rows)^bands`. With the defaults, that is 3 in a
    million at the threshold and under one in a trillion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "need a threshold above 0 and at most 1, and positive sizes"
            )

    def sketch(self, text: Column) -> Column:
        """Return a struct of the text's `weight` (its shingle count) and its LSH `buckets`, one per band."""

        def compute_sketches(texts: pa.Array) -> pa.Array:
            shingle_sets = build_shingle_sets(texts, self.shingle_words)
            band_hashes = compute_band_hashes(
                compute_dart_signatures(
                    shingle_sets, self.bands * self.band_rows, self.seed
                ),
                self.bands,
            )
            buckets = pa.ListArray.from_arrays(
                np.arange(len(texts) + 1, dtype=np.int32) * self.bands,
                band_hashes.ravel(),
            )
            return pa.StructArray.from_arrays(
                [pa.array(shingle_sets.totals()), buckets], ["weight", "buckets"]
            )

        return_type = "struct<weight: bigint, buckets: array<bigint>>"
        return make_text_udf(
            compute_sketches, return_type, BATCH_BYTES // 4, _SIGNATURE_BYTES
        )(F.lower(text))

    def shingles(self, text: Column) -> Column:
        """Return an array of each distinct `shingle` in the text with its occurrence count, `times`."""

        def count_shingles(texts: pa.Array) -> pa.Array:
            shingle_sets = build_shingle_sets(texts, self.shingle_words)
            entries = pa.StructArray.from_arrays(
                [shingle_sets.elements.view(np.int64), shingle_sets.weights],
                ["shingle", "times"],
            )
            return pa.ListArray.from_arrays(
                shingle_sets.offsets.astype(np.int32), entries
            )

        return make_text_udf(
            count_shingles, "array<struct<shingle: bigint, times: bigint>>"
        )(F.lower(text))


def find_similar_edges(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each group's probes with its members by exact similarity and return edges between matching labels.

    `candidates` has `group`, `node`, `label` and `is_probe`; `texts` has the `weight` and `text` of each `node`.
    The edges (`a`, `b`) give the same connected components as the full set of similar pairs, with only about one
    edge per candidate. Large groups are split into tiles; a task holds a tile's probes in memory and streams its
    members.
    """
    cost = F.greatest("weight", F.lit(_LEAST_LOAD))
    candidates = candidates.join(texts, "node")

    def count_blocks(is_on_side: Column, block_size: int) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(is_on_side, cost)) / block_size), F.count_if(is_on_side)
        )

    is_probe = F.col("is_probe")
    block_counts = candidates.groupBy("group").agg(
        count_blocks(is_probe, _TILE_PROBES).alias("probe_blocks"),
        count_blocks(~is_probe, _TILE_MEMBERS).alias("member_blocks"),
    )
    candidates = lookup_join(
        candidates,
        block_counts.filter(F.least("probe_blocks", "member_blocks") > 0),
        ["group"],
        "inner",
    )
    for is_on_side, block_col in (
        (is_probe, "probe_block"),
        (~is_probe, "member_block"),
    ):
        num_blocks = F.col(f"{block_col}s")
        block_ids = F.when(
            is_on_side, F.array(F.pmod(F.xxhash64("node"), num_blocks))
        ).otherwise(F.sequence(F.lit(0), num_blocks - 1))
        candidates = candidates.withColumn(block_col, F.explode(block_ids))
    tiles = candidates.select(
        *_TILE_KEYS, "is_probe", "label", F.lower("text").alias("text")
    ).repartition(*_TILE_KEYS)
    sorted_tiles = tiles.sortWithinPartitions(*_TILE_KEYS, F.desc("is_probe"))
    return sorted_tiles.mapInArrow(
        partial(_compare_tiles, similarity), "a bigint, b bigint"
    )


def _compare_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            shingle_sets = (
                shingle_set
                for chunk in slice_by_bytes(batch["text"])
                for shingle_set in build_shingle_sets(chunk, similarity.shingle_words)
            )
            tile_keys = zip(*(batch[name].to_pylist() for name in _TILE_KEYS))
            yield from zip(
                tile_keys,
                batch["is_probe"].to_pylist(),
                batch["label"].to_pylist(),
                shingle_sets,
            )

    def to_record_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["a", "b"]
        )

    edges, indexed_tile, probe_index = [], None, None
    for (tile, is_probe), rows in groupby(iter_rows(), itemgetter(0, 1)):
        if is_probe:
            indexed_tile = tile
            probe_index = _ProbeIndex(
                [(label, *shingles) for _, _, label, shingles in rows]
            )
        elif tile == indexed_tile:
            for _, _, label, shingles in rows:
                edges += probe_index.link(label, *shingles, similarity.threshold)
        if len(edges) >= _EDGES_PER_BATCH:
            yield to_record_batch(edges)
            edges = []
    yield to_record_batch(edges)


class _ProbeIndex:
    """An inverted index of a tile's probes, each given as a (label, elements, weights) tuple."""

    def __init__(self, probes: list[tuple[int, np.ndarray, np.ndarray]]):
        labels, elements, weights = zip(*probes)
        self._labels = np.array(labels)
        self._totals = np.array([probe_weights.sum() for probe_weights in weights])
        sort_order = np.argsort(np.concatenate(elements), kind="stable")
        self._elements = np.concatenate(elements)[sort_order]
        self._weights = np.concatenate(weights)[sort_order]
        self._owners = np.repeat(np.arange(len(labels)), list(map(len, elements)))[
            sort_order
        ]

    def link(
        self, label: int, elements: np.ndarray, weights: np.ndarray, threshold: float
    ) -> list[tuple[int, int]]:
        """Return an edge to each other label among the similar probes, and merge the now-connected probes' labels."""
        posting_starts = np.searchsorted(self._elements, elements)
        query_indices, posting_offsets = expand_counts(
            np.searchsorted(self._elements, elements, "right") - posting_starts
        )
        posting_indices = posting_starts[query_indices] + posting_offsets
        intersection = np.bincount(
            self._owners[posting_indices],
            np.minimum(weights[query_indices], self._weights[posting_indices]),
            len(self._labels),
        )
        is_similar = (
            intersection / (self._totals + weights.sum() - intersection) >= threshold
        )
        matched_labels = set(self._labels[is_similar].tolist())
        self._labels[is_similar] = min(matched_labels, default=label)
        return [
            (probe_label, label)
            for probe_label in matched_labels
            if probe_label != label
        ]
