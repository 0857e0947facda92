"""Weighted word shingles and their DartMinHash signatures (Christiani, "DartMinHash", 2020).

Each element has its own plane with a weight axis and a rank axis. Points ("darts") are generated on it
deterministically from hashes, as a Poisson process with one dart per unit area. A dart hits a set if it lies below
the set's weight for that element. Each dart is hashed to one signature coordinate, which keeps the hit with the
lowest rank. Two sets therefore agree in a coordinate with a probability equal to their weighted Jaccard similarity.
Only low-rank darts are generated, so `k` coordinates for `n` elements cost about `n + k log k` steps instead of
`n * k`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from millrace.llm.batches import (
    Words,
    get_bytes_and_offsets,
    expand_counts,
    counts_to_offsets,
)

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# Inverse CDF table that maps 16 random bits to a Poisson(1) sample: the number of darts in a unit area.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


@dataclass(frozen=True)
class WeightedSets:
    """Non-empty sets of sorted 64-bit elements with positive weights; set `i` starts at `offsets[i]`."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, stop in pairwise(self.offsets):
            yield self.elements[start:stop], self.weights[start:stop]

    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.offsets[:-1])


def build_shingle_sets(texts: pa.Array, width: int) -> WeightedSets:
    """Return the hashed shingles of `width` words for each text, weighted by frequency.

    A text with fewer than `width` words, including an empty one, is padded to a single shingle.
    """
    words = Words.split(*get_bytes_and_offsets(texts))
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[encoded.indices.to_numpy()]

    counts = np.diff(words.offsets)
    pad_lengths = np.maximum(width - counts, 0)
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], pad_lengths), 0)
    ngram_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        ngram_hashes = _mix_bits(
            ngram_hashes + padded[position : position + len(ngram_hashes)]
        )

    counts = counts + pad_lengths - width + 1
    offsets = counts_to_offsets(counts)
    shingles = ngram_hashes[
        np.arange(offsets[-1]) + (width - 1) * np.repeat(np.arange(len(counts)), counts)
    ]
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return WeightedSets(
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def compute_dart_signatures(sets: WeightedSets, size: int, seed: int = 0) -> np.ndarray:
    """Return one signature per set, holding the hash of the lowest-rank hit in each of `size` coordinates."""
    total_weights = sets.totals()
    min_ranks = np.full(len(total_weights) * size, np.inf)
    signatures = np.zeros(len(min_ranks), np.uint64)

    # Region r of an element covers weights from 2^r - 1 up to 2^(r+1) - 1, so even a large weight needs few regions.
    element_ids, levels = expand_counts(np.frexp(np.ceil(sets.weights))[1])
    set_ids = np.repeat(np.arange(len(total_weights)), np.diff(sets.offsets))[
        element_ids
    ]
    region_keys = _draw_random(sets.elements[element_ids] ^ np.uint64(seed), levels)
    heights = np.ldexp(1.0, levels)
    coverage = (sets.weights[element_ids] + 1 - heights) / heights

    active_regions = np.arange(len(region_keys))
    target_hits = size * (math.log(size) + 2)
    while len(active_regions):
        # Each region is split along the rank axis into cells of unit area. Its rank limit is measured in cells.
        rank_limits = target_hits / total_weights[set_ids] * heights
        region_ids, cell_positions = expand_counts(
            np.ceil(rank_limits[active_regions]).astype(np.int64)
        )
        region_ids = active_regions[region_ids]
        cell_keys = _draw_random(region_keys[region_ids], cell_positions)
        cell_ids, dart_indices = expand_counts(
            _POISSON_LOOKUP[cell_keys >> np.uint64(48)]
        )
        darts = _draw_random(cell_keys[cell_ids], dart_indices)
        region_ids = region_ids[cell_ids]

        weight_positions, rank_positions = (
            darts.view(np.uint32).reshape(-1, 2) / 2**32
        ).T
        rank_positions += cell_positions[cell_ids]
        hits = np.flatnonzero(
            (rank_positions < rank_limits[region_ids])
            & (weight_positions < coverage[region_ids])
        )
        darts, region_ids = darts[hits], region_ids[hits]
        ranks = rank_positions[hits] / heights[region_ids]
        coordinates = set_ids[region_ids] * size + (
            _mix_bits(darts) % np.uint64(size)
        ).view(np.int64)
        np.minimum.at(min_ranks, coordinates, ranks)
        min_rank_hits = np.flatnonzero(ranks == min_ranks[coordinates])
        signatures[coordinates[min_rank_hits]] = darts[min_rank_hits]

        is_incomplete = np.isinf(min_ranks).reshape(-1, size).any(axis=1)
        active_regions = np.flatnonzero(is_incomplete[set_ids])
        target_hits = 2 * target_hits
    return signatures.reshape(-1, size)


def compute_band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return one signed 64-bit hash per signature and LSH band.

    Each dart maps to a single coordinate, so different bands are distinguishable without hashing the band index.
    """
    hashes = np.zeros((len(signatures), bands), np.uint64)
    for row in np.moveaxis(signatures.reshape(len(signatures), bands, -1), 2, 0):
        hashes = _mix_bits(hashes + row)
    return hashes.view(np.int64)


def _draw_random(keys: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the value at the given index of the SplitMix64 sequence seeded by each key."""
    return _mix_bits(keys + (indices + 1).view(np.uint64) * _STEP)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MIX
    return values ^ (values >> np.uint64(31))
