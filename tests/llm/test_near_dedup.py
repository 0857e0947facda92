"""Tests for DartMinHash signatures and for near-duplicate clustering against a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from millrace.llm import queries, similarity
from millrace.llm.batches import counts_to_offsets
from millrace.llm.darts import WeightedSets, compute_dart_signatures
from millrace.llm.near_dedup import drop_near_duplicates, mark_near_copies
from millrace.llm.sieve import BLOOM_FILTER_WORDS
from millrace.llm.similarity import SimilarityConfig
from millrace.session import default_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    load_sample_texts,
    count_text_shuffles,
    write_corpus,
)
from tests.support import collect_sorted_rows


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    def count_shingles(text: str | None) -> Counter:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    shingle_counts, labels = list(map(count_shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_counts), 2):
        intersection = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if intersection and 5 * intersection >= 4 * (
            left.total() + right.total() - intersection
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_weighted_sets(*sets: dict[int, float]) -> WeightedSets:
    elements = np.array(
        [element * 7919 for weighted_set in sets for element in weighted_set], np.uint64
    )
    weights = np.array(
        [weight for weighted_set in sets for weight in weighted_set.values()]
    )
    return WeightedSets(elements, weights, counts_to_offsets(list(map(len, sets))))


@pytest.mark.parametrize(
    "elements, heaviest", [(1, 9), (6, 0.9), (40, 1000), (30_000, 3)]
)
def test_signature_collision_rate_approximates_weighted_jaccard_similarity(
    elements, heaviest
):
    rng = random.Random(elements)
    left, right = (
        {element: rng.uniform(0.1, heaviest) for element in range(elements)}
        for _ in range(2)
    )
    expected = sum(map(min, left.values(), right.values())) / sum(
        map(max, left.values(), right.values())
    )
    signatures = compute_dart_signatures(make_weighted_sets(left, right), 8192)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.02)


def test_signatures_are_fully_populated_and_independent_of_batching():
    sets = [
        dict.fromkeys(range(start, 2 * start + 1), 1 + start % 3) for start in range(60)
    ]
    batch_signatures = compute_dart_signatures(make_weighted_sets(*sets), 64)
    assert batch_signatures.all()
    assert (
        batch_signatures
        == np.vstack(
            [
                compute_dart_signatures(make_weighted_sets(weighted_set), 64)
                for weighted_set in sets
            ]
        )
    ).all()


def test_clusters_match_brute_force_on_samples_and_edge_cases(spark, tmp_path):
    texts = [
        *load_sample_texts(),
        *EDGE_CASE_TEXTS,
        "WORD",
        "spam " * 100,
        "spam " * 90,
        "spam " * 30,
    ]
    assert collect_sorted_rows(
        queries.near_duplicate_classes(spark, write_corpus(tmp_path, texts))
    ) == brute_force_clusters(texts)


def test_clusters_match_brute_force_with_large_lsh_buckets(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_TILE_PROBES", 8 * 2**10)
    monkeypatch.setattr(similarity, "_TILE_MEMBERS", 16 * 2**10)
    passage = generate_text(0, 150)
    variants = [apply_random_edits(passage, 1 + seed % 5, seed) for seed in range(120)]
    edited_variants = [
        apply_random_edits(variant, 2, 1000 + seed)
        for seed, variant in enumerate(variants[::3])
    ]
    partial_overlaps = [
        f"{passage} {generate_text(seed, 100)}" for seed in range(1, 40)
    ]
    at_threshold = [
        " ".join(generate_text(99, 60).split()[:num_words])
        for num_words in (54, 44, 35)
    ]
    texts = [*variants, *edited_variants, *partial_overlaps, *at_threshold]
    # With one row per band, nearly all texts land in the same LSH buckets, so few edges involve a bucket's hub.
    marked_df = mark_near_copies(
        make_documents_df(spark, texts), SimilarityConfig(bands=10, band_rows=1)
    )
    assert collect_sorted_rows(marked_df.drop("text")) == brute_force_clusters(texts)


def test_keeps_one_document_per_cluster_without_broadcasts(spark, no_broadcasts):
    original = generate_text(5, 300)
    texts = [
        generate_text(6, 50),
        *[original] * 300,
        *(apply_random_edits(original, 1, seed) for seed in range(200)),
        generate_text(7, 50),
    ]
    docs = make_documents_df(spark, texts)
    with default_settings(spark, {BLOOM_FILTER_WORDS.setting: "1"}):
        deduped_df = drop_near_duplicates(docs.union(docs))
    assert count_text_shuffles(deduped_df) == 1
    assert collect_sorted_rows(deduped_df) == [
        (doc_id, texts[doc_id]) for doc_id in (0, 1, 501)
    ]
