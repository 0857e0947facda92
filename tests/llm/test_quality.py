"""Test the line CRF against brute force, text statistics against a Python reference, and held-out predictions."""

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.crf import ChainModel, negative_log_likelihood
from millrace.llm.frames import read_table
from millrace.llm.line_features import Lines
from millrace.llm.quality import fit_line_model, evaluate_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import get_data_folder, get_physical_plan, collect_sorted_rows

OFFSETS = np.array([0, 1, 1, 7, 10])
TEXTS = st.lists(st.sampled_from(["a ", "a a a ", "é ", "\n", "#", "\r", "\xa0"])).map(
    "".join
)


@pytest.fixture(scope="module")
def model(spark) -> ChainModel:
    return queries.fit_corpus_line_model(spark, get_data_folder("sf0.01"))


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def score_all_label_sequences(
    parameters: np.ndarray, features: np.ndarray
) -> dict[tuple, float]:
    transitions = parameters[-4:].reshape(2, 2)
    return {
        labels: features @ parameters[:-4] @ labels
        + sum(transitions[label_pair] for label_pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_label_sequence(seed):
    rng = np.random.default_rng(seed)
    parameters = rng.normal(size=7)
    features = rng.normal(size=(10, 3))
    chain_scores = [
        score_all_label_sequences(parameters, features[start:stop])
        for start, stop in pairwise(OFFSETS)
    ]
    decoded = ChainModel(
        tuple(parameters[:3]), tuple(parameters[3:].reshape(2, 2))
    ).decode(features, OFFSETS)
    assert decoded.tolist() == [
        label for scores in chain_scores for label in max(scores, key=scores.get)
    ]


def test_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=7)
    features = rng.normal(size=(10, 3))
    labels = rng.integers(2, size=10)

    def compute_brute_force_loss(weights: np.ndarray) -> float:
        chains = [
            (
                score_all_label_sequences(weights, features[start:stop]),
                tuple(labels[start:stop]),
            )
            for start, stop in pairwise(OFFSETS)
        ]
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[true_labels]
            for scores, true_labels in chains
        )

    loss, gradient = negative_log_likelihood(
        parameters, features, labels, np.unique(OFFSETS)
    )
    numerical_gradient = [
        (compute_brute_force_loss(parameters + delta) - loss) / 1e-6
        for delta in 1e-6 * np.eye(7)
    ]
    assert loss == pytest.approx(compute_brute_force_loss(parameters))
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


@given(st.lists(st.none() | TEXTS, min_size=1))
@settings(max_examples=500, deadline=None)
def test_batch_counts_match_python_reference(texts):
    lines = Lines.measure(pa.array(texts, pa.string()))
    count_names = (
        "words",
        "chars",
        "symbols",
        "repeats_earlier_line",
        "repeated_words",
    )
    assert list(
        zip(*(lines.per_text(lines.counts[name]) for name in count_names))
    ) == list(map(plain_counts, texts))
    assert np.isfinite(lines.features()).all()


def test_counts_and_base_rules_match_reference_on_sample_data(spark):
    folder = get_data_folder("sf0.001")
    texts = dict(
        collect_sorted_rows(read_table(spark, folder, "documents"), "doc_id", "text")
    )
    quality_rows = collect_sorted_rows(
        queries.document_quality(spark, folder).drop(
            "content_share", "boilerplate_lines"
        )
    )
    assert len(quality_rows) == len(texts)
    for doc_id, *counts, base_failed, kept in quality_rows:
        assert tuple(counts) == plain_counts(texts[doc_id])
        assert base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (base_failed and kept)


def test_held_out_predictions_match_labels(spark, model):
    folder = get_data_folder("sf0.1")
    train_df = read_table(spark, get_data_folder("sf0.01"), "documents")
    held_out_df = read_table(spark, folder, "documents").join(train_df, "text", "anti")
    scored_df = evaluate_quality(
        held_out_df.join(read_table(spark, folder, "labels"), "doc_id"), model
    ).filter("NOT base_failed")
    keep_rate_by_label = dict(
        collect_sorted_rows(
            scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert keep_rate_by_label[1] > 0.995 and keep_rate_by_label[0] < 0.03


def test_content_share_determines_whether_document_is_kept(spark, model):
    # Deliberately corrupted lines.
    noisy_lines = [generate_text(seed, 30).replace(" ", "### ") for seed in range(3)]
    texts = [
        f"{generate_text(7, 150)}\n\n{noisy_lines[0]}\n{generate_text(8, 150)}",
        "\n".join([generate_text(9, 60), *noisy_lines]),
        *EDGE_CASE_TEXTS[:5],
    ]
    scored_df = evaluate_quality(make_documents_df(spark, texts), model)
    predictions = collect_sorted_rows(scored_df, "doc_id", "boilerplate_lines", "kept")
    assert predictions[:3] == [(0, [2], True), (1, [1, 2, 3], False), (2, [], False)]
    assert scored_df.filter("kept").count() == 1
    assert "Exchange" not in get_physical_plan(scored_df)


def test_classifies_all_lines_as_content_without_usable_labels(spark):
    docs = make_documents_df(spark, [generate_text(1, 20), None])
    labels_df = spark.createDataFrame(
        [(0, None), (1, 0), (None, 1), (5, 0)], "doc_id bigint, quality int"
    )
    scored_df = evaluate_quality(docs, fit_line_model(docs, labels_df))
    assert collect_sorted_rows(scored_df, "content_share", "kept") == [
        (0, False),
        (1, True),
    ]
