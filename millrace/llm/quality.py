"""Document quality filtering that labels lines as content or boilerplate with a conditional random field (CRF)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import counts_to_offsets, make_text_udf
from millrace.llm.crf import ChainModel
from millrace.llm.frames import carry, column, restore_columns, text_or_empty
from millrace.llm.line_features import FEATURE_NAMES, Lines
from millrace.storage import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_CHAIN_LINES = 64
_MAX_TEMPLATE_SHARE = 1 / 3

# Maps each document-level output column to the per-line count that it sums.
_TOTAL_COLUMN_MAP = {
    "n_words": "words",
    "word_chars": "chars",
    "n_symbols": "symbols",
    "n_dup_lines": "repeats_earlier_line",
    "n_repeat_words": "repeated_words",
}
_METRIC_TYPES = {
    **dict.fromkeys(_TOTAL_COLUMN_MAP, "bigint"),
    "content_share": "double",
    "boilerplate_lines": "array<bigint>",
}


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_size: int = 4000,
    template_texts: int = 5,
) -> ChainModel:
    """Train a line classifier on documents whose `label` in `labels` is 1 (good) or 0 (bad).

    Line labels are derived by weak supervision. Every line of a bad document is boilerplate, as is any line that
    appears in at least `template_texts` distinct sampled texts, unless such lines make up a large share of a good
    document. All other lines are content.

    Training uses a deterministic random sample of at most `sample_size` labelled documents. These are split into
    chains of up to `MAX_CHAIN_LINES` lines, and features for at most `sample_size` chains are collected to the
    driver. Null labels are ignored, and conflicting labels resolve to the minimum. If there are no usable labels,
    the model classifies every line as content.
    """
    valid_labels = labels.select(
        column(doc_id).alias("id"), column(label).cast("int").alias("good")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.min("good").alias("good"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_size)
    )
    sample = docs.select(
        column(doc_id).alias("id"), text_or_empty(text).alias("text")
    ).join(F.broadcast(sampled_labels), "id")
    sample = sample.groupBy("text").agg(F.min("good").alias("good"))

    non_blank_lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    features_df = sample.select(
        "good",
        F.xxhash64("text").alias("source"),
        F.transform(non_blank_lines, lambda line: F.xxhash64(line)).alias("lines"),
        make_text_udf(_extract_line_features, "array<array<double>>")(
            F.col("text")
        ).alias("features"),
    )
    chains = materialize(features_df).filter(F.size("lines") > 0)
    chains = chains.withColumn(
        "start",
        F.explode(F.sequence(F.lit(1), F.size("lines"), F.lit(MAX_CHAIN_LINES))),
    )
    chains = chains.withColumns(
        {
            name: F.slice(name, F.col("start"), MAX_CHAIN_LINES)
            for name in ("lines", "features")
        }
    )
    table = chains.orderBy(F.xxhash64("source", "start")).limit(sample_size).toArrow()

    line_hashes, features = (
        table[name].combine_chunks() for name in ("lines", "features")
    )
    chain_lengths = line_hashes.value_lengths().to_numpy()
    doc_labels, doc_hashes = (
        np.repeat(table[name].to_numpy(), chain_lengths) for name in ("good", "source")
    )
    line_ids = np.unique(line_hashes.flatten().to_numpy(), return_inverse=True)[1]
    doc_frequency = np.bincount(
        np.unique(np.column_stack([line_ids, doc_hashes]), axis=0)[:, 0]
    )
    feature_matrix = (
        features.flatten(recursive=True).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    is_template = doc_frequency[line_ids] >= template_texts
    doc_indices = np.unique(doc_hashes, return_inverse=True)[1]
    template_share = np.bincount(
        doc_indices,
        is_template * feature_matrix[:, FEATURE_NAMES.index("share_of_text")],
    )[doc_indices]
    is_boilerplate = (doc_labels == 0) | (
        is_template & (template_share < _MAX_TEMPLATE_SHARE)
    )
    return ChainModel.fit(
        feature_matrix, is_boilerplate, counts_to_offsets(chain_lengths)
    )


def evaluate_quality(
    docs: DataFrame,
    model: ChainModel,
    *,
    text: str = "text",
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add quality metrics, line labels and a `kept` flag to each document, without a shuffle.

    Words are split on ASCII whitespace and lines on `\\n`. The added columns are:

    * `n_words`, `word_chars` (characters in words) and `n_symbols` (any of `#*$%&|<>`);
    * `n_dup_lines`: non-blank lines that duplicate an earlier line;
    * `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text;
    * `base_failed`: fewer than `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT` percent of them repeated;
    * `boilerplate_lines`: zero-based indices of the lines `model` labels as boilerplate. Blank lines are not labelled;
    * `content_share`: the fraction of `word_chars` in non-boilerplate lines;
    * `kept`: not `base_failed`, and a content share of at least `min_content_share`.

    A null, empty or blank text has zero counts and a content share of 0, and is not kept.

    All input rows are returned, so empty input gives empty output. Added columns overwrite any with the same name.
    """
    evaluated_df = _apply_quality_rules(docs, model, text, min_content_share)
    return restore_columns(
        evaluated_df,
        docs,
        **{name: F.col(name) for name in (*_METRIC_TYPES, "base_failed", "kept")},
    )


def drop_low_quality(
    docs: DataFrame,
    model: ChainModel,
    *,
    text: str = "text",
    min_content_share: float = 0.5,
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with the input schema and text unchanged."""
    return restore_columns(
        _apply_quality_rules(docs, model, text, min_content_share).filter("kept"), docs
    )


def _apply_quality_rules(
    docs: DataFrame, model: ChainModel, text: str, min_content_share: float
) -> DataFrame:
    return_type = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in _METRIC_TYPES.items())}>"
    metrics = make_text_udf(lambda texts: _label_lines(texts, model), return_type)(
        column(text)
    )
    metrics_df = carry(docs, findings=metrics).select("*", "findings.*")
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("content_share") >= min_content_share),
        }
    )


def _extract_line_features(texts: pa.Array) -> pa.Array:
    lines = Lines.measure(texts)
    feature_vectors = pa.FixedSizeListArray.from_arrays(
        lines.features().ravel(), len(FEATURE_NAMES)
    ).cast(pa.list_(pa.float64()))
    return pa.ListArray.from_arrays(lines.offsets.astype(np.int32), feature_vectors)


def _label_lines(texts: pa.Array, model: ChainModel) -> pa.Array:
    lines = Lines.measure(texts)
    is_boilerplate = model.decode(lines.features(), lines.offsets)
    metrics = {
        name: lines.per_text(lines.counts[count_name])
        for name, count_name in _TOTAL_COLUMN_MAP.items()
    }
    content_chars = lines.per_text(lines.counts["chars"] * ~is_boilerplate)
    metrics["content_share"] = content_chars / np.maximum(metrics["word_chars"], 1)
    offsets = counts_to_offsets(lines.per_text(is_boilerplate)).astype(np.int32)
    metrics["boilerplate_lines"] = pa.ListArray.from_arrays(
        offsets, lines.numbers[is_boilerplate]
    )
    return pa.StructArray.from_arrays(
        [metrics[name] for name in _METRIC_TYPES], list(_METRIC_TYPES)
    )
