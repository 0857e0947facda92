"""End-to-end pipeline test on a synthetic corpus with injected low-quality documents and duplicates."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import generate_text, write_corpus
from tests.support import collect_sorted_rows


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = [
        f"{generate_text(seed, 100)}\n{generate_text(1000 + seed, 20 * seed)}"
        for seed in range(1, 61)
    ]
    low_quality_texts = [
        generate_text(seed, 80).replace(" ", "$$$ ") for seed in range(100, 130)
    ]
    short_or_repetitive = [None, "Too short.", "again and again " * 50]
    whitespace_variant = clean_texts[0].replace("th", "t h")
    near_duplicate = clean_texts[1].replace(" ", " changed ", 1)
    texts = [
        *clean_texts,
        *low_quality_texts,
        *short_or_repetitive,
        clean_texts[2],
        near_duplicate,
        whitespace_variant,
    ]
    labeled_ids = range(0, 90, 2)
    labels = pa.table(
        {"doc_id": labeled_ids, "quality": [int(doc_id < 60) for doc_id in labeled_ids]}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    batches_df = corpus_pipeline.run(spark, write_corpus(tmp_path, texts))
    assert collect_sorted_rows(batches_df.filter("part = 0"), "doc_id") == [
        (doc_id,) for doc_id in [*range(1, 60), len(texts) - 1]
    ]
