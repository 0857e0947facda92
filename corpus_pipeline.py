"""Prepare training batches from raw documents: quality filtering, exact dedup, near dedup and packing.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the corpus tables. All but the
last return the retained documents unchanged, with all input columns regardless of their names. Null text is treated
as empty, both dedup stages keep one copy of a repeated row, ties are broken by the smallest id, and empty input
produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.exact_dedup import drop_exact_duplicates
from millrace.llm.frames import read_table
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.llm.packing import pack_batches
from millrace.llm.quality import drop_low_quality
from millrace.llm.queries import CONTEXT_TOKENS, TOKENIZER_FILE, fit_corpus_line_model
from millrace.llm.token_counts import count_tokens
from millrace.session import build_session
from millrace.sinks.tables import publish_table
from millrace.storage import create_scratch_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive or mostly boilerplate documents, using a line model trained on the corpus labels."""
    return drop_low_quality(docs, fit_corpus_line_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a similarity threshold of 0.8 on five-word shingles."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of the remaining documents into batches, returning one row per sequence."""
    return pack_batches(count_tokens(docs, TOKENIZER_FILE), max_length=CONTEXT_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written to shared Parquet and read back by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    results_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            docs = publish_table(stage(spark, docs, sf_dir), results_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the table of batches")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
