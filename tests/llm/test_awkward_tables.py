"""Test every operator and stage with empty tables, nulls, duplicate rows, a very long text and column name collisions."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm.exact_dedup import mark_exact_copies
from millrace.llm.licenses import scan_licenses
from millrace.llm.line_dedup import drop_site_boilerplate
from millrace.llm.near_dedup import mark_near_copies
from millrace.llm.packing import pack_batches
from millrace.llm.pieces import SentencePieceCodec
from millrace.llm.quality import fit_line_model, evaluate_quality
from millrace.llm.queries import SENTENCEPIECE_MODEL_FILE, TOKENIZER_FILE, URL_RULES
from millrace.llm.sharding import assign_shards
from millrace.llm.token_counts import count_tokens
from millrace.llm.url_filter import (
    extract_declared_aliases,
    apply_url_rules,
    create_rules_table,
)
from tests.llm.corpus import generate_text
from tests.support import get_data_folder, collect_sorted_rows

OPERATORS = {
    "near copies": mark_near_copies,
    "site boilerplate": lambda docs: drop_site_boilerplate(docs, host="url"),
    "quality": lambda docs: evaluate_quality(
        docs, fit_line_model(docs, docs, label="doc_id")
    ),
    "token counts": lambda docs: count_tokens(docs, TOKENIZER_FILE),
    "pieces": lambda docs: docs.withColumn(
        "ids",
        SentencePieceCodec(docs.sparkSession, SENTENCEPIECE_MODEL_FILE).round_trip(
            F.col("text")
        ),
    ),
    "shards": lambda docs: assign_shards(docs, 40, size=F.octet_length("text")),
    "urls": lambda docs: apply_url_rules(
        docs,
        create_rules_table(docs.sparkSession, URL_RULES),
        extract_declared_aliases(docs, html="text"),
    ),
    "licenses": scan_licenses,
    "exact copies": mark_exact_copies,
}
INTERNAL_COLUMN_NAMES = "id digest label node key size lines site found _word _salt _slice _carried_0".split()
OUTPUT_COLUMN_NAMES = "KEPT n_words shard rule n_tokens".split()


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    texts = [
        generate_text(1, 40),
        generate_text(1, 40),
        generate_text(2, 40),
        generate_text(3, 40),
        None,
        "",
        generate_text(4, 300_000),
    ]
    urls = ["http://a.net/es/", None, "", "b", "b", "b", "http://" + "c." * 5000]
    rows = zip([1, 1, 1, None, None, 4, 5], texts, urls)
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string, url string")
    extra_columns = {
        **dict.fromkeys(INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES, F.lit("mine")),
        "a.b c": F.create_map(F.lit(1), F.lit(2)),
    }
    folder = str(tmp_path_factory.mktemp("awkward") / "docs")
    df.withColumns(extra_columns).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_all_rows_and_columns(docs, name):
    result = OPERATORS[name](docs).toArrow()
    column_names = [column.lower() for column in result.column_names]
    assert column_names[: len(docs.columns)] == [
        column.lower() for column in docs.columns
    ] and len(set(column_names)) == len(column_names)
    assert sorted(result["doc_id"].fill_null(0).to_pylist()) == [0, 0, 1, 1, 1, 4, 5]
    for column in INTERNAL_COLUMN_NAMES:
        assert result[column].to_pylist() == ["mine"] * 7


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_input(docs, name):
    assert OPERATORS[name](docs.filter("doc_id < 0")).collect() == []
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_packing_preserves_duplicate_rows(docs):
    packed_df = pack_batches(docs, length="doc_id")
    assert collect_sorted_rows(packed_df, "batch_id", "slot") == [
        *((0, slot) for slot in range(5)),
        (1, 0),
        (2, 0),
    ]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [0, 1, 1, 1, 5]),
        ("exact_dedup", [0, 1, 1, 4, 5]),
        ("near_dedup", [0, 1, 1, 4, 5]),
    ],
)
def test_filter_stage_preserves_schema_and_keeps_expected_rows(spark, docs, name, kept):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, get_data_folder("sf0.001")
    )
    assert result_df.dtypes == docs.dtypes
    assert sorted(result_df.toArrow()["doc_id"].fill_null(0).to_pylist()) == kept


def test_packing_stage_computes_its_own_token_counts(spark, docs):
    packed_df = corpus_pipeline.packing(spark, docs, get_data_folder("sf0.001"))
    assert packed_df.filter("part = 0").count() == 7


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, docs, name, stage):
    assert (
        stage(spark, docs.filter("doc_id < 0"), get_data_folder("sf0.001")).collect()
        == []
    )
