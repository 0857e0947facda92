"""Tests that token counts and SentencePiece ids match the reference libraries."""

import hashlib
import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.llm.batches import slice_by_bytes
from millrace.llm.pieces import (
    BacktrackingEncoder,
    SentencePieceCodec,
    SentencePieceModel,
    parse_model_spec,
    merge,
)
from millrace.llm.token_counts import TokenCounter, is_safe_to_split
from millrace.llm.vocabularies import read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    load_sample_texts,
    get_tokenizer_path,
    write_corpus,
)
from tests.support import get_physical_plan, collect_sorted_rows

FRAGMENTS = [*"ab 1'.,_|\n\t\r▁é́  　\x85\x1cΣ日🙂", "  ", "the", "'s", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=40).map(
        "".join
    ),
    min_size=1,
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model() -> SentencePieceModel:
    return SentencePieceModel(
        parse_model_spec(read_vocabulary(queries.SENTENCEPIECE_MODEL_FILE))
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["a" * 4, None, "b" * 6, "c" * 25, "d", "é" * 5])
    assert [len(batch) for batch in slice_by_bytes(texts, 10)] == [3, 1, 1, 1]


def test_document_token_counts_match_reference(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *load_sample_texts(), generate_text(1, 200_000)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    result = queries.document_token_counts(spark, write_corpus(tmp_path, texts))
    assert result.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert collect_sorted_rows(result) == [
        (n, len((texts[n] or "").encode()), c, c > 2048) for n, c in enumerate(counts)
    ]
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_splitting_text_preserves_token_counts(name):
    tokenizer_json = read_vocabulary(name).decode()
    counter = TokenCounter(tokenizer_json, batch_bytes=16)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert is_safe_to_split(json.loads(tokenizer_json))

    @given(TEXTS)
    @settings(max_examples=300, deadline=None)
    def assert_counts_match(texts):
        expected = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]
        assert counter.count(pa.array(texts)).to_pylist() == expected

    assert_counts_match()


def test_text_is_not_split_unless_known_to_be_safe():
    config = json.loads(read_vocabulary("byte_bpe_50k.json"))
    config["normalizer"] = {"type": "Prepend", "prepend": "start "}
    expected = len(Tokenizer.from_str(json.dumps(config)).encode("some words here"))
    config["truncation"] = {
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
        "direction": "Right",
    }
    assert TokenCounter(json.dumps(config), 4).count(
        pa.array(["some words here"])
    ).to_pylist() == [expected]


def test_document_round_trips_match_reference(spark, tmp_path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *load_sample_texts(),
        generate_text(2, 100_000),
        generate_text(3, 20_000).replace(" ", ""),
    ]
    encoded = [library.encode(text or "", add_eos=True) for text in texts]
    assert collect_sorted_rows(
        queries.piece_round_trips(spark, write_corpus(tmp_path, texts))
    ) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in enumerate(encoded)
    ]


def test_encode_and_decode_as_separate_columns(spark, library):
    codec = SentencePieceCodec(
        spark,
        get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE),
        add_begin=True,
        add_end=False,
    )
    df = make_documents_df(spark, EDGE_CASE_TEXTS).withColumn(
        "ids", codec.encode(F.col("text"))
    )
    df = df.withColumn("again", codec.decode(F.when(F.col("doc_id") > 0, F.col("ids"))))
    encoded = [library.encode(text or "", add_bos=True) for text in EDGE_CASE_TEXTS]
    assert collect_sorted_rows(df, "doc_id", "ids", "again") == [
        (n, ids, library.decode(ids)) for n, ids in enumerate(encoded)
    ]


@given(texts=TEXTS)
@settings(max_examples=300, deadline=None)
def test_encode_matches_reference_for_arbitrary_text(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == [
        library.encode(text, add_eos=True) for text in texts
    ]


def test_encode_matches_reference_for_space_runs_with_tied_scores(model, library):
    texts = [
        f"a{' ' * length}{suffix}" for length in range(80) for suffix in ("", "b", "日")
    ]
    assert model.encode(pa.array(texts)).to_pylist() == [
        library.encode(text, add_eos=True) for text in texts
    ]


def test_decode_matches_reference_for_random_ids(model, library):
    rng = random.Random(1)
    ids = [
        0,
        1,
        2,
        259,
        264,
        28705,
        5000,
        *(3 + byte for byte in " ?é▁🙂�".encode() + b"\xed\xa0\xc0\xff\x00"),
    ]
    id_lists = [rng.choices(ids, k=rng.randrange(8)) for _ in range(5000)]
    assert model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]
    assert (
        model.decode(pa.array([[99_999], [None]], pa.list_(pa.int32()))).to_pylist()
        == [library.decode([0])] * 2
    )


@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=5), st.integers(0, 5), min_size=1
    ),
    st.text("abc", min_size=1),
)
@settings(max_examples=500, deadline=None)
def test_backtracking_matches_bpe_merge_for_arbitrary_scores(scores, word):
    assert BacktrackingEncoder(scores).split(word) == merge(word, scores)


def test_rejects_non_bpe_models():
    model_proto = ModelProto.FromString(
        read_vocabulary(queries.SENTENCEPIECE_MODEL_FILE)
    )
    model_proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    with pytest.raises(ValueError, match="merge type"):
        parse_model_spec(model_proto.SerializeToString())
