"""Tests for exact deduplication."""

from millrace.llm import queries
from millrace.llm.exact_dedup import (
    _split_duplicate_candidates,
    drop_exact_duplicates,
    mark_exact_copies,
    without_white_space,
)
from millrace.llm.sieve import BLOOM_FILTER_WORDS
from millrace.session import default_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    count_text_shuffles,
    write_corpus,
)
from tests.support import assert_matches_sql, get_data_folder, collect_sorted_rows


def test_sample_data_matches_sql(spark):
    folder = get_data_folder("sf0.01")
    assert_matches_sql(
        queries.exact_copy_groups(spark, folder), queries.exact_copy_groups, folder
    )


def test_matches_sql_with_hot_key_and_saturated_bloom_filter(
    spark, tmp_path, no_broadcasts
):
    folder = write_corpus(
        tmp_path,
        [
            *EDGE_CASE_TEXTS * 2,
            *["the same"] * 500,
            *(generate_text(seed, seed) for seed in range(200)),
        ],
    )
    with default_settings(spark, {BLOOM_FILTER_WORDS.setting: "1"}):
        assert_matches_sql(
            queries.exact_copy_groups(spark, folder), queries.exact_copy_groups, folder
        )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    marked_df = mark_exact_copies(
        make_documents_df(spark, ["ab", "a b", "a\tb", "a b", "AB", None, "\n"])
    )
    assert collect_sorted_rows(marked_df, "doc_id", "keep_id", "group_size") == [
        (0, 1, 3),
        (1, 1, 3),
        (2, 1, 3),
        (3, 3, 1),
        (4, 4, 1),
        (5, 6, 2),
        (6, 6, 2),
    ]


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    prefix = "x" * 300
    docs = make_documents_df(
        spark, [prefix + "a", prefix + "b", prefix + "a", prefix + "ab", "y" * 301]
    )
    unique_df, candidates_df = _split_duplicate_candidates(
        docs, "doc_id", "text", without_white_space
    )
    assert collect_sorted_rows(unique_df, "id") == [(3,), (4,)]
    digests = dict(collect_sorted_rows(candidates_df, "precedence.id", "digest"))
    assert list(digests) == [0, 1, 2] and digests[0] == digests[2] != digests[1]


def test_keeps_one_row_per_text_with_duplicate_rows_and_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert collect_sorted_rows(drop_exact_duplicates(docs)) == [
        (None, "c"),
        (1, "a"),
        (1, "b"),
    ]


def test_deduplicating_hot_key_shuffles_text_once(spark, no_broadcasts):
    deduped_df = drop_exact_duplicates(
        make_documents_df(spark, ["other", *["the same"] * 500, "the  same"])
    )
    assert count_text_shuffles(deduped_df) == 1
    assert collect_sorted_rows(deduped_df) == [(0, "other"), (501, "the  same")]
