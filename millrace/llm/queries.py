"""Queries that run each operator with its production settings on a full table of the corpus in `folder`.

The tables are `documents.parquet` (`doc_id`, `text`), `labels.parquet` (`doc_id`, `quality`) and `pages.parquet`
(`page_id`, `url`, `html`). A `.sql` file named after a query defines its expected result in DuckDB SQL.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.crf import ChainModel
from millrace.llm.exact_dedup import mark_exact_copies, without_white_space
from millrace.llm.frames import read_table, text_or_empty
from millrace.llm.licenses import distinct_labels, scan_licenses
from millrace.llm.line_dedup import drop_site_boilerplate
from millrace.llm.near_dedup import mark_near_copies
from millrace.llm.packing import pack_batches
from millrace.llm.pieces import SentencePieceCodec
from millrace.llm.quality import fit_line_model, evaluate_quality
from millrace.llm.sharding import assign_shards
from millrace.llm.token_counts import count_tokens
from millrace.llm.url_filter import (
    ALLOW,
    BLOCK,
    extract_declared_aliases,
    apply_url_rules,
    create_rules_table,
)
from millrace.llm.web import extract_host, extract_visible_text
from millrace.storage import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048

# Per-document overhead in a shard, on top of the text: an id and a length.
RECORD_BYTES = 16

# Each URL rule is a (verdict, host, path) tuple.
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains the document."""
    return mark_near_copies(_read_documents(spark, folder)).drop("text")


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's text without lines that appear on over 1% of its host's pages and on at least three."""
    pages = read_table(spark, folder, "pages")
    page_texts = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_visible_text(F.col("html")).alias("text"),
    )
    return drop_site_boilerplate(materialize(page_texts)).drop("text")


def fit_corpus_line_model(spark: SparkSession, folder: str) -> ChainModel:
    """Train the line classifier on the corpus's labelled documents."""
    return fit_line_model(
        _read_documents(spark, folder), read_table(spark, folder, "labels")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, boilerplate lines and quality filter result."""
    evaluated_df = evaluate_quality(
        _read_documents(spark, folder), fit_corpus_line_model(spark, folder)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "content_share",
        "boilerplate_lines"
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer: str = TOKENIZER_FILE
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    docs = _read_documents(spark, folder).withColumn(
        "n_bytes", F.octet_length(text_or_empty("text")).cast("bigint")
    )
    return (
        count_tokens(docs, tokenizer)
        .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
        .drop("text")
    )


def training_batches(
    spark: SparkSession, folder: str, tokenizer: str = TOKENIZER_FILE
) -> DataFrame:
    """Split documents into context-length chunks and return the batch and slot assigned to each chunk."""
    return pack_batches(
        count_tokens(_read_documents(spark, folder), tokenizer),
        max_length=CONTEXT_TOKENS,
    )


def piece_round_trips(
    spark: SparkSession, folder: str, model: str = SENTENCEPIECE_MODEL_FILE
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    round_trip_df = _read_documents(spark, folder).withColumn(
        "trip", SentencePieceCodec(spark, model).round_trip(F.col("text"))
    )
    return round_trip_df.select(
        "doc_id",
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Return a manifest of shards of nearly equal byte size, in which identical texts are adjacent.

    `law` names the balancing criterion. `grown_shard` is reserved for a document's shard after adding one more
    shard; it is null because balancing by bytes gives no guarantee about resharding.
    """
    text = text_or_empty("text")
    size = F.octet_length(text).cast("bigint") + RECORD_BYTES
    return assign_shards(
        _read_documents(spark, folder), shards, size=size, key=F.xxhash64(text)
    ).select(
        "doc_id",
        size.alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Return each page's verdict under `URL_RULES`, using page-declared aliases and optional crawl `redirects`."""
    aliases = extract_declared_aliases(pages)
    if redirects is not None:
        aliases = aliases.union(redirects.select("source", "target"))
    return apply_url_rules(
        pages.select("page_id", "url"),
        create_rules_table(pages.sparkSession, URL_RULES),
        aliases,
    ).drop("url")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's key-phrase matches (the base columns), all labels and matched word fraction (`score`)."""
    phrase_matches = F.filter("matches", lambda match: match["is_phrase"])
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("bigint").alias("n_base"),
        F.array_min(phrase_matches["start"]).alias("first_word"),
        F.array_max(phrase_matches["start"]).alias("last_word"),
        F.array_join(distinct_labels(phrase_matches), ",").alias("base_labels"),
        F.array_join(distinct_labels(F.col("matches")), ",").alias("labels"),
        F.col("matched_share").alias("score"),
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and a digest for cross-corpus matching."""
    marked_df = mark_exact_copies(_read_documents(spark, folder))
    return marked_df.withColumn(
        "text_sha256", F.sha2(without_white_space(text_or_empty("text")), 256)
    ).drop("text")
