"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full-content hashes."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import WHITESPACE
from millrace.llm.frames import carry, column, restore_columns, text_or_empty
from millrace.llm.sieve import BloomFilter
from millrace.operators.ranking import first_row_per_key
from millrace.plans.joins import lookup_join
from millrace.storage import materialize

Normalizer = Callable[[Column], Column]

PREFIX_BYTES = 256


def without_white_space(text: Column) -> Column:
    """Remove ASCII whitespace from `text`. Literal replacements operate on bytes and are faster than a regex."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE.decode(), text
    )


def mark_exact_copies(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    normalize: Normalizer = without_white_space
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` for each group of texts that are equal after `normalize`.

    Each group keeps the text with the most characters, breaking ties by the smallest id. Null and empty texts
    are equal. Identical rows all count toward `group_size` and get the same `kept` value. Groups are counted by
    partial aggregation and joined back with `lookup_join`, so a skewed group is never collected in one task.

    Every input row is returned, so an empty table stays empty. Added columns replace any with the same name.
    """
    unique_docs, candidates = _split_duplicate_candidates(docs, doc_id, text, normalize)
    candidates = materialize(candidates)
    groups = candidates.groupBy("digest").agg(
        F.count("*").alias("size"), F.min("precedence").alias("first")
    )
    joined = lookup_join(candidates, groups, ["digest"])
    is_kept = F.col("precedence") == F.col("first")
    unique_docs = restore_columns(
        unique_docs,
        docs,
        keep_id=F.col("id"),
        group_size=F.lit(1).cast("bigint"),
        kept=F.lit(True),
    )
    return unique_docs.union(
        restore_columns(
            joined,
            docs,
            keep_id=F.col("first.id"),
            group_size=F.col("size"),
            kept=is_kept,
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    normalize: Normalizer = without_white_space
) -> DataFrame:
    """Return the rows that `mark_exact_copies` keeps, with their original columns. Identical rows are kept once.

    Texts are shuffled at most once, and each task shuffles only its top-ranked row per group.
    """
    unique_docs, candidates = _split_duplicate_candidates(docs, doc_id, text, normalize)
    return restore_columns(unique_docs, docs).union(
        restore_columns(first_row_per_key(candidates, ["digest"], "precedence"), docs)
    )


def _split_duplicate_candidates(
    docs: DataFrame, doc_id: str, text: str, normalize: Normalizer
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows proven unique by length and prefix hash, and duplicate candidates.

    Candidates get a `digest` and a `precedence` sort key that orders them within a group. Only candidates are
    hashed in full, and only their texts are ever shuffled.
    """
    rows = carry(docs, id=column(doc_id), text=text_or_empty(text))
    normalized_bytes = normalize(F.col("text")).cast("binary")
    length = F.octet_length(normalized_bytes)
    prefix_hash = F.xxhash64(F.substring(normalized_bytes, 1, PREFIX_BYTES))
    candidate_keys = materialize(
        rows.select("id", length.alias("length"), prefix_hash.alias("prefix"))
    )
    for join_keys in (["length"], ["length", "prefix"]):
        duplicate_keys = (
            candidate_keys.groupBy(*join_keys)
            .count()
            .filter(F.col("count") > 1)
            .select(*join_keys)
        )
        candidate_keys = lookup_join(candidate_keys, duplicate_keys, join_keys, "inner")

    candidates, unique_docs = BloomFilter(candidate_keys, F.col("id")).split(
        rows, F.col("id")
    )
    precedence = F.struct(
        (-F.char_length("text")).alias("shortness"),
        F.isnull("id").alias("unnamed"),
        "id",
    )
    candidates = candidates.withColumns(
        {"digest": F.unhex(F.sha2(normalized_bytes, 256)), "precedence": precedence}
    )
    return unique_docs, candidates.drop("id", "text")
