"""Skew-aware joins that salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.plans.slices import (
    KEY_HASH_COL,
    Sample,
    key_hash_in,
    key_hash,
    sample_log,
)
from millrace.plans.thresholds import MAX_BROADCAST_BYTES
from millrace.storage import Stored, materialize_with_metrics

_MAX_BROADCAST_ROWS = 2_000_000
_MAX_SALT_BUCKETS = 1_024


def lookup_join(
    df: DataFrame, lookup: DataFrame | Stored, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` (`left`, `inner`, `semi` or `anti`) with a `lookup` table that has one or a few rows per key.

    The lookup table is materialized if it is not already, and broadcast only if its measured size is small.
    Otherwise both sides are shuffled, and hot keys, including null, are salted across many tasks.
    """
    materialized = (
        lookup if isinstance(lookup, Stored) else materialize_with_metrics(lookup)
    )
    if (
        materialized.size <= MAX_BROADCAST_BYTES.of(df)
        and materialized.count <= _MAX_BROADCAST_ROWS
    ):
        return df.join(F.broadcast(materialized.rows), list(keys), how)
    df, lookup, salt_cols = _salt_hot_keys(
        df, materialized.rows, keys, sample_log(df, keys), "_salt"
    )
    return df.join(lookup, [*keys, *salt_cols], how).drop(*salt_cols)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two large DataFrames, salting keys that are hot on either or both sides."""
    left_sample = sample_log(left, keys)
    right_sample = sample_log(right, keys)
    left, right, left_salt_cols = _salt_hot_keys(
        left, right, keys, left_sample, "_left_salt"
    )
    right, left, right_salt_cols = _salt_hot_keys(
        right, left, keys, right_sample, "_right_salt"
    )
    salt_cols = left_salt_cols + right_salt_cols
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    sample: Sample,
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Split each hot key of `skewed_df` into salt buckets, and replicate its `other_df` rows to every bucket.

    Also returns the columns to add to the join key: `salt_col`, or none if no key is hot.
    """
    if not (hot_hashes := sample.hot_hashes()):
        return skewed_df, other_df, []
    num_buckets = F.when(
        key_hash_in(hot_hashes), min(4 * sample.tasks, _MAX_SALT_BUCKETS)
    ).otherwise(1)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn(KEY_HASH_COL, key_hash(keys))
            .withColumn(salt_col, salt)
            .drop(KEY_HASH_COL)
        )

    hashable_cols = [
        name
        for name, dtype in skewed_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted_df = with_salt(
        skewed_df, F.pmod(F.xxhash64(*hashable_cols), num_buckets).cast("int")
    )
    return (
        salted_df,
        with_salt(other_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
        [salt_col],
    )
