"""Operators for routing, splitting and unioning rows. All of them support both tables and streams."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Mapper = Callable[[DataFrame], DataFrame]
Rules = Sequence[tuple[Column, Sequence[str]]]


def tag_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a `tags` array with the tags of the first matching rule, or an empty array if none matches."""
    branches = [F.when(condition, F.lit(list(tags))) for condition, tags in rules]
    return df.withColumn("tags", F.coalesce(*branches, F.array()).cast("array<string>"))


def select_tagged(tagged_df: DataFrame, *tags: str) -> DataFrame:
    """Select rows that have any of `tags`. A row that matches several is returned once."""
    return tagged_df.filter(F.arrays_overlap("tags", F.lit(list(tags)))).drop("tags")


def explode_tags(tagged_df: DataFrame) -> DataFrame:
    """Explode each row's distinct tags into a `label` column, so that all outputs can be written in one pass."""
    return tagged_df.withColumn("label", F.explode(F.array_distinct("tags"))).drop(
        "tags"
    )


def split_by_condition(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split `df` into a main output (`condition` is false or null) and a side output (`condition` is true)."""
    return df.filter(~condition.eqNullSafe(True)), df.filter(condition)


def flatten(df: DataFrame, array_col: str) -> DataFrame:
    """Explode `array_col` into one row per element, with a zero-based `element_index` and an `element_value`."""
    return df.select(
        "*", F.posexplode(array_col).alias("element_index", "element_value")
    ).drop(array_col)


def union_all(
    inputs: Mapping[str, DataFrame], label_col: str, pad: bool = False
) -> DataFrame:
    """Union any number of inputs, keeping duplicates and recording each row's source in `label_col`.

    The inputs must have the same columns unless `pad` is set, which fills missing columns with nulls.
    """
    labeled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in inputs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), labeled_dfs
    )


def map_and_union(**inputs: tuple[DataFrame, Mapper]) -> DataFrame:
    """Map each input to a common schema with its own mapper and union the results, naming the source in `side`."""
    return union_all(
        {side: mapper(df) for side, (df, mapper) in inputs.items()}, "side"
    )


def with_bucket(
    df: DataFrame, bucket_cols: Sequence[str], num_buckets: int
) -> DataFrame:
    """Add `bucket_no`, derived from a hash of `bucket_cols`.

    Bucketing by a key co-locates the key's rows; bucketing by a unique column distributes rows evenly. Unlike
    a random number, a hash is deterministic, so a row lands in the same bucket when a task is retried.
    """
    if num_buckets < 2:
        raise ValueError(f"at least 2 buckets are needed, not {num_buckets}")
    return df.withColumn(
        "bucket_no", F.pmod(F.xxhash64(*bucket_cols), F.lit(num_buckets)).cast("int")
    )
