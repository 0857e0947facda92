"""Helpers for reading corpus tables and avoiding name collisions between input and working columns."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def column(name: str) -> Column:
    """Reference a column by its literal name, quoted so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def carry(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Add `working_columns`, renaming the columns of `df` to positional aliases to avoid name collisions."""
    passthrough_columns = (
        column(name).alias(f"_carried_{index}") for index, name in enumerate(df.columns)
    )
    return df.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in working_columns.items()),
    )


def restore_columns(
    aliased_df: DataFrame, original_df: DataFrame, **new_columns: Column
) -> DataFrame:
    """Undo `carry`: restore the columns of `original_df` and add `new_columns`, replacing any with the same name."""
    columns = [
        (
            new_columns.pop(name.lower()).alias(name.lower())
            if name.lower() in new_columns
            else F.col(f"_carried_{index}").alias(name)
        )
        for index, name in enumerate(original_df.columns)
    ]
    return aliased_df.select(
        *columns, *(value.alias(name) for name, value in new_columns.items())
    )
