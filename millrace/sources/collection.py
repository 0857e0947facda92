"""In-memory collections as an input source."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def from_collection(spark: SparkSession, records: Iterable, schema: str) -> DataFrame:
    """Create a DataFrame of `schema` from tuples or single values (e.g. numbers or lists), adding a 1-based `seq`."""
    rows = (record if isinstance(record, tuple) else (record,) for record in records)
    return spark.createDataFrame(
        [(seq, *row) for seq, row in enumerate(rows, 1)], f"seq bigint, {schema}"
    )
