"""Bucketed output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.routing import with_bucket
from millrace.sinks.tables import publish_table
from millrace.storage import SharedPath


def write_buckets(
    df: DataFrame, bucket_cols: Sequence[str], num_buckets: int, output: SharedPath
) -> DataFrame:
    """Write one folder per bucket and return the written rows, with `bucket_no` and `bucket_count`.

    Every task writes its own files for each bucket, so there is no shuffle and a hot bucket causes no stragglers.
    """
    written_df = publish_table(
        with_bucket(df, bucket_cols, num_buckets), output, "buckets", ["bucket_no"]
    )
    return written_df.withColumn("bucket_count", F.lit(num_buckets))
