"""Read logs stored as text files.

A line contains only the log's own fields. The columns that a collector would add are derived from file metadata:
`seq` is the line number across all files in path order, `feed` and `gateway` are the containing subfolder,
`file_name` is the path relative to that subfolder, and `arrival_ts` is the modification or ingestion time. A file
or subfolder named after a feed's log, such as `order_log.csv`, belongs to that feed.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.logs import FEEDS, LogSpec
from millrace.plans.joins import lookup_join
from millrace.sources.delimited import is_ok, parse_delimited
from millrace.storage import SharedPath, materialize

# Identifies a file split, which a single task reads sequentially.
SPLIT_COLUMNS = ("_file", "_split_start")


def parse_text_columns(
    raw_df: DataFrame, folder: SharedPath, log: LogSpec, columns: Sequence[str]
) -> DataFrame:
    """Parse the `columns` of `log` from the output of Spark's text reader.

    `seq` is returned as `SPLIT_COLUMNS`, from which `with_line_numbers` computes it. A malformed line fails
    the job, with the line and its file in the error message.
    """
    path = F.col("_metadata.file_path")
    parts = F.split(path, "/+")
    depth = len(re.split("/+", folder.qualified()))
    subfolder = F.when(F.size(parts) > depth + 1, parts[depth])
    rel_parts = F.when(subfolder.isNull(), F.slice(parts, -1, 1)).otherwise(
        F.slice(parts, depth + 2, F.size(parts))
    )
    entry_name = F.substring_index(
        F.coalesce(subfolder, F.element_at(parts, -1)), ".", 1
    )
    log_to_feed = F.create_map(
        *(
            F.lit(name)
            for feed, feed_log in FEEDS.items()
            for name in (feed_log.name, feed)
        )
    )
    df = raw_df.select(
        F.col("value").alias("line"),
        path.alias("_file"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.url_decode(
            F.replace(F.array_join(rel_parts, "/"), F.lit("+"), F.lit("%2B"))
        ).alias("file_name"),
        F.coalesce(F.try_element_at(log_to_feed, entry_name), subfolder).alias("feed"),
        subfolder.alias("gateway"),
        (
            F.now() if raw_df.isStreaming else F.col("_metadata.file_modification_time")
        ).alias("arrival_ts"),
    )
    if log.fields:
        error_message = F.format_string(
            f"%s in {log.name} line '%s' of %s", "status", "line", "_file"
        )
        df = parse_delimited(df, log).filter(
            F.assert_true(is_ok(), error_message).isNull()
        )
    return df.select(
        *(
            name
            for column in columns
            for name in (SPLIT_COLUMNS if column == "seq" else [column])
        )
    )


def with_line_numbers(df: DataFrame, after: int = 0) -> DataFrame:
    """Replace `SPLIT_COLUMNS` with `seq`, starting at `after + 1`. `df` must not be shuffled after the file scan."""
    indexed_df = materialize(df.withColumn("_place", F.monotonically_increasing_id()))
    splits_df = indexed_df.groupBy(*SPLIT_COLUMNS).agg(
        F.count("*").alias("_lines"), F.max("_place").alias("_last_place")
    )
    # This unpartitioned window sees one row per split, which is no more than Spark needs to plan the scan.
    last_seq = F.sum("_lines").over(Window.orderBy(*SPLIT_COLUMNS)) + after
    offsets_df = splits_df.select(
        *SPLIT_COLUMNS, (last_seq - F.col("_last_place")).alias("_shift")
    )
    seq_df = lookup_join(indexed_df, offsets_df, SPLIT_COLUMNS).withColumn(
        "seq", F.col("_place") + F.col("_shift")
    )
    return seq_df.drop(*SPLIT_COLUMNS, "_place", "_shift")
