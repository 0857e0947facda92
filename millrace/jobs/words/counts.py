"""Batch and streaming word counts. Words are compared exactly, without normalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import split_words
from millrace.logs import TEXT_LINES
from millrace.sinks.tables import publish_table
from millrace.sources.files import read_log
from millrace.streaming.aggregates import with_running_counts, with_totals_above
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions


def count_words(lines: DataFrame) -> DataFrame:
    """Return `word` and `word_count` for a batch or streaming DataFrame of lines."""
    words = lines.select(F.explode(split_words(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("word_count"))


def word_count(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the occurrences of each word in a set of text files."""
    return publish_table(
        count_words(read_log(spark, source, TEXT_LINES, "line")), output, "word_counts"
    )


def word_count_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
) -> DataFrame:
    """Maintain word counts on a text stream, publishing the counts that change in each micro-batch."""
    job = StreamJob(spark, output, options)
    lines = job.read(source, TEXT_LINES, "line")
    return job.keep_current(count_words(lines), "word_counts", ["word"])


def word_count_running(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
) -> DataFrame:
    """Emit a word's running count at each of its occurrences in a text stream."""
    job = StreamJob(spark, output, options)
    lines = job.read(source, TEXT_LINES, "seq", "line")
    words = lines.select(
        "seq", F.posexplode(split_words(F.col("line"))).alias("word_index", "word")
    )

    def add_running_counts(batch: MicroBatch) -> DataFrame:
        return with_running_counts(
            batch.cache(batch.rows), ["word"], ["seq", "word_index"], "running_count"
        )

    return job.append_results(
        with_totals_above(words, ["word"], 0),
        add_running_counts,
        "running_counts",
        "update",
    )
