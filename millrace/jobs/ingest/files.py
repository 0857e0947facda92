"""Ingest raw log files into typed tables. The two feed jobs are incremental: each run appends only new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.logs import ACCESS_LINES, FEED_LINES, FEEDS
from millrace.plans.joins import lookup_join
from millrace.sinks.loads import FILE, IncrementalLoad
from millrace.sinks.tables import publish_table
from millrace.sources.access_log import REQUEST_COLUMNS, parse_access_log
from millrace.sources.delimited import is_ok, parse_feeds
from millrace.sources.files import CATALOG_PREFIX, read_log
from millrace.storage import SharedPath, create_scratch_folder, materialize_with_metrics


def ingest_delimited_logs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse mixed comma-separated feeds into one typed table per feed, and quarantine malformed lines.

    Returns one row per line, with its `status` and the union of all feeds' fields.
    """
    lines = read_log(spark, source, FEED_LINES)
    if output is not None:
        load = _begin_load(lines, source, output)
        parsed = _load_typed_tables(parse_feeds(load.lines), load)
        load.write(
            parsed.filter(~is_ok()).select(*FEED_LINES.types, "status"), "quarantine"
        )
        load.commit()
    fields = dict.fromkeys(
        field for log in FEEDS.values() for field in log.fields if field != "ts"
    )
    return parse_feeds(lines).select("seq", "feed", "status", *fields, "ts")


def ingest_log_files_strict(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load only files with no malformed lines, and report the first malformed line of each rejected file.

    The CLI exits with a non-zero status if any file was rejected.
    """
    lines = read_log(spark, source, FEED_LINES).fillna("", ["feed"])
    bad_seq = F.when(~is_ok(), F.col("seq"))
    file_errors = (
        parse_feeds(lines)
        .groupBy(*FILE)
        .agg(F.count(bad_seq).alias("bad_lines"), F.min(bad_seq).alias("first_bad_seq"))
    )
    file_errors = materialize_with_metrics(file_errors.filter(F.col("bad_lines") > 0))
    is_valid_file = F.col("bad_lines").isNull()
    if output is not None:
        load = _begin_load(lines, source, output)
        accepted_lines = lookup_join(load.lines, file_errors, FILE, "anti").select(
            "seq", "feed", "line"
        )
        _load_typed_tables(parse_feeds(accepted_lines).drop("line"), load)
        load.commit(refused=file_errors.rows)
    joined = lookup_join(lines, file_errors, FILE)
    report = joined.groupBy(*FILE).agg(
        F.count("*").alias("line_count"),
        F.coalesce(F.max("bad_lines"), F.lit(0)).alias("bad_lines"),
        F.sum(F.when(F.col("seq") <= F.col("first_bad_seq"), 1)).alias(
            "first_bad_line"
        ),
        F.count_if(is_valid_file).alias("loaded_rows"),
    )
    return publish_table(report, output, "load_report")


def get_rejected_files(report: DataFrame) -> DataFrame:
    """Return the load report rows for rejected files."""
    return report.filter(F.col("bad_lines") > 0)


def ingest_access_log(
    spark: SparkSession, source: str, output: str | None = None, *, zone: str = "UTC"
) -> DataFrame:
    """Parse a web server log with timestamps in `zone` into typed requests, and quarantine malformed lines."""
    parsed = parse_access_log(read_log(spark, source, ACCESS_LINES), zone)
    if output is not None:
        parsed = publish_table(
            parsed, create_scratch_folder(spark), "parsed", ["status"]
        )
        publish_table(
            parsed.filter(is_ok()).select("seq", *REQUEST_COLUMNS), output, "requests"
        )
        publish_table(
            parsed.filter(~is_ok()).select("seq", "line", "status"),
            output,
            "quarantine",
        )
    return parsed.drop("line")


def _begin_load(lines: DataFrame, source: str, output: str) -> IncrementalLoad:
    is_table = str(source).startswith(CATALOG_PREFIX)
    return IncrementalLoad(
        lines,
        source if is_table else SharedPath(lines.sparkSession, source).qualified(),
        output,
    )


def _load_typed_tables(parsed: DataFrame, load: IncrementalLoad) -> DataFrame:
    """Write each feed's valid rows to its log's table. Rows are staged to parse them only once; return the staged rows."""
    routed = parsed.withColumn(
        "route", F.when(is_ok(), F.col("feed")).otherwise("quarantine")
    )
    staged = publish_table(
        routed, create_scratch_folder(parsed.sparkSession), "parsed", ["route"]
    )
    for feed, log in FEEDS.items():
        load.write(
            staged.filter(F.col("route") == feed).select("seq", *log.fields), log.name
        )
    return staged.drop("route")
