"""Jobs that union logs, repartition them and measure their out-of-order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.logs import (
    AD_CLICKS,
    LOGINS,
    ORDERS,
    RECEIPTS,
    SENSOR_READINGS,
    USER_BEHAVIOR,
)
from millrace.operators.lateness import with_watermark
from millrace.operators.routing import union_all
from millrace.sinks.buckets import write_buckets
from millrace.sinks.tables import resolve_output_folder, publish_table
from millrace.sources.files import resolve_sibling_source, read_log

_EVENT_TIME_LOGS = (USER_BEHAVIOR, SENSOR_READINGS, AD_CLICKS, LOGINS, ORDERS, RECEIPTS)
_WATERMARK_DELAYS = (3, 10, 60)


def merge_activity(
    behavior_df: DataFrame, clicks_df: DataFrame, logins_df: DataFrame
) -> DataFrame:
    """Union three batch or three streaming DataFrames into one activity log with a common schema."""
    inputs = {
        USER_BEHAVIOR.name: (behavior_df, F.col("behavior")),
        AD_CLICKS.name: (clicks_df, F.lit("ad_click")),
        LOGINS.name: (logins_df, F.col("event_type")),
    }
    normalized_dfs = {
        name: df.select("seq", "user_id", activity.alias("activity"), "ts")
        for name, (df, activity) in inputs.items()
    }
    return union_all(normalized_dfs, "log_name")


def union_user_logs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Union the behaviour, ad click and login logs into one activity log, keeping duplicates."""
    log_dfs = (
        read_log(spark, resolve_sibling_source(spark, source, log), log)
        for log in (USER_BEHAVIOR, AD_CLICKS, LOGINS)
    )
    return publish_table(merge_activity(*log_dfs), output, "activity")


def shuffle_rows(
    spark: SparkSession, source: str, output: str | None = None, *, buckets: int = 8
) -> DataFrame:
    """Distribute the behaviour log evenly across buckets, regardless of key skew."""
    return write_buckets(
        read_log(spark, source, USER_BEHAVIOR),
        ["seq"],
        buckets,
        resolve_output_folder(spark, output),
    )


def log_disorder_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Measure how far each log's rows lag the maximum event time seen so far, to help choose a watermark delay."""
    log_dfs = {
        log.name: read_log(
            spark, resolve_sibling_source(spark, source, log), log, "seq", "ts"
        )
        for log in _EVENT_TIME_LOGS
    }
    watermarked_dfs = {
        name: with_watermark(df.filter(all_not_null("ts")))
        for name, df in log_dfs.items()
    }
    lag = F.greatest("watermark", "ts") - F.col("ts")
    report_df = (
        union_all(watermarked_dfs, "log_name")
        .groupBy("log_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(lag > 0).alias("out_of_order"),
            *(
                F.count_if(lag > delay).alias(f"over_{delay}s")
                for delay in _WATERMARK_DELAYS
            ),
            F.max(lag).alias("max_lag_s"),
        )
    )
    return publish_table(report_df, output, "disorder")
