"""Cohort retention analysis by app store channel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.functions.times import MILLIS_PER_SECOND, utc_day, window_index
from millrace.logs import MARKETING, USER_BEHAVIOR
from millrace.sinks.tables import publish_table
from millrace.sources.files import resolve_sibling_source, read_log

INSTALL = "INSTALL"
_COHORT_KEYS = ("channel", "install_day")


def retention_by_channel(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    behavior: str | None = None
) -> DataFrame:
    """Count daily active users per cohort, defined by the channel and UTC day of a user's first install.

    Every cohort has a row for day 0. Pass `behavior` as the source of the behaviour log if it is not
    alongside the marketing log in `source`.
    """
    installs = read_log(spark, source, MARKETING).filter(
        (F.col("behavior") == INSTALL) & all_not_null(*MARKETING.fields)
    )
    first_installs = installs.groupBy("user_id").agg(
        F.min(F.struct("ts_ms", "channel")).alias("first")
    )
    install_day = utc_day(window_index("first.ts_ms", MILLIS_PER_SECOND)).alias(
        "install_day"
    )
    visits = read_log(
        spark,
        behavior or resolve_sibling_source(spark, source, USER_BEHAVIOR),
        USER_BEHAVIOR,
        "user_id",
        "ts",
    )
    # The set holds at most one entry per day, so it stays small even for very active users.
    active_days = (
        visits.filter(all_not_null("user_id", "ts"))
        .groupBy("user_id")
        .agg(F.collect_set(utc_day("ts")).alias("days"))
    )

    cohort_members = first_installs.select(
        "user_id", "first.channel", install_day
    ).join(active_days, "user_id", "left")
    user_days = cohort_members.withColumn(
        "day",
        F.explode(
            F.array_append(F.coalesce("days", F.array()), F.lit(None).cast("date"))
        ),
    )
    # Every member has one null sentinel day. It maps to day 0 and is counted to get the cohort size.
    day_no = F.coalesce(F.datediff("day", "install_day"), F.lit(0)).alias("day_no")
    counts = user_days.filter(day_no >= 0).groupBy(*_COHORT_KEYS, day_no)
    counts = counts.agg(
        F.count_if(~all_not_null("day")).alias("joined"),
        F.count("day").alias("active_users"),
    )
    retention = counts.withColumn(
        "cohort_users", F.sum("joined").over(Window.partitionBy(*_COHORT_KEYS))
    )
    return publish_table(
        retention.select(*_COHORT_KEYS, "day_no", "cohort_users", "active_users"),
        output,
        "retention",
    )
