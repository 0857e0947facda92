"""Detect suspicious accounts and fraud rings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.jobs.ads.cap import CAP_KEYS, DAILY_CAP, read_clicks
from millrace.jobs.logins.failures import (
    ATTEMPT_COLUMNS,
    FAILURE_GAP_SECONDS,
    to_login_attempts,
    is_failure,
    find_consecutive_failures,
)
from millrace.logs import AD_CLICKS, LOGINS
from millrace.operators.components import connected_components
from millrace.plans.joins import lookup_join
from millrace.sinks.tables import publish_table
from millrace.sources.files import resolve_sibling_source, read_log
from millrace.storage import materialize


def suspicious_users(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    clicks: str | None = None,
    within: int = FAILURE_GAP_SECONDS,
    cap: int = DAILY_CAP,
) -> DataFrame:
    """Combine the failed-login and click-fraud detectors into one watch list of accounts.

    Set `clicks` to the click log source if it is not stored alongside the login log in `source`.
    """
    failures = find_consecutive_failures(
        to_login_attempts(read_log(spark, source, LOGINS, *ATTEMPT_COLUMNS)), within
    )
    clicks = clicks or resolve_sibling_source(spark, source, AD_CLICKS)
    excess_counts = (
        read_clicks(spark, clicks)
        .groupBy(*CAP_KEYS)
        .agg((F.count("*") - cap).alias("blocked"))
    )
    alerts = failures.select("user_id").unionByName(
        excess_counts.filter(F.col("blocked") > 0).select("user_id", "blocked"),
        allowMissingColumns=True,
    )
    users = alerts.groupBy("user_id").agg(
        F.count_if(F.col("blocked").isNull()).alias("login_alerts"),
        F.count("blocked").alias("cap_alerts"),
        F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked_clicks"),
    )
    return publish_table(
        users.withColumn("in_both", F.least("login_alerts", "cap_alerts") > 0),
        output,
        "watch_list",
    )


def find_fraud_rings(logins: DataFrame) -> DataFrame:
    """Assign each user with a failed login to a ring: a connected component of users linked by shared IP addresses.

    Each user is linked only to the smallest user ID on the same IP. This yields the same components as linking
    all pairs, with just one edge per user and IP regardless of how many users share it.
    """
    failures = logins.filter(
        is_failure() & all_not_null("user_id") & (F.col("ip") != "")
    )
    user_ips = materialize(failures.select("user_id", "ip").distinct())
    edges = lookup_join(
        user_ips, user_ips.groupBy("ip").agg(F.min("user_id").alias("owner")), ["ip"]
    )
    components = connected_components(
        edges.select(F.col("user_id").alias("a"), F.col("owner").alias("b"))
    )

    users = edges.groupBy("user_id").agg(
        F.count_if(F.col("user_id") == F.col("owner")).alias("owned_ips")
    )
    members = users.join(
        components.withColumnRenamed("node", "user_id"), "user_id", "left"
    )
    members = materialize(members.withColumn("label", F.coalesce("label", "user_id")))
    rings = members.groupBy("label").agg(
        F.min("user_id").alias("ring_id"),
        F.count("*").alias("ring_users"),
        F.sum("owned_ips").alias("ring_ips"),
    )
    return lookup_join(members, rings, ["label"]).select(
        "user_id", "ring_id", "ring_users", "ring_ips"
    )


def failed_login_rings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Group accounts whose failed logins share IPs, exposing multi-account attacks the per-user detector misses."""
    return publish_table(
        find_fraud_rings(
            read_log(spark, source, LOGINS, "user_id", "ip", "event_type")
        ),
        output,
        "rings",
    )
