"""Detect failed logins in quick succession."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.functions.times import is_gap_within_limit
from millrace.logs import LOGINS
from millrace.operators.ordered import OrderedLog
from millrace.operators.routing import split_by_condition
from millrace.plans.joins import lookup_join
from millrace.sinks.tables import publish_table
from millrace.sources.files import read_log
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions
from millrace.streaming.windows import EventTime

FAILURE_GAP_SECONDS = 2
ATTEMPT_COLUMNS = ("seq", "user_id", "event_type", "ts")


def is_failure() -> Column:
    return F.col("event_type") == "fail"


def to_login_attempts(logins: DataFrame) -> DataFrame:
    """Drop rows with nulls in required columns, and replace `event_type` with a `has_failed` flag."""
    return (
        logins.filter(all_not_null(*ATTEMPT_COLUMNS))
        .withColumn("has_failed", is_failure())
        .drop("event_type")
    )


def find_consecutive_failures(attempts: DataFrame, within: int) -> DataFrame:
    """Return failures where the user's previous attempt also failed, at most `within` seconds earlier in event time."""
    previous = F.col("previous")
    failure = F.when(F.col("has_failed"), F.struct("seq", "ts"))
    pairs = (
        OrderedLog.of(attempts, ["user_id"], ["ts", "seq"])
        .with_previous(failure, "previous")
        .rows
    )
    consecutive = pairs.filter(
        F.col("has_failed") & is_gap_within_limit(F.col("ts"), previous["ts"], within)
    )
    return consecutive.select(
        *attempts.columns,
        previous["seq"].alias("previous_seq"),
        previous["ts"].alias("previous_ts"),
    )


def login_failures(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    within: int = FAILURE_GAP_SECONDS,
) -> DataFrame:
    """Alert when a user fails to log in twice in a row within two seconds."""
    alerts = find_consecutive_failures(
        to_login_attempts(read_log(spark, source, LOGINS)), within
    )
    return publish_table(alerts.drop("has_failed"), output, "alerts")


def login_failures_first(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    within: int = FAILURE_GAP_SECONDS,
) -> DataFrame:
    """Alert on every failed login within two seconds before or after the user's first recorded failure."""
    failures = (
        to_login_attempts(read_log(spark, source, LOGINS, *ATTEMPT_COLUMNS))
        .filter("has_failed")
        .drop("has_failed")
    )
    first_failures = failures.groupBy("user_id").agg(
        F.min("seq").alias("first_seq"),
        F.min_by("ts", "seq").alias("first_ts"),
        F.count("*").alias("failures"),
    )
    joined = lookup_join(
        failures,
        first_failures.filter(F.col("failures") > 1).drop("failures"),
        ["user_id"],
        "inner",
    )
    is_within_limit = is_gap_within_limit(
        F.greatest("ts", "first_ts"), F.least("ts", "first_ts"), within
    )
    alerts = joined.filter((F.col("seq") > F.col("first_seq")) & is_within_limit)
    return publish_table(
        alerts.select("seq", "user_id", "ts", "first_seq", "first_ts"), output, "alerts"
    )


def login_failures_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    within: int = FAILURE_GAP_SECONDS,
    delay: int = 10,
) -> DataFrame:
    """Detect two consecutive failed logins in a stream that is up to `delay` seconds out of order.

    Alerts are held until the watermark reaches them, since an out-of-order successful login could still fall
    between the failures. Attempts behind the watermark are written to a side output.
    """
    job = StreamJob(spark, output, options)
    late_attempts_table = job.append_table("late_attempts")
    ts = F.col("ts")

    def build_alerts(batch: MicroBatch) -> DataFrame:
        event_time = EventTime.of(batch, batch.rows, delay)
        on_time, late = split_by_condition(
            batch.cache(event_time.rows), ts < F.col("watermark")
        )
        late_attempts_table.write(late, batch.number)

        new_attempts = to_login_attempts(on_time.drop("watermark")).withColumn(
            "is_decided", F.lit(False)
        )
        attempts = batch.with_recalled("recent", new_attempts)
        # Keep finalized attempts in state while they can still be the predecessor in a later alert.
        recent_attempts = attempts.filter(~event_time.has_reached(ts + within + 1))
        batch.carry(
            "recent",
            recent_attempts.withColumn("is_decided", event_time.has_reached(ts)),
        )
        new_alerts = find_consecutive_failures(
            attempts.filter(event_time.has_reached(ts)), within
        ).filter(~F.col("is_decided"))
        return new_alerts.select("seq", "user_id", "ts", "previous_seq")

    logins = job.read(source, LOGINS, *ATTEMPT_COLUMNS).filter(
        all_not_null(*ATTEMPT_COLUMNS)
    )
    return job.append_results(logins, build_alerts, "alerts", flush=True)
