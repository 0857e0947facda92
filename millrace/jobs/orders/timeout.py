"""Detect orders that miss their payment deadline.

Each order's earliest create event and earliest payment are used, regardless of arrival order. Any event
other than a create event is treated as a payment.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.functions.text import evaluate_once
from millrace.functions.times import MINUTE, is_gap_within_limit
from millrace.logs import ORDERS
from millrace.sinks.tables import publish_table
from millrace.sources.files import read_log
from millrace.streaming.aggregates import micro_batch_marker
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions

PAYMENT_TIMEOUT_SECONDS = 15 * MINUTE
PAID = "paid"
_EVENT_COLUMNS = ("order_id", "event_type", "ts")


def is_create_event() -> Column:
    return F.col("event_type") == "create"


def order_status(deadline: int) -> Column:
    """Derive an order's `status` column from `create_ts` and `pay_ts`."""
    return (
        F.when(F.col("pay_ts").isNull(), "unpaid")
        .when(F.col("create_ts").isNull(), "pay_without_create")
        .when(is_gap_within_limit(F.col("pay_ts"), F.col("create_ts"), deadline), PAID)
        .otherwise("paid_late")
        .alias("status")
    )


def _with_status(orders: DataFrame, deadline: int) -> DataFrame:
    return orders.select("order_id", order_status(deadline), "create_ts", "pay_ts")


def order_timeout(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    deadline: int = PAYMENT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Classify every order as paid, paid late, unpaid or paid without a create event.

    Orders paid on time are written to the `main` route, and all others to `timeout`.
    """
    events = read_log(spark, source, ORDERS, *_EVENT_COLUMNS).filter(
        all_not_null(*_EVENT_COLUMNS)
    )
    event_ts = F.col("ts")
    orders = events.groupBy("order_id").agg(
        F.min(F.when(is_create_event(), event_ts)).alias("create_ts"),
        F.min(F.when(~is_create_event(), event_ts)).alias("pay_ts"),
    )
    route = F.when(F.col("status") == PAID, "main").otherwise("timeout")
    return publish_table(
        _with_status(orders, deadline).withColumn("route", route),
        output,
        "orders",
        ["route"],
    ).drop("route")


def order_timeout_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    deadline: int = PAYMENT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Upsert each order's payment status from a stream.

    An order missing its create or payment event stays pending until event time passes its deadline, and is
    updated if the missing event arrives later. Every status except `paid` is also appended to a timeout table.
    """
    job = StreamJob(spark, output, options)
    statuses = job.upsert_table("statuses", ["order_id"])
    timeouts = job.append_table("timeouts")

    def process_batch(batch: MicroBatch) -> None:
        batch_orders = batch.cache(batch.rows)
        _, current_event_ts = batch.advance_clock(batch_orders, "latest_ts")
        orders = batch_orders.filter("has_changed").select(
            "order_id", "create_ts", "pay_ts"
        )
        if (pending_orders := batch.recall("waiting")) is not None:
            orders = batch.cache(
                _aggregate_earliest_times(orders.unionByName(pending_orders))
            )
        is_within_deadline = is_gap_within_limit(
            F.lit(current_event_ts).cast("bigint"),
            F.coalesce("create_ts", "pay_ts"),
            deadline,
        )
        is_pending = (
            ~all_not_null("create_ts", "pay_ts")
            & is_within_deadline
            & F.lit(not batch.is_last)
        )
        batch.carry("waiting", orders.filter(is_pending))
        resolved_orders = _with_status(orders.filter(~is_pending), deadline)
        statuses.write(resolved_orders, batch.number)
        timeouts.write(resolved_orders.filter(F.col("status") != PAID), batch.number)

    events = job.read(source, ORDERS, *_EVENT_COLUMNS).filter(
        all_not_null(*_EVENT_COLUMNS)
    )
    job.run(_track_orders(events), process_batch, "update", flush=True)
    return statuses.read()


def _aggregate_earliest_times(order_versions: DataFrame) -> DataFrame:
    return order_versions.groupBy("order_id").agg(
        F.min("create_ts").alias("create_ts"), F.min("pay_ts").alias("pay_ts")
    )


def _track_orders(events: DataFrame) -> DataFrame:
    """Return each micro-batch's orders with their earliest create and pay times, and whether it changed either."""
    ts_with_marker = F.struct("ts", "stamp")
    orders = (
        events.withColumn("stamp", micro_batch_marker())
        .groupBy("order_id")
        .agg(
            F.min(F.when(is_create_event(), ts_with_marker)).alias("creation"),
            F.min(F.when(~is_create_event(), ts_with_marker)).alias("payment"),
            F.max("stamp").alias("stamp"),
            F.max("ts").alias("latest_ts"),
        )
    )
    # Spark cannot cache a micro-batch that still has this aggregate's output ordering; a generator clears it.
    return orders.select(
        evaluate_once(F.col("order_id")).alias("order_id"),
        F.col("creation.ts").alias("create_ts"),
        F.col("payment.ts").alias("pay_ts"),
        (F.greatest("creation.stamp", "payment.stamp") == F.col("stamp")).alias(
            "has_changed"
        ),
        "latest_ts",
    )
