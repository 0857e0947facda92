"""Settle orders directly from the raw order and receipt feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.orders.timeout import (
    PAYMENT_TIMEOUT_SECONDS,
    is_create_event,
    order_status,
)
from millrace.logs import FEED_LINES, ORDERS, RECEIPTS
from millrace.operators.ranking import first_row_per_key
from millrace.plans.joins import lookup_join
from millrace.sinks.tables import publish_table
from millrace.sources.delimited import is_ok, parse_feeds
from millrace.sources.files import read_log
from millrace.storage import materialize

_FEEDS = {"order": ORDERS, "receipt": RECEIPTS}


def settle_orders(events: DataFrame, receipts: DataFrame, deadline: int) -> DataFrame:
    """Return each order's status, the transaction id of its earliest payment, and the first receipt for that id."""
    payment = F.when(
        ~is_create_event(),
        F.struct("ts", "seq", F.nullif("tx_id", F.lit("")).alias("tx_id")),
    )
    orders = (
        events.groupBy("order_id")
        .agg(
            F.min(F.when(is_create_event(), F.col("ts"))).alias("create_ts"),
            F.min(payment).alias("payment"),
        )
        .withColumn("pay_ts", F.col("payment.ts"))
        .select("order_id", order_status(deadline), "payment.tx_id")
    )
    confirmations = receipts.select(
        "seq", "tx_id", "pay_channel", F.col("ts").alias("receipt_ts")
    )
    settled = lookup_join(
        materialize(orders),
        first_row_per_key(confirmations, ["tx_id"]).drop("seq"),
        ["tx_id"],
    )
    return settled.select("order_id", "status", "tx_id", "pay_channel", "receipt_ts")


def order_settlement_from_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    deadline: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Parse raw files and report whether each order was paid on time and confirmed by a receipt."""
    error_message = F.format_string(
        "cannot tell whether %s holds orders or receipts; name it for its log",
        "file_name",
    )
    lines = read_log(spark, source, FEED_LINES).withColumn(
        "feed", F.coalesce("feed", F.raise_error(error_message))
    )
    events, receipts = (
        parse_feeds(lines.filter(F.col("feed") == feed), {feed: log})
        for feed, log in _FEEDS.items()
    )
    if output is not None:
        events = materialize(events)
        receipts = materialize(receipts)
        parsed = events.unionByName(receipts, allowMissingColumns=True)
        publish_table(
            parsed.filter(~is_ok()).select(*lines.columns, "status"),
            output,
            "quarantine",
        )
    return publish_table(
        settle_orders(events.filter(is_ok()), receipts.filter(is_ok()), deadline),
        output,
        "settlements",
    )
