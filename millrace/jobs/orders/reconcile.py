"""Reconcile shop payments with provider receipts by transaction id.

Rows without an id are filtered out at the scan. Create events have no id, so this also removes the hottest key.
Each job accepts `receipts`, the source of the receipt log if it is not alongside the orders in `source`.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.functions.times import MINUTE
from millrace.logs import ORDERS, RECEIPTS
from millrace.operators.joins import band_join
from millrace.operators.process import (
    MERGED_ORDER,
    Handler,
    KeyedLogic,
    StateSummarizer,
    dispatch_by_input,
    merge_inputs,
    process_by_key,
)
from millrace.operators.ranking import first_row_per_key
from millrace.operators.routing import union_all
from millrace.plans.joins import lookup_join
from millrace.sinks.tables import publish_table
from millrace.sources.files import resolve_sibling_source, read_log
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.history import HistoryTable
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions
from millrace.streaming.ordered import incremental_process

_PAYMENT_COLUMN_MAP = {
    "seq": "order_seq",
    "tx_id": "tx_id",
    "order_id": "order_id",
    "ts": "pay_ts",
}
_RECEIPT_COLUMN_MAP = {
    "seq": "receipt_seq",
    "tx_id": "tx_id",
    "pay_channel": "pay_channel",
    "ts": "receipt_ts",
}
_REPORT_COLUMNS = (
    "order_seq",
    "receipt_seq",
    "status",
    "tx_id",
    "order_id",
    "pay_ts",
    "pay_channel",
    "receipt_ts",
)

# State per transaction id: the pending payment or receipt that has not been matched yet.
_PENDING_STATE_SCHEMA = (
    "order_seq bigint, order_id bigint, receipt_seq bigint, pay_channel string"
)
_EMPTY_STATE = (None, None, None, None)


def _has_tx_id() -> Column:
    return F.col("tx_id") != ""


def _read_payments_and_receipts(
    spark: SparkSession, source: str, receipts: str | None
) -> tuple[DataFrame, DataFrame]:
    receipts = receipts or resolve_sibling_source(spark, source, RECEIPTS)
    return (
        read_log(spark, source, ORDERS, *_PAYMENT_COLUMN_MAP)
        .filter(_has_tx_id())
        .withColumnsRenamed(_PAYMENT_COLUMN_MAP),
        read_log(spark, receipts, RECEIPTS, *_RECEIPT_COLUMN_MAP)
        .filter(_has_tx_id())
        .withColumnsRenamed(_RECEIPT_COLUMN_MAP),
    )


def join_first_arrivals(
    payments: DataFrame, receipts: DataFrame, how: str
) -> DataFrame:
    """Join each id's first payment with its first receipt. Rows are deduplicated before the only shuffle."""
    first_payments = first_row_per_key(payments, ["tx_id"], "order_seq")
    return first_payments.join(
        first_row_per_key(receipts, ["tx_id"], "receipt_seq"), "tx_id", how
    )


def reconcile_payments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    receipts: str | None = None,
) -> DataFrame:
    """Match payments to receipts, regardless of arrival order or the time between them."""
    matches = join_first_arrivals(
        *_read_payments_and_receipts(spark, source, receipts), "inner"
    )
    return publish_table(matches.drop("order_seq", "receipt_seq"), output, "matches")


def reconcile_unmatched(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    receipts: str | None = None,
) -> DataFrame:
    """Report payments without a receipt and receipts without a payment."""
    joined = join_first_arrivals(
        *_read_payments_and_receipts(spark, source, receipts), "full"
    )
    unmatched = joined.filter(~all_not_null("order_seq", "receipt_seq")).select(
        "tx_id",
        F.when(all_not_null("order_seq"), "payment").otherwise("receipt").alias("side"),
        "order_id",
        "pay_channel",
        F.coalesce("pay_ts", "receipt_ts").alias("ts"),
    )
    return publish_table(unmatched, output, "unmatched")


def handle_payment(
    key: tuple, waiting: tuple, payment: tuple
) -> tuple[tuple, list[tuple]]:
    """Match the pending receipt if there is one; otherwise store this payment, replacing any pending payment."""
    _, _, receipt_seq, pay_channel = waiting
    if receipt_seq is None:
        return (payment.seq, payment.order_id, None, None), []
    return _EMPTY_STATE, [
        (payment.seq, receipt_seq, *key, payment.order_id, pay_channel)
    ]


def handle_receipt(
    key: tuple, waiting: tuple, receipt: tuple
) -> tuple[tuple, list[tuple]]:
    """Match the pending payment if there is one; otherwise store this receipt, replacing any pending receipt."""
    order_seq, order_id, _, _ = waiting
    if order_seq is None:
        return (None, None, receipt.seq, receipt.pay_channel), []
    return _EMPTY_STATE, [(order_seq, receipt.seq, *key, order_id, receipt.pay_channel)]


def _summarize_arrivals(key: tuple, arrivals: Iterator[tuple]) -> tuple:
    """Compute the final state with and without a match for the first row, which is all that prior state affects."""
    handler = dispatch_by_input(handle_payment, handle_receipt)
    first_row = next(arrivals)
    state_if_matched = _EMPTY_STATE
    state_if_unmatched = handler(key, _EMPTY_STATE, first_row)[0]
    for row in arrivals:
        state_if_matched = handler(key, state_if_matched, row)[0]
        state_if_unmatched = handler(key, state_if_unmatched, row)[0]
    return bool(first_row.input_no), state_if_matched, state_if_unmatched


def _advance_pending_state(waiting: tuple, summary: tuple) -> tuple:
    (order_seq, _, receipt_seq, _), (
        is_receipt_first,
        state_if_matched,
        state_if_unmatched,
    ) = (waiting, summary)
    return (
        state_if_unmatched
        if (order_seq if is_receipt_first else receipt_seq) is None
        else state_if_matched
    )


def build_matching_logic(
    on_payment: Handler = handle_payment,
    on_receipt: Handler = handle_receipt,
    shortcut: StateSummarizer | None = None,
) -> KeyedLogic:
    """Combine both handlers into a `KeyedLogic`. Custom handlers need a `shortcut` summarizer to split hot keys."""
    uses_default_handlers = (on_payment, on_receipt) == (handle_payment, handle_receipt)
    return KeyedLogic(
        dispatch_by_input(on_payment, on_receipt),
        _EMPTY_STATE,
        _PENDING_STATE_SCHEMA,
        "order_seq bigint, receipt_seq bigint, tx_id string, order_id bigint, pay_channel string",
        shortcut
        or (
            StateSummarizer(_summarize_arrivals, _advance_pending_state)
            if uses_default_handlers
            else None
        ),
    )


def reconcile_in_arrival_order(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    receipts: str | None = None,
    on_payment: Handler = handle_payment,
    on_receipt: Handler = handle_receipt,
    shortcut: StateSummarizer | None = None,
) -> DataFrame:
    """Match payments and receipts one-to-one in arrival order, so that a reused id can match again."""
    payments_df = read_log(spark, source, ORDERS, "seq", "tx_id", "order_id")
    receipts_df = read_log(
        spark,
        receipts or resolve_sibling_source(spark, source, RECEIPTS),
        RECEIPTS,
        "seq",
        "tx_id",
        "pay_channel",
    )
    events = merge_inputs(payments_df, receipts_df).filter(_has_tx_id())
    logic = build_matching_logic(on_payment, on_receipt, shortcut)
    return publish_table(
        process_by_key(events, ["tx_id"], logic, MERGED_ORDER), output, "matches"
    )


def reconcile_in_arrival_order_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    receipts: str | None = None,
    on_payment: Handler = handle_payment,
    on_receipt: Handler = handle_receipt,
    shortcut: StateSummarizer | None = None,
) -> DataFrame:
    """Match a payment stream with a receipt stream one-to-one, keeping only pending rows in state."""
    job = StreamJob(spark, output, options)
    logic = build_matching_logic(on_payment, on_receipt, shortcut)
    payments_df = job.read(source, ORDERS, "seq", "tx_id", "order_id")
    receipts_df = job.read(
        receipts or resolve_sibling_source(spark, source, RECEIPTS),
        RECEIPTS,
        "seq",
        "tx_id",
        "pay_channel",
    )
    pending_state = job.keyed_rows(["tx_id"], logic.has_state())
    return job.append_results(
        merge_inputs(payments_df, receipts_df).filter(_has_tx_id()),
        lambda batch: incremental_process(batch, pending_state, logic, MERGED_ORDER),
        "matches",
    )


def reconcile_payments_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    receipts: str | None = None,
    within: int = 30 * MINUTE,
) -> DataFrame:
    """Match streamed payments and receipts that are at most `within` seconds apart (30 minutes by default).

    A match is emitted when its second row arrives. Late rows are never dropped, so every row must be retained
    and unmatched rows are known only at the end of the input. The history is stored in a table rather than in
    the state store, and each micro-batch reads only the time ranges close to its own rows.
    """
    job = StreamJob(spark, output, options)
    results = job.append_table("reconciliation")
    history = HistoryTable(job.state / "history", "ts", within)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_last and batch.number:
            report = _find_unmatched(
                history.before(batch), results.read_batches(range(batch.number))
            )
        else:
            history.add(batch)
            report = _find_new_matches(batch.rows, history.near(batch), within)
        results.write(report.select(*_REPORT_COLUMNS), batch.number)

    payments_df = job.read(source, ORDERS, *_PAYMENT_COLUMN_MAP).withColumnRenamed(
        "seq", "order_seq"
    )
    receipts_df = job.read(
        receipts or resolve_sibling_source(spark, source, RECEIPTS),
        RECEIPTS,
        *_RECEIPT_COLUMN_MAP,
    )
    events = payments_df.unionByName(
        receipts_df.withColumnRenamed("seq", "receipt_seq"), allowMissingColumns=True
    )
    job.run(events.filter(_has_tx_id() & all_not_null("ts")), process_batch, flush=True)
    return results.read()


def _split_payments_and_receipts(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    payments = events.filter(all_not_null("order_seq")).drop(
        "receipt_seq", "pay_channel"
    )
    receipts = events.filter(all_not_null("receipt_seq")).drop("order_seq", "order_id")
    return payments.withColumnRenamed("ts", "pay_ts"), receipts.withColumnRenamed(
        "ts", "receipt_ts"
    )


def _find_new_matches(
    new_events: DataFrame, old_events: DataFrame, within: int
) -> DataFrame:
    """Match new payments to all receipts (`_part` 0) and old payments to new receipts (`_part` 1) in one join."""

    def with_part_key(df: DataFrame, *part_ids: int) -> DataFrame:
        return df.withColumn("_part", F.explode(F.lit(list(part_ids))))

    payments, receipts = _split_payments_and_receipts(new_events)
    old_payments, old_receipts = _split_payments_and_receipts(
        lookup_join(
            old_events, new_events.select("tx_id").distinct(), ["tx_id"], "semi"
        )
    )
    payments = with_part_key(payments, 0).unionByName(with_part_key(old_payments, 1))
    receipts = with_part_key(receipts, 0, 1).unionByName(with_part_key(old_receipts, 0))
    matches = band_join(
        payments, receipts, ["tx_id", "_part"], "pay_ts", "receipt_ts", within
    )
    return matches.withColumn("status", F.lit("matched"))


def _find_unmatched(events: DataFrame, matches: DataFrame) -> DataFrame:
    payments, receipts = (
        df.join(matches.select(seq_col).distinct(), seq_col, "left_anti")
        for df, seq_col in zip(
            _split_payments_and_receipts(events), ("order_seq", "receipt_seq")
        )
    )
    return union_all(
        {"no_receipt": payments, "no_payment": receipts}, "status", pad=True
    )
