"""Jobs that process orders, payments and receipts."""

from millrace.jobs.orders.reconcile import (
    reconcile_in_arrival_order,
    reconcile_in_arrival_order_stream,
    reconcile_payments,
    reconcile_payments_stream,
    reconcile_unmatched,
)
from millrace.jobs.orders.settlement import order_settlement_from_lines
from millrace.jobs.orders.timeout import order_timeout, order_timeout_stream

__all__ = [
    "order_settlement_from_lines",
    "order_timeout",
    "order_timeout_stream",
    "reconcile_in_arrival_order",
    "reconcile_in_arrival_order_stream",
    "reconcile_payments",
    "reconcile_payments_stream",
    "reconcile_unmatched",
]
