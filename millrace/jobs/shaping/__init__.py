"""Jobs that reshape, union and repartition logs."""

from millrace.jobs.shaping.activity import (
    log_disorder_report,
    shuffle_rows,
    union_user_logs,
)
from millrace.jobs.shaping.lists import connect_two_inputs, flatten_lists

__all__ = [
    "connect_two_inputs",
    "flatten_lists",
    "log_disorder_report",
    "shuffle_rows",
    "union_user_logs",
]
