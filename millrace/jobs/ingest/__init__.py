"""Jobs that ingest raw lines and messages into typed tables."""

from millrace.jobs.ingest.files import (
    ingest_access_log,
    ingest_delimited_logs,
    ingest_log_files_strict,
)
from millrace.jobs.ingest.streams import (
    consume_sensor_topic,
    custom_source_stream,
    ingest_sensor_stream,
)

__all__ = [
    "consume_sensor_topic",
    "custom_source_stream",
    "ingest_access_log",
    "ingest_delimited_logs",
    "ingest_log_files_strict",
    "ingest_sensor_stream",
]
