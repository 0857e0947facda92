"""Parse space-delimited web server access logs into typed request records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import evaluate_once, split_words, parse_log_timestamp
from millrace.sources.delimited import STATUS_OK, is_ok

# The fields of a log line, in order. The line's own time zone field is ignored.
_FIELDS = ("ip", "user_id", "unused", "time", "zone", "method", "url")

REQUEST_COLUMNS = ("ip", "user_id", "ts_ms", "method", "url")


def parse_access_log(lines_df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add `REQUEST_COLUMNS` and a `status`: `too_few_fields`, `bad_time` or `ok`.

    Timestamps are parsed in `time_zone`. The request columns are null unless the status is `ok`.
    """
    field_exprs = {name: F.get("_pieces", index) for index, name in enumerate(_FIELDS)}
    split_df = lines_df.withColumn("_pieces", evaluate_once(split_words(F.col("line"))))
    parsed_df = split_df.withColumn(
        "_ts_ms",
        evaluate_once(
            F.unix_millis(parse_log_timestamp(field_exprs["time"], time_zone))
        ),
    )
    field_exprs["ts_ms"] = F.col("_ts_ms")
    status = (
        F.when(field_exprs[_FIELDS[-1]].isNull(), "too_few_fields")
        .when(field_exprs["ts_ms"].isNull(), "bad_time")
        .otherwise(STATUS_OK)
    )
    request_cols = (
        F.when(is_ok(), field_exprs[name]).alias(name) for name in REQUEST_COLUMNS
    )
    return (
        parsed_df.withColumn("status", status)
        .select("*", *request_cols)
        .drop("_pieces", "_ts_ms")
    )
