"""Parse comma-separated lines into typed columns. No header, quoting or trimming; extra fields are ignored."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import evaluate_once, to_integer
from millrace.logs import FEEDS, LogSpec

STATUS_OK = "ok"


def is_ok() -> Column:
    """Return a predicate that is true for parsed rows whose `status` is `ok`."""
    return F.col("status") == STATUS_OK


def parse_delimited(df: DataFrame, log: LogSpec, column: str = "line") -> DataFrame:
    """Parse `column` into the fields of `log` and add a `status`: `too_few_fields`, `bad_number` or `ok`.

    The fields are null unless the status is `ok`. Empty strings are preserved.
    """
    return _parse(df, column, F.lit(log.name), {log.name: log})


def parse_feeds(df: DataFrame, feeds: Mapping[str, LogSpec] = FEEDS) -> DataFrame:
    """Like `parse_delimited`, but parse each line with the schema of its `feed`, or mark it `unknown_feed`."""
    return _parse(df, "line", F.col("feed"), feeds)


def _parse(
    df: DataFrame, column: str, feed: Column, feeds: Mapping[str, LogSpec]
) -> DataFrame:
    """Parse all feeds in one pass.

    Layouts are looked up in constant arrays, which keeps the generated code small enough for the JVM to compile.
    """
    logs = list(feeds.values())

    def feed_lookup(literals: Iterable[int | str]) -> Column:
        return F.expr(f"get(array({', '.join(map(str, literals))}), _feed_no)")

    types = {field: log.types[field] for log in logs for field in log.fields}
    indices = {
        field: feed_lookup(
            log.fields.index(field) if field in log.fields else "null" for log in logs
        )
        for field in types
    }
    values = {field: F.get("_pieces", index) for field, index in indices.items()}
    numeric_fields = [field for field, dtype in types.items() if dtype != "string"]
    numbers = F.array(
        *(to_integer(values[field], types[field]) for field in numeric_fields)
    ).cast("array<bigint>")
    values |= {
        field: F.get("_numbers", index).cast(types[field])
        for index, field in enumerate(numeric_fields)
    }

    min_fields = feed_lookup(len(log.fields) for log in logs)
    cast_failures = (
        indices[field].isNotNull() & values[field].isNull() for field in numeric_fields
    )
    status = (
        F.when(min_fields.isNull(), "unknown_feed")
        .when(
            F.col("_pieces").isNull() | (F.size("_pieces") < min_fields),
            "too_few_fields",
        )
        .when(reduce(operator.or_, cast_failures, F.lit(False)), "bad_number")
        .otherwise(STATUS_OK)
    )
    parsed_df = (
        df.withColumn(
            "_feed_no", (F.array_position(F.lit(list(feeds)), feed) - 1).cast("int")
        )
        .withColumn("_pieces", evaluate_once(F.split(column, ",")))
        .withColumn("_numbers", evaluate_once(numbers))
        .withColumn("status", evaluate_once(status))
    )
    ok = is_ok()
    return parsed_df.select(
        *df.columns,
        "status",
        *(F.when(ok, value).alias(field) for field, value in values.items()),
    )
