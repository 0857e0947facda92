"""Column expressions for splitting, parsing and formatting strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits. Spark's cast alone would also accept padded numbers.
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# The access log timestamp format, dd/MM/yyyy:HH:mm:ss. Rejects year 0 and second 60.
_LOG_TIME_PATTERN = (
    r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
)


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so that it is evaluated once per row, however many downstream filters reference it.

    Predicate pushdown inlines a projected expression into every reference, which would split the same line
    many times. Filters are not pushed through a generator.
    """
    return F.explode(F.array(value))


def split_words(line: Column) -> Column:
    """Split `line` on single spaces, dropping trailing empty tokens. An empty line yields one empty token."""
    trimmed = F.rtrim(line)
    only_spaces = (trimmed == "") & (line != "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def to_integer(text: Column, sql_type: str) -> Column:
    """Cast `text` to `sql_type`, returning null unless it is an optionally signed integer within range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def parse_log_timestamp(text: Column, zone: str = "UTC") -> Column:
    """Parse `dd/MM/yyyy:HH:mm:ss` as a timestamp in `zone`, returning null for an invalid date or time."""
    day, month, year, hour, minute, second = (
        F.substring(text, start, length).try_cast("int")
        for start, length in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2))
    )
    timestamp = F.try_make_timestamp(
        year, month, day, hour, minute, second, F.lit(zone)
    )
    return F.when(text.rlike(_LOG_TIME_PATTERN), timestamp)


def format_record(type_name: str, *columns: str) -> Column:
    """Format `columns` as a record string, such as `Point(1,2)`."""
    values = (
        F.coalesce(F.col(column).cast("string"), F.lit("null")) for column in columns
    )
    return F.concat(F.lit(f"{type_name}("), F.concat_ws(",", *values), F.lit(")"))
