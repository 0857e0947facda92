"""Explicit schemas for every log the jobs read. Schema inference is never used."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LogSpec:
    """The schema of one log type.

    `types` maps each column to its SQL type. `fields` lists the columns of a comma-separated line in order,
    and is empty for logs of raw lines. `seq` is the arrival sequence number, `ts` is event time in epoch
    seconds, and `arrival_ts` is the collector's timestamp, used as processing time.
    """

    name: str
    types: dict[str, str]
    fields: tuple[str, ...] = ()

    def schema(self, *columns: str) -> str:
        """Return a DDL schema string for the given columns, or for all columns by default."""
        return ", ".join(
            f"{column} {self.types[column]}" for column in columns or self.types
        )


def _define_log(
    name: str, fields_ddl: str = "", collected: str = "seq bigint"
) -> LogSpec:
    def parse_ddl(ddl: str) -> dict[str, str]:
        return dict(column.split() for column in ddl.split(", ") if column)

    return LogSpec(
        name, parse_ddl(collected) | parse_ddl(fields_ddl), tuple(parse_ddl(fields_ddl))
    )


USER_BEHAVIOR = _define_log(
    "user_behavior",
    "user_id bigint, item_id bigint, category_id bigint, behavior string, ts bigint",
)
SENSOR_READINGS = _define_log(
    "sensor_readings",
    "id string, ts bigint, vc int",
    "seq bigint, gateway string, arrival_ts timestamp",
)
AD_CLICKS = _define_log(
    "ad_click_log",
    "user_id bigint, ad_id bigint, province string, city string, ts bigint",
)
LOGINS = _define_log(
    "login_log", "user_id bigint, ip string, event_type string, ts bigint"
)
ORDERS = _define_log(
    "order_log", "order_id bigint, event_type string, tx_id string, ts bigint"
)
RECEIPTS = _define_log("receipt_log", "tx_id string, pay_channel string, ts bigint")
MARKETING = _define_log(
    "marketing_log", "user_id bigint, behavior string, channel string, ts_ms bigint", ""
)

ACCESS_LINES = _define_log("access_lines", collected="seq bigint, line string")
FEED_LINES = _define_log(
    "feed_lines", collected="seq bigint, feed string, file_name string, line string"
)
TEXT_LINES = _define_log(
    "text_lines", collected="seq bigint, line string, arrival_ts timestamp"
)
SENSOR_TOPIC = _define_log(
    "sensor_topic",
    collected="shard bigint, msg_offset bigint, payload binary, arrival_ts timestamp",
)
NUMBER_LISTS = _define_log("number_lists", collected="seq bigint, numbers array<int>")

ALL_LOGS = (
    USER_BEHAVIOR,
    SENSOR_READINGS,
    AD_CLICKS,
    LOGINS,
    ORDERS,
    RECEIPTS,
    MARKETING,
    ACCESS_LINES,
    FEED_LINES,
    TEXT_LINES,
    SENSOR_TOPIC,
    NUMBER_LISTS,
)

# Log schema for each raw feed. Producers send `category_id` as a 32-bit integer.
FEEDS = {
    "sensor": SENSOR_READINGS,
    "behavior": LogSpec(
        USER_BEHAVIOR.name,
        USER_BEHAVIOR.types | {"category_id": "int"},
        USER_BEHAVIOR.fields,
    ),
    "ad_click": AD_CLICKS,
    "login": LOGINS,
    "order": ORDERS,
    "receipt": RECEIPTS,
}
