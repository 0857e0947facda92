"""Generate small test logs. All data is synthetic, including the addresses and malformed lines.

The logs are dense with edge cases: a hot key, nulls, duplicates, ties, late rows, timestamps before and after the
Unix epoch, negative sequence numbers, large sequence gaps, and files that are not in arrival order.
"""

import random
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from millrace import logs
from tests.support import write_log

_VALID_NUMBERS = [
    "7",
    "+8",
    "-9",
    "0012",
    "0" * 30 + "5",
    "2147483647",
    "-2147483648",
    "950",
    "1900",
]
_EDGE_NUMBERS = ["2147483648", str(2**63 - 1), str(-(2**63)), str(2**63)]
_INVALID_NUMBERS = [" 1", "1 ", "1.0", "", "+", "\u0663", "1_0", "5\u2028"]
_TEXTS = ["a", "A", "a ", "", "\u00e9", "e\u0301", "\uff5e", "\U0001f30a", '"q"']
_INVALID_TIMESTAMPS = [
    "30/02/2024:10:00:00",
    "01/03/2024:24:00:00",
    "01/03/2024:23:59:60",
    "1/03/2024:00:00:00",
    "",
    "x",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values: Sequence, null_rate: float = 0.04):
        """Return a random value, skewed toward the first, or None with probability `null_rate`."""
        draw = self.random.random()
        return (
            None
            if draw < null_rate
            else values[0] if draw < 0.5 else self.random.choice(values)
        )

    def log(
        self,
        count: int,
        start: int,
        steps: Sequence[int],
        delays: Sequence[int],
        make_row: Callable,
    ) -> list[tuple]:
        """Generate shuffled rows of a sequence number followed by `make_row(event_time, arrival_micros)`."""
        rows, seq, clock = [], -50, start
        for i in range(count):
            seq += 2**55 if i == count - 3 else self.random.randint(1, 3)
            clock += self.random.choice(steps)
            event_time = clock - (
                self.random.choice(delays) if self.random.random() < 0.3 else 0
            )
            is_duplicate = rows and self.random.random() < 0.05
            arrival_micros = clock * 10**6 + self.random.choice([0, 0, 1_000, 999_000])
            rows.append(
                (
                    seq,
                    *(
                        rows[-1][1:]
                        if is_duplicate
                        else make_row(event_time, arrival_micros)
                    ),
                )
            )
        return self.random.sample(rows, len(rows))

    def line(self, log: logs.LogSpec) -> str:
        values_by_field = {
            "event_type": ["create", "pay", "PAY"],
            "behavior": ["pv", "pv ", "buy"],
        }
        fields = [
            (
                self.pick(values_by_field.get(name, _TEXTS), 0)
                if log.types[name] == "string"
                else self.random.choice(
                    _EDGE_NUMBERS + _INVALID_NUMBERS
                    if self.random.random() < 0.15
                    else _VALID_NUMBERS
                )
            )
            for name in log.fields
        ]
        return ",".join(
            self.pick(
                [
                    fields,
                    fields,
                    fields,
                    [*fields, "more", ""],
                    fields[:-1],
                    fields[:2],
                    [],
                ],
                0,
            )
        )

    def feed_line(self, *_) -> tuple:
        feed = self.pick(["order", "receipt", "sensor", *logs.FEEDS, "Sensor", ""], 0)
        return (
            feed,
            f"{self.pick(range(12), 0)}.csv",
            self.line(logs.FEEDS.get(feed, logs.ORDERS)),
        )

    def request(self, event_time: int, _) -> tuple:
        timestamp = datetime.fromtimestamp(event_time, UTC).strftime(
            "%d/%m/%Y:%H:%M:%S"
        )
        if self.random.random() < 0.1:
            timestamp = self.random.choice(_INVALID_TIMESTAMPS)
        line = f"192.0.2.1 - - {timestamp} +0100 GET /{self.pick(_TEXTS, 0)}"
        malformed = [
            f"{line} more",
            f" {line}",
            line.replace(" /", "  /"),
            line.replace(" ", "\t"),
            line[:44] + "  ",
            "",
        ]
        return (self.random.choice(malformed) if self.random.random() < 0.15 else line,)

    def text(self, _, arrival_micros: int) -> tuple:
        words = (
            self.pick([*_TEXTS, " ", "a\tb", "\u00a0"], 0)
            for _ in range(self.pick([1, 0, 2, 5], 0))
        )
        return " ".join(words), arrival_micros

    def messages(self, count: int) -> list[tuple]:
        def make_payload() -> bytes | None:
            encoded = self.line(logs.SENSOR_READINGS).encode()
            return self.pick(
                [encoded] * 12
                + [
                    b"",
                    b"\xff" + encoded,
                    b"\xed\xa0\x80" + encoded,
                    encoded + b",\xc3",
                ]
            )

        unique_messages = [
            (i % 3, i // 3, make_payload(), i * 10**6) for i in range(count)
        ]
        return unique_messages + [self.pick(unique_messages, 0) for _ in range(count)]


def write_edge_case_logs(folder: Path, seed: int) -> None:
    gen = _EdgeCaseGenerator(seed)
    pick = gen.pick
    users = range(-2, 12)
    transactions = ["hot", "HOT", "", *(f"t{n}" for n in range(30))]
    levels = [5, 5, 5, 6, 6, 7, 49, 50, 79, 80, 0, -1, 2**31 - 1]

    def row_factory(*choices: Sequence) -> Callable:
        return lambda event_time, _: (*map(pick, choices), pick([event_time]))

    def make_reading(event_time: int, arrival_micros: int) -> tuple:
        return (
            pick(["east", "west", "East"], 0),
            arrival_micros,
            pick(_TEXTS),
            pick([event_time]),
            pick(levels),
        )

    make_behavior = row_factory(
        users, range(90), range(3), ["pv", "pv", "pv", "PV", "buy"]
    )
    make_app_event = row_factory(users, ["DOWNLOAD", "b_c", "c", ""], ["a", "a_b", ""])
    rows_by_log = {
        logs.USER_BEHAVIOR.name: gen.log(
            700,
            -20_000,
            [0, 1, 20, 60] * 15 + [1800, 1801],
            [1, 300, 4000],
            make_behavior,
        ),
        logs.SENSOR_READINGS.name: gen.log(
            500, -150, [0, 0, 0, 1, 1, 1, 3, 6], [1, 2, 4, 5, 7, 9, 600], make_reading
        ),
        logs.AD_CLICKS.name: gen.log(
            1200,
            -9_000,
            [0, 2, 45],
            [1, 5000],
            row_factory(users, [1, 2], _TEXTS, _TEXTS),
        ),
        logs.LOGINS.name: gen.log(
            500,
            -200,
            [0, 0, 1, 2, 3],
            [1, 2, 9, 10, 11],
            row_factory(users, _TEXTS, ["fail", "success", "FAIL"]),
        ),
        logs.ORDERS.name: gen.log(
            300,
            -9_000,
            [0, 1, 100],
            [900, 901],
            row_factory(range(70), ["create", "pay", "pay", ""], transactions),
        ),
        logs.RECEIPTS.name: gen.log(
            200, -9_000, [0, 1, 200], [1800, 1801], row_factory(transactions, _TEXTS)
        ),
        logs.MARKETING.name: [
            row[1:] for row in gen.log(150, 0, [0, 9], [1], make_app_event)
        ],
        logs.ACCESS_LINES.name: gen.log(
            300, 1_709_251_000, [0, 1, 5, 9], [1, 59, 60, 65, 400, 700], gen.request
        ),
        logs.FEED_LINES.name: gen.log(700, 0, [1], [1], gen.feed_line),
        logs.TEXT_LINES.name: gen.log(250, -100, [0, 0, 1, 3], [1], gen.text),
        logs.SENSOR_TOPIC.name: gen.messages(150),
        logs.NUMBER_LISTS.name: gen.log(
            20,
            0,
            [1],
            [1],
            lambda *_: (pick([[1, None, 1], [], [2**31 - 1, -(2**31)]], 0.2),),
        ),
    }
    for log in logs.ALL_LOGS:
        write_log(folder / f"{log.name}.parquet", log, rows_by_log[log.name])
