"""Per-key value, list and map state and timers for user-defined logic, backed by Spark's state store."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

NO_TIMEOUT = GroupStateTimeout.NoTimeout
EVENT_TIME = GroupStateTimeout.EventTimeTimeout
PROCESSING_TIME = GroupStateTimeout.ProcessingTimeTimeout


@dataclass
class KeyState:
    """Mutable state for one key, held as plain Python objects. Empty state is removed from the state store.

    Add a timestamp to `timers` to register a timer, and remove it to cancel the timer. Timer timestamps and
    the current time `now` are in epoch milliseconds.
    """

    value: Any = None
    items: list = field(default_factory=list)
    entries: dict = field(default_factory=dict)
    timers: set[int] = field(default_factory=set)
    now: int = field(default=0, compare=False)

    def clear(self) -> None:
        self.value, self.items, self.entries, self.timers = None, [], {}, set()


@dataclass(frozen=True)
class StatefulLogic:
    """Callbacks and schemas for a stateful operator.

    `update(key, chunks, state)` is called for each key in a micro-batch and yields output tuples. `chunks` are
    pandas DataFrames of the key's rows, in no particular order. The `*_type` fields are SQL type strings.

    `on_timer(key, timestamp, state)` yields output tuples once the `clock` has passed a timer. `PROCESSING_TIME`
    advances even while the stream is idle. `EVENT_TIME` requires a watermark on the stream, and Spark drops
    rows older than that watermark.

    All rows for a key are shuffled to one task. Logic that does not need every row can supply `premerge` to
    pre-aggregate the stream before that shuffle.
    """

    update: Callable[[tuple, Iterator[pd.DataFrame], KeyState], Iterable[tuple]]
    output_schema: str
    value_type: str = "bigint"
    list_type: str = "array<bigint>"
    map_type: str = "map<string, bigint>"
    on_timer: Callable[[tuple, int, KeyState], Iterable[tuple]] | None = None
    clock: str = NO_TIMEOUT
    premerge: Callable[[DataFrame], DataFrame] | None = None


def with_keyed_state(
    stream: DataFrame, keys: Sequence[str], logic: StatefulLogic
) -> DataFrame:
    """Apply `logic` per key, for use in `update` output mode. State is loaded and saved once per batch."""
    output_schema = StructType.fromDDL(logic.output_schema)
    state_schema = f"value {logic.value_type}, items {logic.list_type}, entries {logic.map_type}, timers array<bigint>"

    def process_group(
        key: tuple, chunks: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state = _load_state(group_state, logic.clock)
        output_rows = (
            [] if group_state.hasTimedOut else list(logic.update(key, chunks, state))
        )
        while state.timers and (next_timer := min(state.timers)) < state.now:
            state.timers.remove(next_timer)
            output_rows += logic.on_timer(key, next_timer, state)
        _save_state(state, group_state, logic.clock)
        if output_rows:
            yield pd.DataFrame(output_rows, columns=output_schema.names, dtype=object)

    df = logic.premerge(stream) if logic.premerge else stream
    return df.groupBy(*keys).applyInPandasWithState(
        process_group, output_schema, state_schema, "update", logic.clock
    )


def _load_state(group_state: GroupState, timeout_conf: str) -> KeyState:
    now = (
        group_state.getCurrentWatermarkMs()
        if timeout_conf == EVENT_TIME
        else group_state.getCurrentProcessingTimeMs()
    )
    if not group_state.exists:
        return KeyState(now=now)
    value, items, entries, timers = group_state.get
    return KeyState(value, items, entries, set(timers), now)


def _save_state(state: KeyState, group_state: GroupState, timeout_conf: str) -> None:
    if state == KeyState():
        group_state.remove()
        return
    group_state.update((state.value, state.items, state.entries, sorted(state.timers)))
    # Spark supports only one timeout per key, so set it to the earliest timer.
    if state.timers and timeout_conf == EVENT_TIME:
        group_state.setTimeoutTimestamp(min(state.timers))
    elif state.timers:
        group_state.setTimeoutDuration(max(min(state.timers) - state.now, 1))
