"""Tests that a KeyedLogic shortcut yields the same state as record-by-record processing at every split point."""

from collections import namedtuple
from functools import reduce
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.jobs.orders.reconcile import build_matching_logic
from millrace.jobs.sensors.alerts import (
    build_sensor_time_alert_logic,
    build_watermark_alert_logic,
)
from millrace.jobs.sensors.episodes import build_episode_logic
from millrace.jobs.sensors.timers import report_silence, build_inactivity_logic
from millrace.operators.process import KeyedLogic
from millrace.streaming.timers import _firing_timers

Reading = namedtuple("Reading", "seq ts vc watermark previous", defaults=[None])
Arrival = namedtuple("Arrival", "seq input_no order_id pay_channel")
KEY = ("key",)
MANY_EXAMPLES = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def assert_shortcut_matches_at_every_split(
    logic: KeyedLogic, records: list[tuple]
) -> None:
    def compute_state(prefix: list[tuple]) -> tuple:
        return reduce(
            lambda state, record: logic.handle(KEY, state, record)[0],
            prefix,
            logic.initial,
        )

    for split_index in range(len(records)):
        summary = logic.shortcut.summarize(KEY, iter(records[split_index:]))
        assert logic.shortcut.advance(
            compute_state(records[:split_index]), summary
        ) == compute_state(records)


@MANY_EXAMPLES
@given(
    st.lists(
        st.tuples(
            st.integers(0, 4),
            st.sampled_from([0, 0, 0, 2, 7]),
            st.sampled_from([0] * 9 + [1, -1]),
        )
    )
)
def test_sensor_shortcuts_match_sequential_processing(steps):
    watermarks, levels = (
        list(accumulate(step[field_index] for step in steps)) for field_index in (0, 2)
    )
    readings = [
        Reading(
            seq,
            watermarks[seq] - delay,
            levels[seq],
            watermarks[seq - 1] if seq else None,
        )
        for seq, (_, delay, _) in enumerate(steps)
    ]
    assert_shortcut_matches_at_every_split(build_sensor_time_alert_logic(5), readings)
    assert_shortcut_matches_at_every_split(build_watermark_alert_logic(5), readings)
    assert_shortcut_matches_at_every_split(build_episode_logic(level=1), readings)
    assert_shortcut_matches_at_every_split(
        _firing_timers(build_inactivity_logic(3), report_silence, "ts", at_end=False),
        readings,
    )


@MANY_EXAMPLES
@given(st.lists(st.integers(0, 1)))
def test_reconciliation_shortcut_matches_sequential_processing(sides):
    assert_shortcut_matches_at_every_split(
        build_matching_logic(),
        [Arrival(seq, side, seq, None) for seq, side in enumerate(sides)],
    )
