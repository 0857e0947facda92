"""Tests that run every job accepting user-defined logic with a non-default implementation."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from millrace.jobs import ingest, orders, sensors, shaping, traffic
from millrace.logs import ORDERS, RECEIPTS, SENSOR_READINGS
from millrace.operators.process import SideOutput, KeyedLogic, StateSummarizer
from millrace.operators.reduce import Aggregate
from millrace.streaming.job import StreamOptions
from millrace.streaming.state import StatefulLogic
from tests.support import get_physical_plan, collect_sorted_rows, write_lines, write_log

pytestmark = pytest.mark.usefixtures("few_partitions")

LEVELS = [1, 2, 1, 2, 1, 2, 7, 8, 9]
TWO_BATCH_OPTIONS = StreamOptions(deliveries=2)


@pytest.fixture(scope="module")
def readings(tmp_path_factory) -> str:
    """Write readings for one sensor, two seconds apart via alternating gateways, and return the folder."""
    folder = tmp_path_factory.mktemp("readings")
    rows = [
        (seq, ("east", "west")[seq % 2], seq * 10**6, "s", 2 * seq, level)
        for seq, level in enumerate(LEVELS)
    ]
    write_log(folder / "sensor_readings.parquet", SENSOR_READINGS, rows)
    return str(folder)


@pytest.mark.parametrize("deliveries", [1, 3, 7])
def test_stateful_logic_receives_every_reading(spark, readings, deliveries):
    def keep_last_five(key, chunks, state):
        new_readings = sorted(
            pair
            for chunk in chunks
            for pair in zip(chunk.seq.tolist(), chunk.vc.tolist())
        )
        state.items = [*state.items, *(level for _, level in new_readings)][-5:]
        state.value = (state.value or 0) + len(new_readings)
        yield *key, state.items, state.value

    logic = StatefulLogic(
        keep_last_five, "id string, levels array<bigint>, seen bigint"
    )
    result = sensors.keyed_state(
        spark, readings, options=StreamOptions(deliveries=deliveries), logic=logic
    )
    assert collect_sorted_rows(result) == [("s", LEVELS[-5:], len(LEVELS))]


def test_keyed_logic_with_on_end_callback(spark, readings):
    logic = KeyedLogic(
        lambda key, state, reading: (
            (reading.vc,),
            [(reading.seq,)] if reading.vc < state[0] else [],
        ),
        (0,),
        "level int",
        "fell_at bigint",
        on_end=lambda key, state: [(-state[0],)],
    )
    assert collect_sorted_rows(
        sensors.keyed_process_count(
            spark, readings, options=TWO_BATCH_OPTIONS, logic=logic
        )
    ) == [(-9,), (2,), (4,)]


def test_side_outputs_with_custom_schema(spark, readings):
    def process_reading(key, state, reading):
        note = SideOutput("notes", (reading.seq, f"level {reading.vc}"))
        return state, {0: [(reading.seq,)], 8: [note]}.get(reading.seq, [])

    logic = KeyedLogic(process_reading, (0,), "unused int", "seq bigint")
    side_schemas = {"notes": "seq bigint, note string"}
    result = sensors.high_water_episodes(
        spark,
        readings,
        options=TWO_BATCH_OPTIONS,
        logic=logic,
        side_outputs=side_schemas,
    )
    assert collect_sorted_rows(result) == [(0, "main", None), (8, "notes", "level 9")]


def test_timer_callback_can_register_next_timer(spark, readings):
    def add_level(key, state, reading):
        return (state[0] + reading.vc, state[1] or [reading.ts + 7]), []

    def emit_and_reschedule(key, state, timer_ts, at_end):
        return (0, [timer_ts + 7]), [(timer_ts, state[0], at_end)]

    logic = KeyedLogic(
        add_level,
        (0, []),
        "total int, timers array<bigint>",
        "due bigint, total int, at_end boolean",
    )
    result = sensors.sensor_silence_alerts(
        spark,
        readings,
        options=TWO_BATCH_OPTIONS,
        logic=logic,
        on_timer=emit_and_reschedule,
    )
    assert collect_sorted_rows(result) == [
        (7, 7, False),
        (14, 17, False),
        (21, 9, True),
    ]


def test_watermark_predicate_can_reference_any_column(spark, readings):
    result = sensors.watermark_punctuated(
        spark, readings, announces="Gateway = 'west' AND vc < 8"
    )
    assert [
        watermark for _, watermark in collect_sorted_rows(result, "seq", "watermark_ts")
    ] == [None, None, 2, 2, 6, 6, 10, 10, 10]


@pytest.mark.parametrize(
    "job", [sensors.rolling_level_reduce, sensors.rolling_level_reduce_stream]
)
def test_custom_reducer_computes_running_product(spark, readings, job):
    result = job(
        spark,
        readings,
        combine=lambda a, b: b.assign(level_sum=a.level_sum * b.level_sum),
    )
    assert [
        product for _, product in collect_sorted_rows(result, "seq", "level_sum")
    ] == np.cumprod(LEVELS).tolist()


@pytest.mark.parametrize(
    "job", [sensors.window_reduce, sensors.window_aggregate_stream]
)
def test_custom_reducer_computes_product_per_window(spark, readings, job):
    result = job(spark, readings, combine=lambda a, b: a * b)
    assert collect_sorted_rows(result, "level_sum") == [(4,), (1008,)]


@pytest.mark.parametrize(
    "job", [sensors.window_aggregate, sensors.window_aggregate_stream]
)
def test_custom_aggregate_computes_sum_of_squares_per_window(spark, readings, job):
    sum_of_squares = Aggregate(
        lambda: {"total": 0},
        lambda acc, reading: {"total": acc.total + reading.vc * reading.vc},
        lambda a, b: a + b,
        lambda acc: {"negated": -acc.total},
        "total bigint",
        "negated bigint",
    )
    assert collect_sorted_rows(job(spark, readings, aggregate=sum_of_squares)) == [
        ("s", 10, -11),
        ("s", 20, -198),
    ]


@pytest.mark.parametrize(
    "job", [sensors.window_contents, sensors.window_contents_stream]
)
def test_custom_window_function_returns_first_level(spark, readings, job):
    schema = "window_end timestamp, level int"
    result = job(
        spark,
        readings,
        report=lambda key, start, end, rows: [(end, next(rows).vc)],
        schema=schema,
    )
    assert collect_sorted_rows(result) == [(5, 1), (10, 2), (15, 2), (20, 9)]


@pytest.mark.parametrize(
    "job", [orders.reconcile_in_arrival_order, orders.reconcile_in_arrival_order_stream]
)
def test_custom_handlers_with_state_summarizer(spark, tmp_path, tiny_slices, job):
    def store_payment(key, state, payment):
        return (payment.seq, payment.order_id, None, None), []

    def match_without_clearing_state(key, state, receipt):
        return state, [(state[0], receipt.seq, *key, state[1], receipt.pay_channel)]

    summarizer = StateSummarizer(
        lambda key, rows: [
            store_payment(key, None, row)[0] for row in rows if not row.input_no
        ][-1:],
        lambda state, summary: summary[0] if summary else state,
    )
    receipt_seqs = [seq for seq in range(200) if seq % 100]
    write_log(
        tmp_path / "order_log.parquet",
        ORDERS,
        [(seq, seq, "pay", "hot", 0) for seq in (0, 100)],
    )
    write_log(
        tmp_path / "receipt_log.parquet",
        RECEIPTS,
        [(seq, "hot", "card", 0) for seq in receipt_seqs],
    )
    result = job(
        spark,
        str(tmp_path),
        on_payment=store_payment,
        on_receipt=match_without_clearing_state,
        shortcut=summarizer,
    )
    assert collect_sorted_rows(result, "receipt_seq", "order_seq") == [
        (seq, seq // 100 * 100) for seq in receipt_seqs
    ]
    assert (
        job is not orders.reconcile_in_arrival_order
        or "shufflepartitionidpassthrough" in get_physical_plan(result)
    )


def test_custom_line_count_function(spark, tmp_path):
    write_lines(tmp_path / "lines.txt", ["ab", "cde"])
    result = traffic.page_views_from_lines(
        spark, str(tmp_path), tally=lambda line: [(1, 2)] * len(line)
    )
    assert collect_sorted_rows(result) == [(5, 10)]


def test_custom_map_function_per_input(spark):
    result = shaping.connect_two_inputs(
        spark,
        "unused",
        readings=[("s", 1, 5)],
        lists=[[7, 8]],
        map_readings=lambda df: df.select(F.col("vc").alias("value")),
        map_lists=lambda df: df.select(F.size("numbers").alias("value")),
    )
    assert collect_sorted_rows(result, "value") == [(2,), (5,)]


def test_custom_data_source(spark, readings):
    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"sent": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, {"sent": 2}), {"sent": 2}

        def readBetweenOffsets(self, start, end):
            return iter(
                [(seq, "own", seq, 0) for seq in range(start["sent"], end["sent"])]
            )

    class TwoReadings(DataSource):
        def schema(self):
            return self.options["columns"]

        def simpleStreamReader(self, schema):
            return Reader()

    result = ingest.custom_source_stream(spark, readings, reader=TwoReadings)
    assert collect_sorted_rows(result, "seq", "id") == [(0, "own"), (1, "own")]
