"""Tests for operators that take user-defined functions, using groups that span Arrow batches and slices."""

import random
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from millrace.jobs import sensors
from millrace.operators.process import KeyedLogic, StateSummarizer, process_by_key
from millrace.operators.records import (
    TaskFunction,
    flat_map_records,
    map_with_task_function,
    map_records,
)
from millrace.operators.reduce import (
    Aggregate,
    aggregate_by_key,
    reduce_by_key,
    rolling_reduce,
)
from millrace.operators.windows import process_windows
from millrace.session import default_settings
from millrace.sources.collection import from_collection
from tests.support import assert_same_rows, query_rows, collect_sorted_rows

_rng = random.Random(4)
LOG = [
    (_rng.choice(["hot"] * 8 + [None, "", "a", "b"]), _rng.randrange(10))
    for _ in range(400)
]


@pytest.fixture(autouse=True)
def tiny_batches(spark, tiny_slices) -> Iterator[None]:
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        yield


@pytest.fixture
def rows(spark):
    return from_collection(spark, LOG, "key string, value bigint")


def values_by_key() -> dict:
    return {key: [value for row_key, value in LOG if row_key == key] for key, _ in LOG}


def test_reduce_preserves_large_integer_precision(rows):
    large_values_df = rows.select("key", (F.col("value") + 2**53).alias("total"))
    reduced_df = reduce_by_key(large_values_df, ["key"], lambda a, b: a + b)
    assert dict(collect_sorted_rows(reduced_df)) == {
        key: sum(values) + len(values) * 2**53
        for key, values in values_by_key().items()
    }


def test_aggregate_by_key_applies_user_defined_aggregate(rows):
    negated_sum_of_squares = Aggregate(
        create=lambda: {"squares": 0},
        add=lambda acc, record: {"squares": acc.squares + record.value * record.value},
        merge=lambda a, b: a + b,
        result=lambda acc: {"negated": -acc.squares},
        accumulator_schema="squares bigint",
        result_schema="negated bigint",
    )
    expected = {
        key: -sum(value * value for value in values)
        for key, values in values_by_key().items()
    }
    assert (
        dict(
            collect_sorted_rows(aggregate_by_key(rows, ["key"], negated_sum_of_squares))
        )
        == expected
    )


def test_rolling_reduce_preserves_operand_order(rows):
    strings_df = rows.withColumn("value", F.col("value").cast("string"))
    acc_by_key, expected = defaultdict(str), []
    for seq, (key, value) in enumerate(LOG, 1):
        acc_by_key[key] += str(value)
        expected.append((seq, key, acc_by_key[key]))
    assert (
        collect_sorted_rows(
            rolling_reduce(
                strings_df, ["key"], lambda a, b: {"value": a.value + b.value}
            )
        )
        == expected
    )


@pytest.mark.parametrize("has_shortcut", [True, False])
def test_process_by_key_matches_sequential_processing(rows, has_shortcut):
    def process_record(key, state, record):
        digits = state[0] + str(record.value)
        return (digits,), [
            (record.seq, *key, digits, TaskContext.get().partitionId())
        ] * (record.value % 3)

    summarizer = StateSummarizer(
        lambda key, records: "".join(str(record.value) for record in records),
        lambda a, b: (a[0] + b,),
    )
    logic = KeyedLogic(
        process_record,
        ("",),
        "digits string",
        "seq bigint, key string, digits string, task int",
    )
    actual = collect_sorted_rows(
        process_by_key(
            rows,
            ["key"],
            replace(logic, shortcut=summarizer) if has_shortcut else logic,
        )
    )

    state_by_key, expected = defaultdict(str), []
    for seq, (key, value) in enumerate(LOG, 1):
        state_by_key[key] += str(value)
        expected += [(seq, key, state_by_key[key])] * (value % 3)
    assert [row[:3] for row in actual] == expected
    assert (
        len({partition_id for _, key, _, partition_id in actual if key == "hot"}) > 1
    ) == has_shortcut


def test_map_and_flat_map_preserve_record_values(spark):
    schema = "number bigint, text string, list array<int>, share double, flag boolean"
    records = [
        (None,) * 5,
        (0, "\U0001f30a", [2, 3], -1.0, False),
        (2**63 - 1, "", [1, None], 0.5, True),
    ]
    df = from_collection(spark, records, schema).coalesce(1)
    assert (
        collect_sorted_rows(map_records(df, lambda record: record[1:], schema))
        == records
    )
    elements_df = flat_map_records(
        df, lambda record: [(element,) for element in record.list or []], "each int"
    )
    assert collect_sorted_rows(elements_df) == [(None,), (1,), (2,), (3,)]


def test_window_function_receives_bounds_and_rows_in_arrival_order(spark):
    def describe_window(key, start, end, records):
        yield int(start.timestamp()), int(end.timestamp()), [
            record.ts for record in records
        ]

    df = from_collection(spark, [102, 100], "ts bigint")
    windows_df = process_windows(
        df,
        describe_window,
        "start int, end int, times array<int>",
        F.timestamp_seconds("ts"),
        10,
        3,
    )
    assert collect_sorted_rows(windows_df) == [
        (93, 103, [102, 100]),
        (96, 106, [102, 100]),
        (99, 109, [102, 100]),
        (102, 112, [102]),
    ]


def test_teardown_runs_once_after_error(spark, tmp_path):
    call_log_path = tmp_path / "journal"

    class FailingTaskFunction(TaskFunction):
        def setup(self, context):
            self.steps = ["setup"]

        def map(self, record):
            self.steps.append("map")
            return (1 // (1 - record.id),)

        def teardown(self):
            with call_log_path.open("a") as file:
                file.write(" ".join([*self.steps, "teardown"]))

    with pytest.raises(PythonException, match="ZeroDivisionError"):
        map_with_task_function(
            spark.range(3, numPartitions=1), FailingTaskFunction(), "result int"
        ).collect()
    assert call_log_path.read_text() == "setup map map teardown"


def test_readings_are_tagged_with_task_and_per_task_row_number(
    spark, awkward_logs, tmp_path
):
    spark.read.parquet(f"{awkward_logs}/sensor_readings.parquet").repartition(
        3
    ).write.parquet(str(tmp_path / "log"))
    mapped_rows = collect_sorted_rows(
        sensors.map_with_task_context(spark, str(tmp_path / "log"))
    )
    expected = query_rows(awkward_logs, "SELECT seq, ts, vc FROM sensor_readings")
    assert_same_rows(
        [(seq, ts, level) for seq, _, _, ts, level in mapped_rows], expected
    )
    row_numbers_by_task = defaultdict(list)
    for _, task, row_number, _, _ in mapped_rows:
        row_numbers_by_task[task].append(row_number)
    assert len(row_numbers_by_task) > 1
    assert all(
        sorted(row_numbers) == list(range(1, len(row_numbers) + 1))
        for row_numbers in row_numbers_by_task.values()
    )
