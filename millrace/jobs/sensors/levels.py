"""Running aggregates and keyed state per sensor, updated on every reading."""

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.sensors.readings import (
    READING_COLUMNS,
    SENSOR_KEYS,
    read_readings,
    stream_readings,
)
from millrace.operators.ordered import Running
from millrace.operators.process import KeyedLogic, StateSummarizer
from millrace.operators.records import combine_batches, positions_in_run
from millrace.operators.reduce import Combine, Fields, rolling_reduce
from millrace.operators.rolling import with_running_aggregates
from millrace.sinks.tables import publish_table
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions
from millrace.streaming.ordered import (
    incremental_process,
    incremental_reduce,
    incremental_running_aggregates,
)
from millrace.streaming.state import KeyState, StatefulLogic, with_keyed_state

_RECENT_LEVEL_COUNT = 3


def _min_max_aggregates() -> dict[str, Running]:
    return {
        "min_level": Running.min(F.col("vc")),
        "max_level": Running.max(F.col("vc")),
    }


def rolling_level_extremes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each sensor's running minimum and maximum level after every reading."""
    extremes_df = with_running_aggregates(
        read_readings(spark, source, "seq", "id", "vc"),
        SENSOR_KEYS,
        **_min_max_aggregates(),
    )
    return publish_table(extremes_df.drop("vc"), output, "extremes")


def rolling_level_extremes_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
) -> DataFrame:
    """Compute each sensor's running minimum and maximum level after every reading of a stream."""
    job = StreamJob(spark, output, options)
    state = job.keyed_rows(SENSOR_KEYS)
    return job.append_results(
        stream_readings(job, source, "seq", "id", "vc"),
        lambda batch: incremental_running_aggregates(
            batch, state, **_min_max_aggregates()
        ).drop("vc"),
        "extremes",
    )


def add_and_stamp(so_far: pd.DataFrame, reading: pd.DataFrame) -> Fields:
    """Sum the levels and timestamp the result with the later reading's arrival time."""
    arrival_ts = reading.arrival_ts
    return {
        "stamped_at": arrival_ts,
        "level_sum": so_far.level_sum + reading.level_sum,
        "arrival_ts": arrival_ts,
    }


def _to_level_sums(readings_df: DataFrame) -> DataFrame:
    event_ts = F.timestamp_seconds("ts")
    level = F.col("vc").cast("bigint")
    return readings_df.select(
        "seq",
        "id",
        event_ts.alias("stamped_at"),
        level.alias("level_sum"),
        "arrival_ts",
    )


def rolling_level_reduce(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    combine: Combine = add_and_stamp,
) -> DataFrame:
    """Reduce each sensor's readings with `combine`, emitting every intermediate result."""
    records_df = _to_level_sums(
        read_readings(spark, source, "seq", *READING_COLUMNS, "arrival_ts")
    )
    return publish_table(
        rolling_reduce(records_df, SENSOR_KEYS, combine).drop("arrival_ts"),
        output,
        "level_sums",
    )


def rolling_level_reduce_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    combine: Combine = add_and_stamp,
) -> DataFrame:
    """Reduce each sensor's streaming readings with `combine`, emitting every intermediate result."""
    job = StreamJob(spark, output, options)
    records_df = _to_level_sums(
        stream_readings(job, source, "seq", *READING_COLUMNS, "arrival_ts")
    )
    state = job.keyed_rows(SENSOR_KEYS)
    return job.append_results(
        records_df,
        lambda batch: incremental_reduce(batch, state, combine).drop("arrival_ts"),
        "level_sums",
    )


def _number_reading(
    key: tuple, state: tuple, reading: tuple
) -> tuple[tuple, list[tuple]]:
    reading_number = state[0] + 1
    return (reading_number,), [
        (reading.seq, *key, reading.ts, reading.vc, reading_number)
    ]


READING_NUMBER_LOGIC = KeyedLogic(
    _number_reading,
    initial=(0,),
    state_schema="readings bigint",
    output_schema="seq bigint, id string, ts bigint, vc int, reading_no bigint",
    shortcut=StateSummarizer(
        lambda key, readings: sum(1 for _ in readings),
        lambda state, count: (state[0] + count,),
    ),
)


def keyed_process_count(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    logic: KeyedLogic = READING_NUMBER_LOGIC,
) -> DataFrame:
    """Apply `logic` to every reading of a stream with per-sensor state; the default numbers the readings."""
    job = StreamJob(spark, output, options)
    readings_df = stream_readings(job, source, "seq", "id", optional=["ts", "vc"])
    state = job.keyed_rows(SENSOR_KEYS, logic.has_state())
    return job.append_results(
        readings_df,
        lambda batch: incremental_process(batch, state, logic),
        "emitted",
        flush=bool(logic.on_end),
    )


def _preaggregate_levels(stream: DataFrame) -> DataFrame:
    """Keep each sensor's most recent readings, and pre-aggregate older ones into a `readings` count per level."""
    counted_df = stream.withColumn("readings", F.lit(1).cast("bigint"))
    return counted_df.mapInArrow(
        lambda batches: combine_batches(batches, _merge_older_readings),
        counted_df.schema,
    )


def _merge_older_readings(batch: pa.RecordBatch) -> pa.RecordBatch:
    sorted_batch = batch.sort_by([("id", "ascending"), ("seq", "descending")])
    recency_rank = pa.array(
        positions_in_run(sorted_batch, SENSOR_KEYS).clip(max=_RECENT_LEVEL_COUNT)
    )
    grouped = pa.table(sorted_batch.append_column("age", recency_rank)).group_by(
        ["id", "vc", "age"], use_threads=False
    )
    aggregated = grouped.aggregate([("seq", "max"), ("readings", "sum")]).select(
        ["seq_max", "id", "vc", "readings_sum"]
    )
    return pa.record_batch(
        [column.combine_chunks() for column in aggregated.columns], schema=batch.schema
    )


def _update_profile(
    key: tuple, chunks: Iterator[pd.DataFrame], state: KeyState
) -> Iterable[tuple]:
    for chunk in chunks:
        levels = chunk["vc"].tolist()
        state.items = sorted(
            [*map(tuple, state.items), *zip(chunk["seq"].tolist(), levels)]
        )[-_RECENT_LEVEL_COUNT:]
        for level, reading_count in zip(levels, chunk["readings"].tolist()):
            state.entries[level] = state.entries.get(level, 0) + reading_count
    state.value = state.items[-1][1]
    most_common_level = min(
        state.entries, key=lambda level: (-state.entries[level], level)
    )
    recent_levels = ",".join(str(level) for _, level in state.items)
    yield *key, state.value, recent_levels, len(
        state.entries
    ), most_common_level, state.entries[most_common_level]


LEVEL_PROFILE_LOGIC = StatefulLogic(
    _update_profile,
    "id string, last_level int, recent_levels string, distinct_levels bigint, common_level int, common_count bigint",
    value_type="int",
    list_type="array<struct<seq: bigint, level: int>>",
    map_type="map<int, bigint>",
    premerge=_preaggregate_levels,
)


def keyed_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    logic: StatefulLogic = LEVEL_PROFILE_LOGIC,
) -> DataFrame:
    """Maintain value, list and map state per sensor: by default its last level, recent levels and a histogram.

    `logic` receives every reading's `seq`, `id` and `vc`, and can sort by `seq` to restore arrival order.
    """
    job = StreamJob(spark, output, options)
    readings_df = stream_readings(job, source, "seq", "id", "vc")
    return job.keep_current(
        with_keyed_state(readings_df, SENSOR_KEYS, logic), "profiles", SENSOR_KEYS
    )


_RESTART_STREAM_OPTIONS = StreamOptions(restarts=True)


def resumable_count(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = _RESTART_STREAM_OPTIONS,
) -> DataFrame:
    """Count readings per sensor across restarts; each run resumes from the checkpoint and reads only new data."""
    job = StreamJob(spark, output, options)
    counts_df = (
        stream_readings(job, source, "id")
        .groupBy("id")
        .agg(F.count("*").alias("reading_count"))
    )
    return job.keep_current(counts_df, "reading_counts", SENSOR_KEYS)
