"""Detect high-water episodes using custom keyed logic that writes to two outputs with different schemas."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.sensors.readings import (
    ALARM_LEVEL,
    READING_COLUMNS,
    SENSOR_KEYS,
    stream_readings,
)
from millrace.logs import SENSOR_READINGS
from millrace.operators.process import (
    MAIN_OUTPUT,
    SideOutput,
    KeyedLogic,
    StateSummarizer,
    select_output,
    with_side_outputs,
)
from millrace.operators.routing import union_all
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.job import DEFAULT_REPLAY_OPTIONS, StreamJob, StreamOptions
from millrace.streaming.ordered import incremental_process

ALARM = "alarm"
_ALARM_SCHEMA = (
    "seq bigint, id string, reading_count bigint, peak_level int, ended_seq bigint"
)
_EPISODE_STATE_SCHEMA = "first_seq bigint, readings bigint, peak int"
_NO_EPISODE = (None, 0, None)


def _merge_episodes(earlier: tuple, later: tuple) -> tuple:
    if _NO_EPISODE in (earlier, later):
        return later if earlier == _NO_EPISODE else earlier
    return earlier[0], earlier[1] + later[1], max(earlier[2], later[2])


def build_episode_logic(level: int = ALARM_LEVEL) -> KeyedLogic:
    """Build logic that passes through readings below `level` and emits a side-output alarm per run at or above it."""

    def build_alarms(
        key: tuple, episode: tuple, ended_seq: int | None = None
    ) -> list[SideOutput]:
        return (
            []
            if episode == _NO_EPISODE
            else [SideOutput(ALARM, (episode[0], *key, *episode[1:], ended_seq))]
        )

    def handle_reading(
        key: tuple, episode: tuple, reading: tuple
    ) -> tuple[tuple, list[tuple]]:
        if reading.vc >= level:
            return _merge_episodes(episode, (reading.seq, 1, reading.vc)), []
        return _NO_EPISODE, [
            (reading.seq, *key, reading.ts, reading.vc),
            *build_alarms(key, episode, reading.seq),
        ]

    def summarize(key: tuple, readings: Iterator[tuple]) -> tuple[tuple, bool]:
        episode, is_continuous = _NO_EPISODE, True
        for reading in readings:
            episode = handle_reading(key, episode, reading)[0]
            is_continuous = is_continuous and reading.vc >= level
        return episode, is_continuous

    def advance(episode: tuple, summary: tuple[tuple, bool]) -> tuple:
        last_episode, is_continuous = summary
        return _merge_episodes(episode, last_episode) if is_continuous else last_episode

    main_schema = SENSOR_READINGS.schema("seq", *READING_COLUMNS)
    return KeyedLogic(
        handle_reading,
        _NO_EPISODE,
        _EPISODE_STATE_SCHEMA,
        main_schema,
        StateSummarizer(summarize, advance),
        on_end=build_alarms,
    )


def high_water_episodes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    *,
    level: int = ALARM_LEVEL,
    logic: KeyedLogic | None = None,
    side_outputs: dict[str, str] | None = None,
) -> DataFrame:
    """Pass through a stream's normal readings, and emit one alarm per high-water episode when it or the input ends.

    Custom `logic` may emit `SideOutput` rows to `side_outputs`, a mapping of output names to schemas. Each output
    is written to its own table; the result is their union, with a `route` column identifying the output.
    """
    job, side_outputs = StreamJob(spark, output, options), side_outputs or {
        ALARM: _ALARM_SCHEMA
    }
    routed_logic = with_side_outputs(
        logic or build_episode_logic(level), **side_outputs
    )
    state = job.keyed_rows(SENSOR_KEYS, routed_logic.has_state())
    tables = {name: job.append_table(name) for name in (MAIN_OUTPUT, *side_outputs)}

    def process_batch(batch: MicroBatch) -> None:
        emitted = incremental_process(batch, state, routed_logic)
        for name, table in tables.items():
            table.write(select_output(emitted, name), batch.number)

    job.run(
        stream_readings(job, source, "seq", *READING_COLUMNS), process_batch, flush=True
    )
    combined = union_all(
        {name: table.read() for name, table in tables.items()}, "route", pad=True
    )
    first_col, *other_cols = combined.drop("route").columns
    return combined.select(first_col, "route", *other_cols)
