"""Manage the sources, sinks and checkpointed state of a streaming job."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from threading import Event

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.logs import LogSpec
from millrace.session import default_settings, get_shuffle_partitions
from millrace.sinks.tables import AppendTable, UpsertTable, resolve_output_folder
from millrace.sources.files import stream_log
from millrace.storage import SharedPath
from millrace.streaming.delivery import MicroBatch, BatchHandler, MicroBatchRunner
from millrace.streaming.inbox import LandingFolder
from millrace.streaming.keyed import KeyedStateTable
from millrace.streaming.replay import Replay

MODES = ("replay", "follow", "drain", "finish")

QueryWaiter = Callable[[StreamingQuery, bool], None]

_SPARK_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


@dataclass(frozen=True)
class StreamOptions:
    """Run options for a streaming job.

    The `mode` is one of:

    * `replay`: feed a stored log to the job in `deliveries` micro-batches, then signal end of input.
      With `restarts`, the job is restarted from its checkpoint between micro-batches. A later run with
      the same state processes only the rows appended to the log since.
    * `follow`: poll a live feed every `interval` seconds until `stop` is set.
    * `drain`: process the currently available data and stop. Open windows stay in state for the next run.
    * `finish`: like `drain`, but then signal end of input and flush open windows.

    A job that flushes results at end of input rejects any further input.

    `state` is the folder for the job's checkpoint and state, by default `_state` in its output folder.
    `max_files` limits the number of feed files per micro-batch.
    """

    mode: str = "replay"
    state: str | None = None
    deliveries: int = 3
    restarts: bool = False
    max_files: int | None = None
    interval: float = 1.0
    stop: Event = field(default_factory=Event)

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(
                f"the mode must be one of {', '.join(MODES)}, not {self.mode!r}"
            )
        if self.deliveries < 1:
            raise ValueError(f"at least 1 delivery is needed, not {self.deliveries}")


DEFAULT_REPLAY_OPTIONS = StreamOptions()


class StreamJob:
    """Creates a job's input streams and output tables, and runs its query according to `StreamOptions`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        options: StreamOptions = DEFAULT_REPLAY_OPTIONS,
    ):
        self.spark, self.options = spark, options
        self.output = resolve_output_folder(spark, output)
        self.state = (
            SharedPath(spark, options.state)
            if options.state
            else self.output / "_state"
        )
        self._stored = Replay(self.state / "inputs")
        self._collectors: list[DataStreamWriter] = []

    def read(
        self, source: str, log: LogSpec, *columns: str, order: str = "seq"
    ) -> DataFrame:
        """Read the given columns of `log` as a stream. Replay mode splits the log by the `order` column."""
        if self.options.mode == "replay":
            return self._stored.add(source, log, columns, order)

        feed_df = stream_log(
            self.spark, source, log, *columns, max_files=self.options.max_files
        )
        if feed_df.columns == list(columns):
            return feed_df
        # Raw text has no sequence numbers, so a separate ingestion query assigns them first.
        folder = self.state / "inputs" / log.name
        landing = LandingFolder(folder)
        ingest_writer = feed_df.writeStream.foreachBatch(
            MicroBatchRunner(landing.collect, folder / "carried")
        )
        self._collectors.append(
            ingest_writer.option("checkpointLocation", str(folder / "checkpoint"))
        )
        return landing.stream(log.schema(*columns))

    def append_table(self, name: str) -> AppendTable:
        return AppendTable(self.output / name)

    def upsert_table(self, name: str, keys: Sequence[str]) -> UpsertTable:
        return UpsertTable(self.output / name, keys)

    def keyed_rows(
        self, keys: Sequence[str], is_live: Column | None = None
    ) -> KeyedStateTable:
        return KeyedStateTable(self.state / "keyed", keys, is_live)

    def run(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        flush: bool = False,
    ) -> None:
        """Call `step` with every micro-batch and, with `flush`, once more when the input has ended."""
        runner = MicroBatchRunner(handler, self.state / "carried")
        self.run_writer(stream.writeStream.outputMode(output_mode).foreachBatch(runner))
        input_ended = (
            self.options.mode in ("replay", "finish") and not self.options.stop.is_set()
        )
        with default_settings(self.spark, self._settings()):
            if not runner.handled():
                # Create empty output tables even if there was no input. The first real batch overwrites them.
                runner.run_without_rows(stream.schema)
            elif flush and input_ended:
                runner.finish(stream.schema)

    def append_results(
        self,
        stream: DataFrame,
        transform: Callable[[MicroBatch], DataFrame],
        name: str,
        output_mode: str = "append",
        flush: bool = False,
    ) -> DataFrame:
        """Apply `transform` to each micro-batch, append the results to a table, and return the table."""
        table = self.append_table(name)
        self.run(
            stream,
            lambda batch: table.write(transform(batch), batch.number),
            output_mode,
            flush,
        )
        return table.read()

    def keep_current(
        self, aggregate_df: DataFrame, name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert the changed rows of a streaming aggregate in each micro-batch, and return the table."""
        table = self.upsert_table(name, keys)
        self.run(
            aggregate_df, lambda batch: table.write(batch.rows, batch.number), "update"
        )
        return table.read()

    def append_all(
        self, stream: DataFrame, name: str, waiter: QueryWaiter | None = None
    ) -> DataFrame:
        """Append a stream's rows to a table exactly once, and return the table."""
        table_path = str(self.output / name)
        self.run_writer(
            stream.writeStream.format("parquet").option("path", table_path), waiter
        )
        return self.spark.read.schema(stream.schema).parquet(table_path)

    def run_writer(
        self, writer: DataStreamWriter, waiter: QueryWaiter | None = None
    ) -> None:
        """Run a query whose sink is already configured.

        Replay mode calls `waiter(query, is_last)` after releasing each micro-batch. The default waiter blocks
        until the batch has been processed.
        """
        writers = [
            *self._collectors,
            writer.option("checkpointLocation", str(self.state / "checkpoint")),
        ]
        with default_settings(self.spark, self._settings()):
            if self.options.mode == "replay":
                self._replay(writer, waiter or _process_available)
            elif self.options.mode == "follow":
                self._follow(writers)
            else:
                for stream_writer in writers:
                    with _running_query(
                        stream_writer.trigger(availableNow=True)
                    ) as query:
                        self._watch([query])

    def _replay(self, writer: DataStreamWriter, waiter: QueryWaiter) -> None:
        # Run the query once even without new data, in case a previous run stopped mid-batch.
        pending_batches = self._stored.stage(self.options.deliveries) or [[]]
        # A running query could see one input's batch before another's, so restart it if there are multiple inputs.
        restart_per_batch = self.options.restarts or len(self._stored.inputs) > 1

        def release_next_batch() -> bool:
            if not pending_batches or self.options.stop.is_set():
                return False
            for release in pending_batches.pop(0):
                release()
            return True

        while release_next_batch():
            with _running_query(writer) as query:
                waiter(query, not pending_batches)
                while not restart_per_batch and release_next_batch():
                    waiter(query, not pending_batches)

    def _follow(self, writers: Sequence[DataStreamWriter]) -> None:
        interval = f"{int(self.options.interval * 1000)} milliseconds"
        with ExitStack() as stack:
            self._watch(
                [
                    stack.enter_context(
                        _running_query(w.trigger(processingTime=interval))
                    )
                    for w in writers
                ]
            )

    def _watch(self, queries: Sequence[StreamingQuery]) -> None:
        """Block until a stop is requested or a query terminates, and re-raise any query exception."""
        while all(query.isActive for query in queries) and not self.options.stop.wait(
            0.05
        ):
            pass
        for query in queries:
            if error := query.exception():
                raise error

    def _settings(self) -> dict[str, str]:
        settings = {
            "shuffle.partitions": str(get_shuffle_partitions(self.spark)),
            # Keep state off-heap, checkpoint only each batch's changes, and avoid a lookup on every write.
            "streaming.stateStore.providerClass": f"{_SPARK_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
            "streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
            # Cached micro-batches are too short-lived to benefit from compression.
            "inMemoryColumnarStorage.compressed": "false",
        }
        if self.state.qualified().startswith("file:"):
            # On a mounted file system the default manager spawns a shell process for every rename.
            manager_class = f"{_SPARK_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
            settings["streaming.checkpointFileManagerClass"] = manager_class
        return {f"spark.sql.{name}": value for name, value in settings.items()}


@contextmanager
def _running_query(writer: DataStreamWriter) -> Iterator[StreamingQuery]:
    query = writer.start()
    try:
        yield query
    finally:
        query.stop()


def _process_available(query: StreamingQuery, is_last: bool) -> None:
    # Wait twice: the first call can return on a file listing that started before the batch was released.
    query.processAllAvailable()
    query.processAllAvailable()
