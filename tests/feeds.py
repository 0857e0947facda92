"""File-source test harness for streaming jobs."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from millrace.logs import LogSpec
from millrace.sinks.tables import AppendTable
from millrace.storage import SharedPath
from millrace.streaming.job import StreamOptions
from tests.support import collect_sorted_rows, write_log


class Feed:
    """Write input batches to a source folder, run a streaming job on it and read the job's output."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.source = folder / "feed"
        self.output = folder / "output"
        self._rows = 0

    def deliver(self, log: LogSpec, *records: tuple) -> None:
        rows = [
            (self._rows + offset, *record) for offset, record in enumerate(records, 1)
        ]
        self._rows += len(rows)
        write_log(
            self.source / log.name / f"{self._rows}.parquet",
            log,
            rows,
            ["seq", *log.fields],
        )

    def run(self, job: Callable, mode: str = "drain", **job_kwargs) -> list[tuple]:
        return collect_sorted_rows(
            job(
                self.spark,
                str(self.source),
                str(self.output),
                StreamOptions(mode),
                **job_kwargs,
            )
        )

    def appended(self, name: str, *columns: str) -> list[tuple]:
        table = AppendTable(SharedPath(self.spark, str(self.output / name)))
        return collect_sorted_rows(table.read(), *columns) if table.batches() else []

    def state(self, table: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            self.spark.read.parquet(str(self.output / "_state" / table)), *columns
        )

    @contextmanager
    def following(
        self, job: Callable, interval: float = 0.1, **job_kwargs
    ) -> Iterator[Callable]:
        """Run the job in a background thread and yield a function that polls until a condition holds."""
        options = StreamOptions("follow", interval=interval)
        self.source.mkdir(exist_ok=True)

        def wait_until(condition: Callable[[], bool]) -> None:
            deadline = time.monotonic() + 120
            while not condition():
                assert not future.done(), future.result()
                assert time.monotonic() < deadline
                time.sleep(0.3)

        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(
                job,
                self.spark,
                str(self.source),
                str(self.output),
                options,
                **job_kwargs,
            )
            try:
                yield wait_until
            finally:
                options.stop.set()
            future.result()
        assert not self.spark.streams.active
