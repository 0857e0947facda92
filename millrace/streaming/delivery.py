"""Micro-batch processing with state persisted between batches.

Spark's state store is used wherever a job can be expressed as an aggregation or join. It does not support jobs
whose watermark advances with every row, or that must split a hot key, so those persist their state between
batches as ordinary tables. A batch reads only the previous batch's tables, so a retry gives the same result.
"""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.sinks.tables import write_table
from millrace.storage import OwnFolders, SharedPath, scratch_scope

_MANIFEST = "manifest.json"


class InputAfterEndError(RuntimeError):
    """Raised when input arrives after end of input, since it would invalidate the job's final results."""


class MicroBatch:
    """The `rows` of micro-batch `number`. If `is_last`, there are none and the input has ended.

    `values` holds small JSON values, which pass to the next delivery as the step leaves them.
    """

    def __init__(
        self, rows: DataFrame, number: int, state_dir: SharedPath, is_last: bool = False
    ):
        self.rows = rows
        self.number = number
        self.is_last = is_last
        self._before = state_dir / str(number - 1)
        self._after = state_dir / str(number)
        manifest = json.loads((self._before / _MANIFEST).read_text()) if number else {}
        self.values: dict[str, Any] = manifest.get("values", {})
        self._schemas_before: dict[str, dict] = manifest.get("tables", {})
        self._schemas_after: dict[str, dict] = {}
        self._cached: list[DataFrame] = []

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache `rows` for reuse by several outputs until this batch completes.

        Required for the output of a stateful query. Rows read directly from Parquet are faster to rescan.
        """
        self._cached.append(rows.persist())
        return rows

    def recall(self, name: str) -> DataFrame | None:
        """Load the state table that the previous batch saved as `name`, or return None if there is none."""
        if name not in self._schemas_before:
            return None
        reader = self.rows.sparkSession.read.schema(
            StructType.fromJson(self._schemas_before[name])
        )
        return reader.parquet(str(self._before / name))

    def with_recalled(self, name: str, rows: DataFrame) -> DataFrame:
        """Union `rows` with the previous batch's state table `name`, filling missing columns with nulls."""
        state_df = self.recall(name)
        return (
            rows
            if state_df is None
            else rows.unionByName(state_df, allowMissingColumns=True)
        )

    def carry(self, name: str, rows: DataFrame) -> None:
        """Save `rows` as state table `name` for the next batch. Tables that are not saved again are dropped."""
        if not self.is_last:
            write_table(rows, self._after / name)
            self._schemas_after[name] = rows.schema.jsonValue()

    def advance_clock(
        self, rows: DataFrame, time: Column | str, name: str = "clock"
    ) -> tuple[int | None, int | None]:
        """Update the stream's maximum `time` with `rows` and return its previous and new values."""
        previous_max = self.values.get(name)
        if not self.is_last:
            self.values[name] = rows.agg(
                F.greatest(F.max(time), F.lit(previous_max))
            ).first()[0]
        return previous_max, self.values.get(name)

    def commit(self) -> None:
        """Write the manifest that makes this batch's state visible to the next batch."""
        (self._after / _MANIFEST).write_text(
            json.dumps({"values": self.values, "tables": self._schemas_after})
        )

    def release(self) -> None:
        for df in reversed(self._cached):
            df.unpersist()


BatchHandler = Callable[[MicroBatch], None]


class MicroBatchRunner:
    """Calls a job's batch handler for each micro-batch of a stream."""

    def __init__(self, handler: BatchHandler, state_dir: SharedPath):
        self._step, self._carried = handler, state_dir
        self._ended = state_dir / "ended"
        self._finished = state_dir / "finished"
        self._versions = OwnFolders()

    def __call__(self, rows: DataFrame, number: int) -> None:
        if self._ended.exists():
            raise InputAfterEndError(
                "this job's input has ended; give further input a new state and output folder"
            )
        self._versions.make(self._carried / str(number))
        batch = MicroBatch(rows, number, self._carried)
        self._run(batch)
        batch.commit()
        # Retain the previous state version in case Spark retries this batch.
        self._versions.remove(keep_newest=2)

    def handled(self) -> int:
        """Return the number of batches committed by this and earlier runs."""
        return max(
            (
                int(path.parent.name) + 1
                for path in self._carried.glob(f"*/{_MANIFEST}")
            ),
            default=0,
        )

    def finish(self, schema: StructType) -> None:
        """Tell the step, once, that the input has ended. What it then publishes is final: later input is refused."""
        if not self._finished.exists():
            self._ended.write_text("")
            self.run_without_rows(schema)
            self._finished.write_text("")

    def run_without_rows(self, schema: StructType) -> None:
        """Call the handler with an empty final batch, which uses the next batch number and saves no state."""
        empty_df = self._carried.spark.createDataFrame([], schema).limit(0)
        self._run(MicroBatch(empty_df, self.handled(), self._carried, is_last=True))

    def _run(self, batch: MicroBatch) -> None:
        with scratch_scope():
            try:
                self._step(batch)
            finally:
                batch.release()
