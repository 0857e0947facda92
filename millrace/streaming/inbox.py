"""Publish a log to a stream in order, one atomic batch at a time."""

from pyspark.sql import DataFrame

from millrace.sinks.tables import write_table
from millrace.sources.text import with_line_numbers
from millrace.storage import SharedPath
from millrace.streaming.delivery import MicroBatch

DELIVERY_COL = "delivery"


class LandingFolder:
    """A landing folder that is read as a streaming file source.

    Tasks write a batch in parallel to a staging folder under `pending`. A single rename then publishes it,
    so the stream never sees a partial or out-of-order batch.
    """

    def __init__(self, folder: SharedPath):
        self.pending = folder / "pending"
        self._arrived = folder / "arrived"
        self._arrived.make_folder()

    def stream(self, schema: str) -> DataFrame:
        return self._arrived.spark.readStream.schema(schema).parquet(
            str(self._arrived), recursiveFileLookup=True
        )

    def release(self, staged_path: SharedPath) -> None:
        """Publish a staged batch to the stream."""
        staged_path.move_to(self._arrived / staged_path.name)

    def collect(self, batch: MicroBatch) -> None:
        """Handle a batch of raw text lines by assigning `seq` numbers and publishing them to the stream."""
        line_offset = batch.values.get("lines", 0)
        partition_name = f"{DELIVERY_COL}={batch.number}"
        numbered_df = with_line_numbers(batch.rows, after=line_offset)
        batch.values["lines"] = line_offset + numbered_df.count()
        if not (self._arrived / partition_name).exists():
            write_table(numbered_df, self.pending / partition_name)
            self.release(self.pending / partition_name)
