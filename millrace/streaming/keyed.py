"""Persistent state with one row per key, for state that Spark's built-in aggregates cannot merge."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from millrace.sinks.tables import UpsertTable
from millrace.storage import OwnFolders, SharedPath, materialize
from millrace.streaming.delivery import MicroBatch

_SNAPSHOT_EVERY = 25


class KeyedStateTable:
    """Keyed state backed by an `UpsertTable`. Each micro-batch loads and upserts only the keys it affects.

    A key is evicted once its row no longer satisfies `is_live`.
    """

    def __init__(
        self, folder: SharedPath, keys: Sequence[str], is_live: Column | None = None
    ):
        self.keys = tuple(keys)
        self._table = UpsertTable(folder, keys, _SNAPSHOT_EVERY, is_live)
        self._written = OwnFolders()

    def recall(self, batch: MicroBatch, keys_df: DataFrame) -> DataFrame | None:
        """Load the state saved by previous batches for the keys in `keys_df`. Return None in the first batch."""
        state_df = self._table.read_before(batch.number, among=keys_df)
        return None if state_df is None else materialize(state_df)

    def recall_all(self, batch: MicroBatch) -> DataFrame | None:
        return self._table.read_before(batch.number)

    def with_recalled(self, batch: MicroBatch, rows: DataFrame) -> DataFrame:
        """Union `rows` with the saved state for their keys. Columns missing from either side are null-filled."""
        state_df = self.recall(batch, rows)
        return (
            rows
            if state_df is None
            else rows.unionByName(state_df, allowMissingColumns=True)
        )

    def save(self, batch: MicroBatch, rows: DataFrame) -> None:
        """Upsert `rows` into the state. Every micro-batch must call this, even if `rows` is empty."""
        for folder in self._table.folders_of(batch.number):
            self._written.make(folder)
        self._table.write(rows, batch.number)
        # Retain what a retry may read (one snapshot and the deltas since), plus the two folders this batch wrote.
        self._written.remove(keep_newest=_SNAPSHOT_EVERY + 2)
