"""Parquet output tables. Every write overwrites a whole table or partition, so reruns are idempotent."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.plans.joins import lookup_join
from millrace.plans.slices import key_hash
from millrace.storage import SharedPath, create_scratch_folder

BATCH_COL = "batch"


def resolve_output_folder(spark: SparkSession, output: str | None) -> SharedPath:
    """Return the `output` folder, falling back to a scratch folder for jobs that must write to disk."""
    return create_scratch_folder(spark) if output is None else SharedPath(spark, output)


def write_table(
    df: DataFrame, path: SharedPath, partition_by: Sequence[str] = (), **options: object
) -> None:
    """Overwrite the table at `path` with `df`, and write a `_SUCCESS` marker on completion."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.options(partitionOverwriteMode="static", **options).parquet(
        str(path), "overwrite", list(partition_by)
    )


def publish_table(
    df: DataFrame,
    output: SharedPath | str | None,
    table_name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write `df` as `table_name` under `output` and read it back. If `output` is None, return `df` unchanged."""
    if output is None:
        return df
    path = SharedPath(df.sparkSession, str(output)) / table_name
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(str(path)).select(*df.columns)


class AppendTable:
    """A table to which each micro-batch appends the partition `batch=N`; a retry overwrites that partition."""

    def __init__(self, path: SharedPath):
        self.path = path
        self._schema: StructType | None = None

    def folder_of(self, batch_id: int) -> SharedPath:
        return self.path / f"{BATCH_COL}={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_table(df, self.folder_of(batch_id))
        self._schema = df.schema

    def batches(self) -> list[int]:
        """Return the sorted IDs of the fully written batches."""
        markers = self.path.glob(f"{BATCH_COL}=*/_SUCCESS")
        return sorted(int(marker.parent.name.partition("=")[2]) for marker in markers)

    def read(self) -> DataFrame:
        return self.read_batches(self.batches()).drop(BATCH_COL)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `BATCH_COL` partition column."""
        reader = self.path.spark.read.option("basePath", str(self.path))
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(
            *(str(self.folder_of(batch_id)) for batch_id in batch_ids)
        )


class UpsertTable:
    """A keyed merge-on-read table. Each micro-batch writes only its changed rows, and the latest row per key wins.

    A full snapshot is written periodically, so a read never merges more than `snapshot_every` batches of
    changes. A key whose latest row does not satisfy `is_live` is treated as deleted.
    """

    def __init__(
        self,
        path: SharedPath,
        keys: Sequence[str],
        snapshot_every: int = 100,
        is_live: Column | None = None,
    ):
        self.keys = tuple(keys)
        self.changes = AppendTable(path)
        self._snapshots = AppendTable(path.parent / f"{path.name}_snapshots")
        self._snapshot_every = snapshot_every
        self._is_live = is_live

    def folders_of(self, batch_id: int) -> list[SharedPath]:
        """Return the folders that `write` creates for a batch."""
        tables = (
            [self.changes, self._snapshots]
            if self._last_snapshot(batch_id + 1) == batch_id
            else [self.changes]
        )
        return [table.folder_of(batch_id) for table in tables]

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch of changes, and a snapshot if one is due. Every batch from 0 must be written, even if empty."""
        self.changes.write(df, batch_id)
        if self._last_snapshot(batch_id + 1) == batch_id:
            self._snapshots.write(
                self._read(self._last_snapshot(batch_id), batch_id + 1), batch_id
            )

    def read(self) -> DataFrame:
        return self._read(
            max(self._snapshots.batches(), default=-1), self.changes.batches()[-1] + 1
        )

    def read_before(
        self, batch_id: int, among: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the table as it was before `batch_id`, ignoring output from earlier attempts at that batch.

        If `among` is given, keys that are not in it are filtered out at the scan. No directory listing is needed.
        """
        return (
            self._read(self._last_snapshot(batch_id), batch_id, among)
            if batch_id
            else None
        )

    def _last_snapshot(self, before_batch_id: int) -> int:
        return before_batch_id - before_batch_id % self._snapshot_every - 1

    def _read(
        self, snapshot_id: int, before_batch_id: int, among: DataFrame | None = None
    ) -> DataFrame:
        dfs = [self._snapshots.read_batches([snapshot_id])] if snapshot_id >= 0 else []
        if change_batch_ids := range(snapshot_id + 1, before_batch_id):
            dfs.append(self.changes.read_batches(change_batch_ids))
        versions_df = reduce(DataFrame.unionByName, dfs)
        if among is not None and self.keys:
            key_hashes_df = among.select(
                key_hash(self.keys).alias("_wanted")
            ).distinct()
            hashed_df = versions_df.withColumn("_wanted", key_hash(self.keys))
            versions_df = lookup_join(
                hashed_df, key_hashes_df, ["_wanted"], "semi"
            ).drop("_wanted")
        columns = [name for name in versions_df.columns if name != BATCH_COL]
        values = F.struct(
            BATCH_COL, *(f"`{name}`" for name in columns if name not in self.keys)
        )
        latest_df = versions_df.groupBy(*self.keys).agg(
            F.max_by(values, BATCH_COL).alias("_latest")
        )
        merged_df = latest_df.select(
            *(
                name if name in self.keys else F.col("_latest")[name].alias(name)
                for name in columns
            )
        )
        return merged_df if self._is_live is None else merged_df.filter(self._is_live)
