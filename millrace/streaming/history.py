"""The full history of a stream, for jobs that accept arbitrarily late data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import window_index
from millrace.sinks.tables import BATCH_COL
from millrace.storage import SharedPath
from millrace.streaming.delivery import MicroBatch

_TIME_BUCKET_COL = "stretch"
_LOOKBACKS_PER_TIME_BUCKET = 8

# Bucket IDs wrap around, which bounds the partition count and the IDs a batch collects, even with outlier timestamps.
_NUM_TIME_BUCKETS = 2**16


class HistoryTable:
    """A table partitioned by time bucket, so that a batch reads only the buckets within `reach` of its rows."""

    def __init__(self, folder: SharedPath, time_col: str, reach: int):
        self._folder = folder
        self._time = time_col
        self._reach = reach

    def add(self, batch: MicroBatch) -> None:
        """Write the batch's rows, overwriting those from an earlier attempt at the same batch."""
        bucketed_df = batch.rows.withColumns(
            {_TIME_BUCKET_COL: self._stretch(0), BATCH_COL: F.lit(batch.number)}
        )
        writer = bucketed_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(str(self._folder), "overwrite", [_TIME_BUCKET_COL, BATCH_COL])

    def near(self, batch: MicroBatch) -> DataFrame:
        """Return earlier batches' rows from every time bucket within `reach` of a row in this batch."""
        boundary_buckets = F.array(
            self._stretch(-self._reach), self._stretch(self._reach)
        )
        buckets = (
            batch.rows.select(F.explode(boundary_buckets)).distinct().collect()
            if batch.number
            else []
        )
        return self._earlier(
            batch,
            [
                self._folder / f"{_TIME_BUCKET_COL}={bucket_id}"
                for (bucket_id,) in buckets
            ],
        )

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return all rows from earlier batches."""
        return self._earlier(batch, self._folder.glob(f"{_TIME_BUCKET_COL}=*"))

    def _stretch(self, offset: int) -> Column:
        time = F.coalesce(F.try_add(self._time, F.lit(offset)), self._time)
        return F.pmod(
            window_index(time, _LOOKBACKS_PER_TIME_BUCKET * max(self._reach, 1)),
            F.lit(_NUM_TIME_BUCKETS),
        )

    def _earlier(
        self, batch: MicroBatch, partition_paths: list[SharedPath]
    ) -> DataFrame:
        df = batch.rows
        if not (existing := [str(path) for path in partition_paths if path.exists()]):
            return df.limit(0)
        history_df = (
            df.sparkSession.read.schema(df.schema)
            .option("basePath", str(self._folder))
            .parquet(*existing)
        )
        return history_df.filter(F.col(BATCH_COL) < batch.number).select(*df.columns)
