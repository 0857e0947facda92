"""Incrementally load raw files into tables, using a manifest so that no file is loaded twice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.plans.joins import lookup_join
from millrace.sinks.tables import AppendTable
from millrace.storage import SharedPath, materialize, materialize_with_metrics

FILE = ("feed", "file_name")
_FINGERPRINT_COLUMNS = ("line_count", "checksum")


class FileChangedError(ValueError):
    """A file has changed since it was loaded with the same name and origin, so it cannot safely be appended."""


class IncrementalLoad:
    """A single load run, which writes the partition `batch=N` of each table under `output`.

    The `loaded_files` manifest identifies files by name and content, so it still recognises them if their folder
    moves. The manifest is written last; until then, another run overwrites this run's partitions.
    """

    def __init__(self, lines: DataFrame, origin: str, output: str):
        self._output = SharedPath(lines.sparkSession, output)
        self._ledger = AppendTable(self._output / "loaded_files")
        self._number = max(self._ledger.batches(), default=-1) + 1
        keyed_df = lines.withColumn("_file", F.struct(*FILE))
        files_df = keyed_df.groupBy("_file").agg(
            F.count("*").alias("line_count"),
            F.sum(F.xxhash64("line").cast("decimal(28)")).alias("checksum"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        files_df = files_df.select("*", "_file.*", F.lit(origin).alias("origin"))
        self._files, self.lines = files_df, lines
        if self._number:
            self._leave_out_known(keyed_df, materialize(files_df))

    def _leave_out_known(self, lines: DataFrame, files_df: DataFrame) -> None:
        manifest_df = self._ledger.read().withColumn("_file", F.struct(*FILE))
        new_files = materialize_with_metrics(
            files_df.join(manifest_df, ["_file", *_FINGERPRINT_COLUMNS], "anti"),
            first_seq=F.min("first_seq"),
        )
        if changed_file := new_files.rows.join(
            manifest_df, ["_file", "origin"], "semi"
        ).first():
            raise FileChangedError(
                f"{changed_file.file_name} of the feed {changed_file.feed} has changed since it was loaded"
            )
        # Text files are renumbered on every run, so new lines may need a `seq` offset to sort after the loaded ones.
        last_seq = manifest_df.agg(F.max("last_seq")).first()[0]
        seq_offset = (
            max(last_seq + 1 - new_files.totals["first_seq"], 0)
            if new_files.count and last_seq is not None
            else 0
        )
        self._files = new_files.rows.withColumns(
            {name: F.col(name) + seq_offset for name in ("first_seq", "last_seq")}
        )
        new_lines_df = lookup_join(lines, new_files.select("_file"), ["_file"], "semi")
        self.lines = new_lines_df.drop("_file").withColumn(
            "seq", F.col("seq") + seq_offset
        )

    def write(self, df: DataFrame, table_name: str) -> None:
        AppendTable(self._output / table_name).write(df, self._number)

    def commit(self, refused: DataFrame | None = None) -> None:
        """Record the new files in the manifest, excluding `refused` ones so they can be loaded once fixed."""
        loaded_df = (
            self._files
            if refused is None
            else self._files.join(refused, list(FILE), "anti")
        )
        self._ledger.write(
            loaded_df.select(
                *FILE, "origin", *_FINGERPRINT_COLUMNS, "first_seq", "last_seq"
            ),
            self._number,
        )
