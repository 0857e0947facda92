"""Replay stored logs into a streaming job, e.g. for a backfill. Each run reads only rows added since the last run."""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.logs import LogSpec
from millrace.session import get_shuffle_partitions
from millrace.sinks.tables import write_table
from millrace.sources.files import list_files, read_files, read_log
from millrace.storage import SharedPath
from millrace.streaming.inbox import DELIVERY_COL, LandingFolder

_MIN_ROWS_PER_FILE = 25_000
_SPLIT_POINT_ACCURACY = 100


class SourceChangedError(ValueError):
    """Raised when a log was modified, rather than only appended to, since a previous run replayed it."""


@dataclass(frozen=True)
class _ReplayInput:
    source: str
    log: LogSpec
    columns: tuple[str, ...]
    order: str
    inbox: LandingFolder


@dataclass
class _ReplayProgress:
    """Progress of previous runs on a log: files and their sizes, row count, and the order column's high-water mark."""

    files: dict[str, int] = field(default_factory=dict)
    rows: int = 0
    last: int | None = None


class Replay:
    """Manages a job's replayed inputs. Staged data and progress manifests are stored in `folder`."""

    def __init__(self, folder: SharedPath):
        self._folder = folder
        self.inputs: list[_ReplayInput] = []

    def add(
        self, source: str, log: LogSpec, columns: Sequence[str], order: str
    ) -> DataFrame:
        """Register a log and return a stream of its rows, batched by ranges of the `order` column."""
        landing = LandingFolder(self._folder / log.name)
        self.inputs.append(
            _ReplayInput(
                source, log, tuple(dict.fromkeys((*columns, order))), order, landing
            )
        )
        return landing.stream(log.schema(*columns))

    def stage(self, num_batches: int) -> list[list[Callable[[], None]]]:
        """Split new rows into `num_batches` micro-batches. Return the release callbacks for each pending batch."""
        first_id = max(
            (
                int(path.name.removesuffix(".json"))
                for path in self._folder.glob("*.json")
            ),
            default=0,
        )
        manifest = (
            json.loads((self._folder / f"{first_id}.json").read_text())
            if first_id
            else {}
        )
        bounds: Sequence[int] = ()
        for replay_input in self.inputs:
            progress = _ReplayProgress(**manifest.get(replay_input.log.name, {}))
            if (df := self._new_rows(replay_input, progress)) is not None:
                # Use the same batch boundaries for all inputs so that they advance together.
                bounds = _write_micro_batches(
                    df,
                    replay_input,
                    progress,
                    range(first_id, first_id + num_batches),
                    bounds,
                )
            manifest[replay_input.log.name] = asdict(progress)
        (self._folder / "draft").write_text(json.dumps(manifest))
        (self._folder / "draft").move_to(
            self._folder / f"{first_id + num_batches}.json"
        )

        callbacks = defaultdict(list)
        for replay_input in self.inputs:
            for folder in replay_input.inbox.pending.glob(f"*/{DELIVERY_COL}=*"):
                callbacks[int(folder.name.partition("=")[2])].append(
                    partial(replay_input.inbox.release, folder)
                )
        return [callbacks[batch_id] for batch_id in sorted(callbacks)]

    def _new_rows(
        self, replay_input: _ReplayInput, progress: _ReplayProgress
    ) -> DataFrame | None:
        """Read the rows of new files. For a table or an appended file, read past the high-water mark instead."""
        read_args = self._folder.spark, replay_input.source, replay_input.log
        seen_files, progress.files = progress.files, list_files(*read_args)
        if not progress.rows:
            return read_log(*read_args, *replay_input.columns)
        if seen_files and seen_files.items() <= progress.files.items():
            added = sorted(progress.files.keys() - seen_files.keys())
            return (
                read_files(
                    *read_args, added, replay_input.columns, lines_before=progress.rows
                )
                if added
                else None
            )
        df = read_log(*read_args, *replay_input.columns)
        is_new = F.coalesce(
            F.col(replay_input.order).cast("bigint") > F.lit(progress.last),
            F.lit(False),
        )
        if df.filter(~is_new).count() != progress.rows:
            raise SourceChangedError(
                f"{replay_input.log.name} differs from what was replayed before; use a new state folder"
            )
        return df.filter(is_new)


def _write_micro_batches(
    df: DataFrame,
    replay_input: _ReplayInput,
    progress: _ReplayProgress,
    batch_ids: range,
    bounds: Sequence[int],
) -> Sequence[int]:
    """Write `df` partitioned by micro-batch, update `progress`, and return the batch boundaries.

    If `bounds` is empty, approximate quantiles are used to get batches of roughly equal size.
    """
    offset = F.col(replay_input.order).cast("bigint")
    n_batches = len(batch_ids)
    quantiles = F.percentile_approx(
        offset,
        [i / n_batches for i in range(n_batches)],
        _SPLIT_POINT_ACCURACY * n_batches,
    )
    count, max_offset, starts = df.agg(
        F.count("*"), F.greatest(F.max(offset), F.lit(progress.last)), quantiles
    ).first()
    progress.rows, progress.last, bounds = (
        progress.rows + count,
        max_offset,
        bounds or (starts or [])[1:],
    )

    batch_id = sum(
        (F.when(offset > bound, 1).otherwise(0) for bound in bounds),
        F.lit(batch_ids.start),
    )
    # Write enough files for all tasks to read a micro-batch in parallel.
    rows_per_file = max(
        count // (n_batches * get_shuffle_partitions(df.sparkSession)),
        _MIN_ROWS_PER_FILE,
    )
    folder = replay_input.inbox.pending / str(batch_ids.start)
    write_table(
        df.withColumn(DELIVERY_COL, batch_id),
        folder,
        [DELIVERY_COL],
        maxRecordsPerFile=rows_per_file,
    )
    return bounds
