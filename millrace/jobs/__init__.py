"""Built-in jobs, one package per domain.

Every job is a function `job(spark, source, output=None, ...)` that returns its main result. `source` is
described in `millrace.sources.files`. If `output` is set, a batch job writes its tables to that directory;
otherwise it only returns the result. Streaming jobs also take `StreamOptions` and write to scratch space if
`output` is not set. Thresholds and window sizes are keyword arguments, with durations in seconds.

Most jobs have a sibling `<job>.sql` file with an equivalent DuckDB query, used as the reference in tests.
"""

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(job: Callable) -> str | None:
    """Return the DuckDB query equivalent to `job` with its default arguments, or None if there is none."""
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
