"""Command-line interface: `millrace JOB SOURCE OUTPUT [options]`. A job's keyword arguments become its options."""

import argparse
import inspect
import signal
import sys
import threading
from collections.abc import Callable, Sequence
from dataclasses import replace

from millrace.jobs import (
    ads,
    ingest,
    logins,
    marketing,
    orders,
    sensors,
    shaping,
    traffic,
    words,
)
from millrace.jobs.ingest.files import get_rejected_files
from millrace.session import build_session
from millrace.streaming.job import MODES, StreamOptions

JOBS: dict[str, Callable] = {
    name: getattr(package, name)
    for package in (
        words,
        ingest,
        traffic,
        marketing,
        ads,
        logins,
        orders,
        sensors,
        shaping,
    )
    for name in package.__all__
}

_OPTION_TYPES = {int: int, float: float, str: str, int | None: int, str | None: str}
_STREAM_OPTIONS = ("mode", "state", "deliveries", "max_files", "interval")


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        param
        for param in parameters
        if param.kind is param.KEYWORD_ONLY and param.annotation in _OPTION_TYPES
    ]


def get_stream_defaults(job: Callable) -> StreamOptions | None:
    """Return a streaming job's default options, or None for a batch job."""
    parameter = inspect.signature(job).parameters.get("options")
    return parameter.default if parameter else None


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millrace",
        description="Event-log and stream analytics on Spark.",
        epilog="An argument @FILE reads further arguments from FILE, one per line. Use that for passwords.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "source", help="the log's files, a folder of logs, or table:NAME"
        )
        subparser.add_argument("output", help="the folder for the job's tables")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="N",
            help="print N rows of the result",
        )
        for option in _get_job_options(job):
            flag = f"--{option.name.replace('_', '-')}"
            option_type = _OPTION_TYPES[option.annotation]
            subparser.add_argument(
                flag,
                type=option_type,
                default=option.default,
                help="default: %(default)s",
            )
        if defaults := get_stream_defaults(job):
            _add_stream_options(subparser, defaults)
    return parser


def _add_stream_options(
    parser: argparse.ArgumentParser, defaults: StreamOptions
) -> None:
    group = parser.add_argument_group("streaming")
    group.add_argument(
        "--mode",
        choices=MODES,
        default="follow",
        help="follow the feed until stopped (default), drain what it holds, finish it for good, or replay a stored log",
    )
    group.add_argument(
        "--state", help="the folder for saved state; default: OUTPUT/_state"
    )
    group.add_argument(
        "--deliveries",
        type=int,
        default=defaults.deliveries,
        help="the number of parts in a replay",
    )
    group.add_argument(
        "--max-files", type=int, help="the most feed files in one micro-batch"
    )
    group.add_argument(
        "--interval",
        type=float,
        default=defaults.interval,
        help="seconds between looks at the feed",
    )


def _install_stop_signal_handlers() -> threading.Event:
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = build_parser().parse_args(argv)
    job = JOBS[args.job]
    spark = build_session(f"millrace {args.job}", args.master)
    job_kwargs = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if defaults := get_stream_defaults(job):
        overrides = {name: getattr(args, name) for name in _STREAM_OPTIONS}
        if args.mode == "follow":
            overrides["stop"] = _install_stop_signal_handlers()
        job_kwargs["options"] = replace(defaults, **overrides)

    result = job(spark, args.source, args.output, **job_kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    if job is ingest.ingest_log_files_strict and (
        rejected_count := get_rejected_files(result).count()
    ):
        print(
            f"{rejected_count} files were refused; see {args.output}/load_report",
            file=sys.stderr,
        )
        return 1
    return 0
