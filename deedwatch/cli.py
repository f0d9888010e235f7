"""Command-line interface. Each job is a subcommand, with its keyword arguments exposed as options."""

import argparse
import inspect
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from deedwatch import plans, streaming
from deedwatch.session import FAST_PLANNING_CONFIG
from deedwatch.sources.master_database import MasterDatabase
from deedwatch.sources.recording import Recording
from deedwatch.sources.remote import HttpSource, Source
from deedwatch.sources.workspace import passing_stages
from deedwatch.streaming.runner import StreamMode, Follow, Replay

_INGEST_MODES = {"replay": Replay(), "follow": Follow(), "drain": Follow(interval=None)}


def _arrivals(mode: str) -> StreamMode:
    if mode not in _INGEST_MODES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(_INGEST_MODES)}")
    return _INGEST_MODES[mode]


def _database(url: str) -> MasterDatabase:
    env_vars = {"user": "DEEDWATCH_DB_USER", "password": "DEEDWATCH_DB_PASSWORD"}
    return MasterDatabase(
        url,
        {key: os.environ[name] for key, name in env_vars.items() if name in os.environ},
    )


def _source(url: str) -> HttpSource:
    token = os.environ.get("DEEDWATCH_SOURCE_TOKEN")
    return HttpSource(url, (lambda: token) if token else None)


def _source_or_recording(place: str) -> HttpSource | Recording:
    return (
        _source(place)
        if place.startswith(("http://", "https://"))
        else Recording(place)
    )


# argparse settings for each parameter type. Parameters of other types can only be passed from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    str: {},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    timedelta: {
        "type": lambda hours: timedelta(hours=float(hours)),
        "metavar": "HOURS",
    },
    StreamMode: {"type": _arrivals, "metavar": "|".join(_INGEST_MODES)},
    MasterDatabase: {"type": _database, "metavar": "JDBC_URL"},
    Source: {"type": _source, "metavar": "URL"},
    Source | Recording: {"type": _source_or_recording, "metavar": "URL|DATA_DIR"},
}
_ARGPARSE_KWARGS_BY_TYPE |= {
    arg_type | None: kwargs for arg_type, kwargs in _ARGPARSE_KWARGS_BY_TYPE.items()
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the functions under `plans` and `streaming` that take `(spark, data_dir, ...)`."""
    modules = (
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed namespace contains the selected `job`, `output` and the job's arguments."""
    parser = argparse.ArgumentParser(
        prog="deedwatch", description="Register sync and drift analysis on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the landed tables"
        )
        subparser.add_argument(
            "--store-dir",
            help="folder of the store; without it, changes go to scratch space",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, rows are shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            if (
                parameter.kind is parameter.KEYWORD_ONLY
                and parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE
            ):
                _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    elif parameter.name == "now":
        kwargs = {
            "default": datetime.now(UTC).replace(tzinfo=None),
            "help": "default: the current time in UTC",
        }
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
        **kwargs,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, write or show its result, and clean up its scratch tables."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    output_dir = args.pop("output")
    spark = (
        SparkSession.builder.appName(f"deedwatch {job.__name__}")
        .config(map=FAST_PLANNING_CONFIG)
        .getOrCreate()
    )
    with passing_stages(spark):
        result_df = job(spark, **args)
        if output_dir:
            result_df.write.parquet(output_dir)
        else:
            result_df.show(truncate=40)
