"""Run any job from the command line. Options are derived from the job's function signature."""

import argparse
import inspect
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from railmill.database.folding import DatabaseRailway
from railmill.jobs import Job, all_jobs
from railmill.session import build_session
from railmill.sources.changed import OverlayRailway
from railmill.sources.railway import ParquetRailway, Railway, Source
from railmill.sources.scratch import workspace
from railmill.sources.text import write_csv

# The parser and help-text metavar for each option type.
_VALUE_TYPES = {
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    timedelta: (lambda minutes: timedelta(minutes=float(minutes)), "MINUTES"),
    int: (int, "N"),
    float: (float, "X"),
}

_WRITERS = {
    "parquet": lambda df, path: df.write.parquet(path),
    "json": lambda df, path: df.write.json(path),
    "csv": write_csv,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    source = options.pop("source")
    output_path = options.pop("save")
    file_format = options.pop("format")
    spark = build_session()
    if "database" in options:
        source = _open_source(
            spark, source, options.pop("database"), options.pop("changes")
        )
    options = {name: _resolve_argument(spark, value) for name, value in options.items()}
    with workspace(spark):
        result_df = job(spark, source, **options)
        if output_path:
            _WRITERS[file_format](result_df, output_path)
        else:
            result_df.show(50, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="railmill", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(all_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    _, source_param, *option_params = inspect.signature(job).parameters.values()
    parser.set_defaults(job=job)
    parser.add_argument("source", help="the folder to read")
    if source_param.annotation == Source:
        parser.add_argument(
            "--database",
            action="store_true",
            help="the folder holds a database, not raw tables",
        )
        parser.add_argument(
            "--changes",
            metavar="FOLDER",
            help="where a delete, purge or transfer stored tables",
        )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to a new folder"
    )
    parser.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="for --save"
    )

    for param in option_params:
        annotation = param.annotation
        members = (
            get_args(annotation) if isinstance(annotation, UnionType) else [annotation]
        )
        param_types = [get_origin(member) or member for member in members]
        required = param.default is inspect.Parameter.empty
        settings = {"required": required, "default": argparse.SUPPRESS}
        if Mapping in param_types:
            continue
        if DataFrame in param_types or Iterable in param_types:
            settings |= {
                "nargs": "+",
                "metavar": "KEY",
                "help": "values, A,B pairs or one @TABLE",
            }
        elif bool in param_types:
            settings |= {"action": argparse.BooleanOptionalAction}
        else:
            parse, metavar = _VALUE_TYPES.get(param_types[0], (str, None))
            help_text = (
                None
                if required or param.default is None
                else f"default: {param.default}"
            )
            settings |= {"type": parse, "metavar": metavar, "help": help_text}
        parser.add_argument(f"--{param.name.replace('_', '-')}", **settings)


def _open_source(
    spark: SparkSession, source_dir: str, is_database: bool, changes_dir: str | None
) -> Railway:
    if is_database:
        railway = DatabaseRailway(spark, source_dir)
    else:
        railway = ParquetRailway(spark, source_dir, strict=True)
    return OverlayRailway(spark, railway, changes_dir) if changes_dir else railway


def _resolve_argument(spark: SparkSession, value: object) -> object:
    """Read ``@path`` as a Parquet table, and parse ``a,b`` as a tuple with empty fields as null."""
    if not isinstance(value, list):
        return value
    if len(value) == 1 and value[0].startswith("@"):
        return spark.read.parquet(value[0][1:])
    return [
        tuple(part or None for part in key.split(",")) if "," in key else key
        for key in value
    ]
