"""Command-line interface: ``python -m tallyloom JOB FOLDER [options]``.

Each job's options are derived from its signature and validated before Spark starts.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from tallyloom import streaming
from tallyloom.plans import (
    app,
    credit,
    feed,
    gym,
    overview,
    realty,
    shop,
    telecom,
    trade,
)
from tallyloom.session import build_session
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.tables import SINGLE_LINE_TABLES_KEY

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (
        feed,
        shop,
        app,
        telecom,
        gym,
        realty,
        credit,
        trade,
        overview,
        streaming,
    )
    for name in package.__all__
}

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Run a report or a job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            allow_abbrev=False,
        )
        _, folder_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument("folder", metavar=folder_param.name.upper())
        subparser.add_argument(
            "--output-dir", help="new folder for the result and any side reports"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of rows to print"
        )
        subparser.add_argument(
            "--single-line",
            nargs="+",
            metavar="TABLE",
            help="delimited tables without line breaks in their fields, whose files can be split",
        )
        hints = get_type_hints(job)
        for param in option_params:
            arg_kwargs = _argparse_kwargs(hints[param.name])
            if arg_kwargs and param.name != "output_dir":
                required = param.default is param.empty
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    required=required,
                    default=argparse.SUPPRESS,
                    help=None if required else f"default: {param.default}",
                    **arg_kwargs,
                )
    return parser


def _argparse_kwargs(hint: Any) -> dict[str, Any] | None:
    """Return ``add_argument`` kwargs for a type hint, or None if the CLI does not support it."""
    if isinstance(hint, UnionType):
        hint = next(member for member in get_args(hint) if member is not NoneType)
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if hint in _PARSERS:
        return {"type": _PARSERS[hint]}
    origin = get_origin(hint)
    type_args = get_args(hint)
    if origin in (Sequence, tuple) and type_args[0] in _PARSERS:
        return {
            "type": _PARSERS[type_args[0]],
            "nargs": "*" if origin is Sequence else len(type_args),
        }
    return None


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, optionally write its result, and print the first rows."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    folder = options.pop("folder")
    num_rows = options.pop("show")
    job = JOBS[name]
    job_writes_output = "output_dir" in inspect.signature(job).parameters
    output_dir = None if job_writes_output else options.pop("output_dir")

    logging.basicConfig()
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    spark = build_session(f"tallyloom {name}")
    if single_line_tables := options.pop("single_line"):
        spark.conf.set(SINGLE_LINE_TABLES_KEY, ",".join(single_line_tables))
    result_df = job(spark, folder, **options)
    if output_dir:
        result_df = write_output_tables({name: result_df}, output_dir)[name]
    if num_rows:
        result_df.show(num_rows)
