"""Command-line interface. Each job in `litlode.plans` is a subcommand, with arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from litlode.plans import (
    articles,
    findings,
    graph,
    learning,
    mining,
    streams,
    text,
    vocabulary,
    wiki,
    words,
)
from litlode.session import build_session

JOB_MODULES = (
    mining,
    articles,
    vocabulary,
    text,
    findings,
    graph,
    words,
    wiki,
    learning,
    streams,
)


def _add_job_subparser(subparsers, job: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    type_hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        arg_type = (typing.get_args(type_hints[name]) or [type_hints[name]])[0]
        if parameter.default is parameter.empty:
            parser.add_argument(name, type=arg_type)
        else:
            options = (
                {"action": argparse.BooleanOptionalAction}
                if arg_type is bool
                else {"type": arg_type}
            )
            options |= (
                {"nargs": "*"}
                if typing.get_origin(type_hints[name]) is Sequence
                else {}
            )
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, a few rows are shown",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="litlode", description="Mine relationships from scientific literature."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for module in JOB_MODULES:
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                _add_job_subparser(subparsers, member)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("litlode").setLevel(logging.INFO)
    result = job(build_session(), **arguments)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
