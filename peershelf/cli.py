"""Command-line interface: `python -m peershelf JOB INPUT_DIR [options]`.

Options are generated from each job's keyword-only parameters.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from types import UnionType
from typing import get_args

from peershelf.plans.catalog import discover_queries
from peershelf.session import start_session
from peershelf.sources.reports import write_report


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or print the first rows."""
    jobs = discover_queries()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        job_kwargs = _build_job_kwargs(job, vars(args))
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("peershelf").setLevel(logging.INFO)
    result_df = job(start_session(args.master), args.input_dir, **job_kwargs)
    if args.parquet:
        result_df.write.parquet(args.parquet)
    elif args.csv:
        write_report(result_df, args.csv)
    else:
        result_df.show()


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="peershelf", description="Assortment analytics for a store chain."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "input_dir", help="folder with one <table>.parquet per warehouse table"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--parquet", metavar="NEW_DIR", help="save the result as plain Parquet"
        )
        output_group.add_argument(
            "--csv", metavar="NEW_DIR", help="save the result as CSV"
        )
        for parameter in _parameters(job):
            if is_dataclass(parameter.default):
                group = subparser.add_argument_group(parameter.name)
                for field in fields(parameter.default):
                    _add_option(
                        group,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(parser, name: str, arg_type: type, default: object) -> None:
    if isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    element_type = next(iter(get_args(arg_type)), arg_type)
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": date.fromisoformat if element_type is date else element_type,
            "nargs": "+" if get_args(arg_type) else None,
        }
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _build_job_kwargs(job: Callable, values: dict) -> dict:
    def resolve_value(parameter: inspect.Parameter) -> object:
        if is_dataclass(parameter.default):
            return replace(
                parameter.default,
                **{
                    field.name: values[field.name]
                    for field in fields(parameter.default)
                },
            )
        return values[parameter.name]

    return {parameter.name: resolve_value(parameter) for parameter in _parameters(job)}
