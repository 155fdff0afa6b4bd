"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pricewatch.catalog import Job, discover_jobs
from pricewatch.functions.dates import run_date
from pricewatch.session import build_session
from pricewatch.storage.parquet import save_table
from pricewatch.storage.scratch import release_scratch

_PARSERS = {date: date.fromisoformat, int: int, float: float}
_CONTEXT_PARAMS = ("spark", "data_dir", "out_dir")


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run one job and show the first rows of its result.

    If the job does not write its own output, save the result under its name in the output folder.
    """
    jobs = jobs or discover_jobs()
    args = build_parser(jobs).parse_args(argv)
    spark = build_session(f"pricewatch {args.job}")
    try:
        _run_job(jobs[args.job], spark, args).show()
    finally:
        release_scratch(spark)


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build the argument parser, using job docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="pricewatch", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--out", required=True, help="folder to write to")
        for parameter in _get_configurable_params(job):
            for option, default in _get_option_defaults(parameter).items():
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    type=_PARSERS.get(type(default), str),
                    default=default,
                    help="default: %(default)s",
                )
    return parser


def _run_job(job: Job, spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    kwargs = {
        parameter.name: _resolve_param_value(parameter, args)
        for parameter in _get_configurable_params(job)
    }
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, args.data, args.out, **kwargs)
    return save_table(job(spark, args.data, **kwargs), f"{args.out}/{args.job}")


def _get_configurable_params(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter for parameter in parameters if parameter.name not in _CONTEXT_PARAMS
    ]


def _get_option_defaults(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return a parameter's CLI option defaults, expanding a dataclass to one option per field."""
    if dataclasses.is_dataclass(parameter.default):
        return dataclasses.asdict(parameter.default)
    return {
        parameter.name: run_date() if parameter.name == "as_of" else parameter.default
    }


def _resolve_param_value(parameter: inspect.Parameter, args: argparse.Namespace) -> Any:
    option_values = {
        name: getattr(args, name) for name in _get_option_defaults(parameter)
    }
    if dataclasses.is_dataclass(parameter.default):
        return dataclasses.replace(parameter.default, **option_values)
    return option_values[parameter.name]
