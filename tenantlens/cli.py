"""Command-line interface: one subcommand per job, with its keyword-only parameters as options."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from types import UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tenantlens.session import build_session

JOB_PACKAGES = (
    "reports",
    "usage",
    "models",
    "memory",
    "semantic",
    "lakehouse",
    "refresh",
    "workspaces",
    "plans",
    "streaming",
    "sources",
    "sinks",
)
SHARED_OPTIONS = {
    "output_dir": "where to write tables; by default a new folder under spark.checkpoint.dir",
    "workspace": "the name or id of a workspace",
    "requests": "JSON objects with a workspace and arguments, to handle instead of the log",
    "model_file": "the JSON definition of the model; by default the bundled sales model",
    "arrivals_dir": "the folder to watch; by default the table's own",
    "every_seconds": "keep running and look for new files at this interval",
}


def available_jobs(
    packages: Sequence[str] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `jobs` module, keyed by command name."""
    modules = [import_module(f"tenantlens.{package}.jobs") for package in packages]
    return {
        name.replace("_", "-"): job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(packages: Sequence[str] = JOB_PACKAGES) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job in `packages`."""
    parser = argparse.ArgumentParser(
        prog="tenantlens", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in available_jobs(packages).items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder with the input tables")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                command.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    help=_option_help(parameter),
                    **_option_kwargs(parameter.annotation),
                )
        command.add_argument(
            "--only", metavar="SQL", help="keep the result rows that match"
        )
        command.add_argument(
            "--save", metavar="DIR", help="write the result to a new folder"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> int:
    """Run the job specified on the command line, and save or print its result."""
    options = vars(build_parser(packages).parse_args(argv))
    job, only, save, show = (
        options.pop(name) for name in ("job", "only", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tenantlens").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options).where(only or "true")
        if save:
            result.write.parquet(save)
        else:
            result.show(show, truncate=60)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"tenantlens: {error}", file=sys.stderr)
        return 2
    return 0


def _option_help(parameter: inspect.Parameter) -> str | None:
    if parameter.default in (None, (), parameter.empty):
        return SHARED_OPTIONS.get(parameter.name)
    return f"default: {parameter.default}"


def _option_kwargs(annotation: object) -> dict:
    """Return argparse kwargs for a type. Lists take multiple values and mappings take JSON."""
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    base_type = get_origin(annotation) or annotation
    if base_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if base_type in (dict, Mapping):
        return {"type": json.loads, "metavar": "JSON"}
    if base_type in (list, Sequence):
        return {"nargs": "*", **_option_kwargs(get_args(annotation)[0])}
    return {"type": base_type}
