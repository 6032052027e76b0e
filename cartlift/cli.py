"""Command-line interface: ``python -m cartlift JOB ...`` runs a job from ``cartlift.plans``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from cartlift import plans
from cartlift.session import get_session

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from all modules in ``cartlift.plans``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return public functions defined in ``module`` that take ``spark`` and return a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        hints = function.__annotations__
        is_local_public = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if is_local_public and "spark" in hints and hints.get("return") is DataFrame:
            jobs[name] = function
    return jobs


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="cartlift", description="Run a job and show its result."
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print; 0 prints none"
    )
    parser.add_argument(
        "--save", default=argparse.SUPPRESS, help="a new folder for the result"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    args = vars(build_parser(jobs).parse_args(argv))
    job = args.pop("job")
    num_rows = args.pop("show")
    output_path = args.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartlift").setLevel(logging.INFO)
    result = job(get_session(f"cartlift {job.__name__}"), **args)
    if output_path:
        result.write.parquet(output_path)
        result = result.sparkSession.read.parquet(output_path)
    if num_rows:
        result.show(num_rows, truncate=60)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    origin = get_origin(parameter.annotation)
    type_args = get_args(parameter.annotation)
    if origin is Literal:
        options = {"choices": type_args}
    else:
        options = {"type": type_args[0] if type_args else parameter.annotation}
    if origin is Sequence:
        options["nargs"] = "+"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        options |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(flag, **options)
