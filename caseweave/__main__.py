"""Run a job from the command line: `python -m caseweave JOB --data-dir DIR [options]`."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from caseweave.plans import (
    building,
    cohorts,
    conformance,
    crowding,
    discovery,
    log_tools,
    maps,
    patients,
    predictions,
    studies,
    variants,
)
from caseweave.session import build_session
from caseweave.streaming import department, ingest, monitoring, processes

JOB_MODULES = (
    building,
    cohorts,
    crowding,
    maps,
    variants,
    log_tools,
    patients,
    discovery,
    conformance,
    studies,
    predictions,
    ingest,
    department,
    processes,
    monitoring,
)


def find_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if value_type is bool
        else {"type": value_type}
    )
    if typing.get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="caseweave", description="Event logs, cohorts and process mining on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="such as local[8]; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--result-dir",
            help="a new folder for the result as Parquet; default: show its first rows",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the arguments, run the job, and show the result or write it as Parquet."""
    options = vars(build_parser(modules).parse_args(argv))
    job, master, result_dir = (
        options.pop(name) for name in ("job", "master", "result_dir")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("caseweave").setLevel(logging.INFO)
    result_df = job(build_session(master), **options)
    if result_dir is None:
        result_df.show(truncate=60)
    else:
        result_df.write.parquet(result_dir)


if __name__ == "__main__":
    main()
