"""Run any job from the command line. A job's parameters and settings are its options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from quitanda.plans import (
    analytics,
    batch_run,
    curated,
    dashboard,
    deliveries,
    evaluation,
    factors,
    intake,
    landing,
    line_jobs,
    quality,
    recommendations,
    sentiment,
    warehouse,
)
from quitanda.reporting import log
from quitanda.session import build_session
from quitanda.streaming import landing as live_landing
from quitanda.streaming import reviews as live_reviews
from quitanda.streaming import sales as live_sales

Job = Callable[..., DataFrame]

_INGESTION_MODULES = (
    intake,
    batch_run,
    landing,
    line_jobs,
    warehouse,
    curated,
    deliveries,
    quality,
)
_ANALYSIS_MODULES = (
    analytics,
    dashboard,
    sentiment,
    recommendations,
    evaluation,
    factors,
)
_STREAMING_MODULES = (live_landing, live_reviews, live_sales)
MODULES = (*_INGESTION_MODULES, *_ANALYSIS_MODULES, *_STREAMING_MODULES)


def discover_jobs(modules: Sequence[ModuleType] = MODULES) -> dict[str, Job]:
    """Return jobs by name: public functions defined in ``modules`` that take ``spark`` and ``data_dir`` first."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_parameter_defaults(job: Job) -> dict[str, object]:
    return {
        name: param.default
        for name, param in inspect.signature(job).parameters.items()
        if name != "spark"
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_text = f"default: {default}"
    if dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_option(parser, field, value)
    elif default is None or default is inspect.Parameter.empty:
        parser.add_argument(flag, required=default is not None)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, type=type(default[0]), nargs="+", default=default, help=help_text
        )
    else:
        parser.add_argument(flag, type=type(default), default=default, help=help_text)


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quitanda", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter, default in _get_parameter_defaults(job).items():
            _add_option(subparser, parameter, default)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        # Schedulers rely on the exit status to detect a failed batch stage.
        subparser.set_defaults(job=job, check=True)
    return parser


def build_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Build the selected job's keyword arguments, reconstructing settings dataclasses from individual options."""
    arg_values = vars(args)

    def resolve_arg(name: str, default: object) -> object:
        if dataclasses.is_dataclass(default):
            return dataclasses.replace(
                default,
                **{field: arg_values[field] for field in dataclasses.asdict(default)},
            )
        return arg_values[name]

    return {
        name: resolve_arg(name, default)
        for name, default in _get_parameter_defaults(args.job).items()
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> int:
    """Run one job and return the exit status."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result = args.job(spark, **build_job_kwargs(args))
    except (FileNotFoundError, FileExistsError, batch_run.BatchRunError) as error:
        log.error("%s", error)
        return 1
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(args.show, truncate=60)
    return 0
