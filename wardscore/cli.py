"""CLI that exposes each job in ``wardscore.plans`` as a subcommand, with arguments derived from its signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wardscore.plans import (
    audits,
    exploration,
    ingest,
    maintenance,
    modeling,
    reporting,
    runs,
    statistics,
    streams,
)
from wardscore.session import build_session
from wardscore.stats.regression import NoCompleteRowsError

JOB_MODULES = (
    ingest,
    modeling,
    maintenance,
    audits,
    reporting,
    statistics,
    runs,
    streams,
    exploration,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and _get_parameters(job)[0].name == "spark"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardscore", description="Run one job on Spark and show its result."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="result rows to print (default: 20)",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="also write the whole result as Parquet to this new folder",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_parameters(job)[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardscore").setLevel(logging.INFO)

    spark = build_session(args.master, dict(args.conf))
    job = discover_jobs(modules)[args.job]
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_parameters(job)[1:]
    }
    try:
        result_df = job(spark, **job_kwargs)
    except (FileNotFoundError, FileExistsError, NoCompleteRowsError) as error:
        raise SystemExit(f"{args.job}: {error}") from error
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    result_df.show(args.show, truncate=40)


def _get_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    flag = "--" + parameter.name.replace("_", "-")
    if default is inspect.Parameter.empty:
        parser.add_argument(parameter.name)
    elif default is None:
        parser.add_argument(flag)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    else:
        choices = typing.get_args(parameter.annotation) or None
        parser.add_argument(
            flag,
            type=type(default),
            default=default,
            choices=choices,
            help=f"default: {default}",
        )
