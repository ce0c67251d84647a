"""Command-line interface: one subcommand per job, with the job's parameters exposed as options.

Reporting cutoff dates default to today in the CLI so that scheduled runs do not go stale.
"""

import argparse
import inspect
import logging
import warnings
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from ledgerlens.errors import HeldBackWarning, LedgerError
from ledgerlens.plans import (
    balances,
    churn,
    nightly,
    publishing,
    quality,
    reports,
    risk,
    staging,
    training,
    upkeep,
)
from ledgerlens.policy import PERIOD_END, REPORTING_DATE, RESCORING_DATE
from ledgerlens.session import build_session
from ledgerlens.streaming import jobs as streams

log = logging.getLogger(__name__)

_CUTOFF_DATES = (PERIOD_END, REPORTING_DATE, RESCORING_DATE)

_JOB_MODULES = (
    publishing,
    staging,
    quality,
    reports,
    risk,
    balances,
    churn,
    training,
    upkeep,
    nightly,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameter is ``spark``, by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(member).parameters)) == "spark"
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="ledgerlens", description="Run a job on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="new Parquet folder for the whole result"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run one job. Return exit code 1 if it rejected its input or produced a partial result."""
    options = vars(build_parser(modules).parse_args(argv))
    job, master, show, save = (
        options.pop(name) for name in ("job", "master", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerlens").setLevel(logging.INFO)
    spark = build_session(master)
    try:
        with warnings.catch_warnings(record=True) as caught_warnings:
            warnings.simplefilter("always", HeldBackWarning)
            result = discover_jobs(modules)[job](spark, **options)
    except LedgerError as error:
        log.error("%s: %s", job, error)
        return 1
    if save:
        result.write.parquet(save)
        result = spark.read.parquet(save)
    if show:
        result.show(show)
    for warning in caught_warnings:
        log.warning("%s: %s", job, warning.message)
    return int(any(warning.category is HeldBackWarning for warning in caught_warnings))


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        type_kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        type_kwargs = {
            "nargs": "+",
            "type": _get_argument_converter(*get_args(param_type)),
        }
    else:
        type_kwargs = {"type": _get_argument_converter(param_type)}

    if parameter.default is parameter.empty:
        default_kwargs = {"required": True}
    elif parameter.default in _CUTOFF_DATES:
        default_kwargs = {"default": date.today(), "help": "default: today"}
    elif param_type == Sequence[date]:
        default_kwargs = {"default": [date.today()], "help": "default: today"}
    else:
        default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"), **type_kwargs, **default_kwargs
    )


def _get_argument_converter(param_type: type) -> Callable[[str], object]:
    return {date: _day, Decimal: _amount}.get(param_type, param_type)


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not an amount") from None
