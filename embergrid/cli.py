"""Command-line interface with one subcommand per public function in `embergrid.commands`, plus `list`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from embergrid import commands
from embergrid.registry import discover_queries, get_public_functions
from embergrid.session import build_session
from embergrid.sources.tables import MICROSECONDS, write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If it returns a DataFrame, write it to --output when given, otherwise show its first rows."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("embergrid").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    job = getattr(commands, args.command.replace("-", "_"))
    result = job(
        spark,
        **{option.name: getattr(args, option.name) for option in _get_job_options(job)},
    )
    if not isinstance(result, DataFrame):
        print("done" if result is None else result)
    elif args.output:
        write_parquet(result, args.output, timestamps=MICROSECONDS)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="embergrid", description="Jobs on satellite hot-spot detections."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, job in get_public_functions(commands).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
        )
        for option in _get_job_options(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}", **_get_argument_kwargs(option)
            )
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="a new folder for the result, as Parquet"
            )
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _get_argument_kwargs(option: inspect.Parameter) -> dict:
    option_type = (
        get_args(option.annotation)[0]
        if isinstance(option.annotation, UnionType)
        else option.annotation
    )
    base_kwargs = (
        {"required": True}
        if option.default is option.empty
        else {"default": option.default}
    )
    if option_type is bool:
        return {"action": "store_true"}
    if get_origin(option_type) is Literal:
        return {"choices": get_args(option_type), **base_kwargs}
    if get_origin(option_type) is list:
        return {"nargs": "+", "type": get_args(option_type)[0], **base_kwargs}
    return {"type": option_type, **base_kwargs}
