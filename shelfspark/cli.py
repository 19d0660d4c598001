"""Command-line interface: ``python -m shelfspark COMMAND INPUT [OUTPUT] [options]``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfspark.catalog import COMMANDS
from shelfspark.errors import InputError
from shelfspark.session import build_session
from shelfspark.sources.csv_files import write_csv
from shelfspark.sources.tables import write_table

Commands = Mapping[str, Callable[..., DataFrame]]


def _get_options(command: Callable) -> dict[str, object]:
    """Return a command's keyword-only parameters and their defaults."""
    parameters = inspect.signature(command).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _writes_output(command: Callable) -> bool:
    return "output_dir" in inspect.signature(command).parameters


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_option(parser, field, value)
        return
    is_tuple = isinstance(default, tuple)
    type_ = str if default is None else type(default[0] if is_tuple else default)
    flag = "--" + name.replace("_", "-")
    parser.add_argument(
        flag,
        type=type_,
        nargs="+" if is_tuple else None,
        default=default,
        help="default: %(default)s",
    )


def build_parser(offered: Commands, program: str) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, job and stream, exposing its parameters as options."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a query, job or stream on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in offered.items():
        doc = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("input", help="the folder with the input tables")
        subparser.add_argument(
            "output",
            nargs="?",
            help="the folder to store results in; without it nothing is kept",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--csv",
            action="store_true",
            help="also store the result as CSV, in COMMAND_csv",
        )
        for option, default in _get_options(command).items():
            _add_option(subparser, option, default)
    return parser


def run(
    spark: SparkSession, command: Callable[..., DataFrame], args: argparse.Namespace
) -> DataFrame:
    """Run the parsed command. Given an output folder, write a read-only query's result to a table named after it."""

    def resolve_option(name: str, default: object) -> object:
        if dataclasses.is_dataclass(default):
            return type(default)(
                **{field: getattr(args, field) for field in dataclasses.asdict(default)}
            )
        return getattr(args, name)

    options = {
        name: resolve_option(name, default)
        for name, default in _get_options(command).items()
    }
    if _writes_output(command):
        result = command(spark, args.input, args.output, **options)
    else:
        result = command(spark, args.input, **options)
        if args.output:
            result = write_table(result, args.output, args.command)
    if args.csv:
        write_csv(result, f"{args.output}/{args.command}_csv")
    return result


def main(
    argv: Sequence[str] | None = None,
    offered: Commands = COMMANDS,
    program: str = "shelfspark",
) -> int:
    """Run one command and return the exit status."""
    parser = build_parser(offered, program)
    args = parser.parse_args(argv)
    if args.csv and not args.output:
        parser.error("--csv needs an output folder")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfspark").setLevel(logging.INFO)
    try:
        result = run(
            build_session(f"{program} {args.command}"), offered[args.command], args
        )
    except InputError as error:
        print(f"shelfspark: {error}", file=sys.stderr)
        return 1
    if args.show:
        result.show(args.show, truncate=40)
    return 0
