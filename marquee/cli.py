"""Command-line interface: one subcommand per query or job, with its parameters exposed as options."""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from marquee.jobs import (
    archives,
    bundle_pages,
    dashboard,
    ingest,
    list_updates,
    recommender,
    served_lists,
    training,
)
from marquee.queries import (
    accuracy,
    deliveries,
    lists,
    movies,
    pages,
    ratings,
    recommendations,
    users,
)
from marquee.session import get_session
from marquee.sources.tables import write_table
from marquee.streaming import statistics, tables

# A command returns a single DataFrame or a dict of DataFrames keyed by name.
Command = Callable[..., DataFrame | dict[str, DataFrame]]

QUERY_MODULES = (
    deliveries,
    ratings,
    movies,
    users,
    lists,
    pages,
    recommendations,
    accuracy,
)
JOB_MODULES = (
    recommender,
    archives,
    ingest,
    training,
    served_lists,
    list_updates,
    dashboard,
    bundle_pages,
)
MODULES = (*JOB_MODULES, statistics, tables, *QUERY_MODULES)
FOLDER_PARAMETERS = ("spark", "data_dir", "bundle_dir", "output_dir")


def commands(
    modules: Sequence[ModuleType] = MODULES, input_param: str = "data_dir"
) -> dict[str, Command]:
    """Return the public functions in ``modules`` that take ``spark`` and ``input_param`` first, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", input_param]
    }


def build_parser(
    modules: Sequence[ModuleType] = MODULES, program: str = "marquee"
) -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one query or job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in (commands(modules) | commands(modules, "bundle_dir")).items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "--input",
            required=True,
            help="the folder of input tables, delivered files or a bundle",
        )
        subparser.add_argument(
            "--output", help="the folder for a job's outputs, or for a query's result"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        for parameter in _get_option_parameters(function):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = MODULES,
    program: str = "marquee",
) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser(modules, program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("marquee").setLevel(logging.INFO)
    try:
        _run(args.function, args)
    except (FileExistsError, FileNotFoundError, PySparkException, ValueError) as error:
        print(f"marquee: {error}", file=sys.stderr)
        return 1
    return 0


def _run(function: Command, args: argparse.Namespace) -> None:
    options = {
        parameter.name: _resolve_argument(parameter, args)
        for parameter in _get_option_parameters(function)
    }
    is_job = "output_dir" in inspect.signature(function).parameters
    if is_job:
        options["output_dir"] = args.output
    spark = get_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    result = function(spark, args.input, **options)
    for name, df in (
        result.items() if isinstance(result, dict) else [(args.command, result)]
    ):
        if args.output and not is_job:
            df = write_table(df, args.output, name)
        if args.show:
            df.show(args.show, truncate=60)


def _get_option_parameters(function: Command) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter for parameter in parameters if parameter.name not in FOLDER_PARAMETERS
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, type=option_type, required=True)
    elif typing.get_origin(option_type) is Sequence:
        parser.add_argument(
            flag, type=typing.get_args(option_type)[0], nargs="+", default=default
        )
    else:
        parser.add_argument(
            flag, type=option_type, default=default, help="default: %(default)s"
        )


def _resolve_argument(parameter: inspect.Parameter, args: argparse.Namespace) -> object:
    if not dataclasses.is_dataclass(parameter.default):
        return getattr(args, parameter.name)
    fields = dataclasses.fields(parameter.default)
    return dataclasses.replace(
        parameter.default, **{field.name: getattr(args, field.name) for field in fields}
    )
