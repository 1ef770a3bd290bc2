"""Command-line interface: ``python -m loadwarden COMMAND [arguments]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame

from loadwarden.defaults import REFERENCE_TIME
from loadwarden.session import build_session
from loadwarden.warehouse import Warehouse

AREAS = ("loading", "quality", "catalog", "plans", "monitoring", "streaming")

_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: json.loads,
}


def _discover_functions(*module_names: str) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in map(import_module, module_names)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in each area's ``jobs`` module, keyed by name."""
    return _discover_functions(*(f"loadwarden.{area}.jobs" for area in AREAS))


def build_parser(*modules: str) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in ``modules`` (default: jobs and warehouse commands).

    Function parameters become CLI arguments. Reference times default to now, and ``execute`` defaults to a dry run.
    """
    parser = argparse.ArgumentParser(
        prog="loadwarden", description="Load, check and monitor a data warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in (
        _discover_functions(*modules)
        or _discover_functions("loadwarden.commands") | discover_jobs()
    ).items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument(
            "--output",
            help="a new folder for the result; without it, the first rows are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(command, parameter)
    return parser


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    is_required = parameter.default is parameter.empty
    flag = parameter.name if is_required else f"--{parameter.name.replace('_', '-')}"
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if arg_type is Warehouse:
        command.add_argument(
            flag,
            metavar="WAREHOUSE",
            help="the folder of the tables, which the Hive metastore lists",
        )
        command.add_argument(
            "--warehouse-name",
            default="dw",
            help="the prefix of its databases (default: dw)",
        )
    elif is_required:
        command.add_argument(
            flag,
            help=(
                "the folder that holds the input tables" if flag == "data_dir" else None
            ),
        )
    elif parameter.name == "execute":
        command.add_argument(
            flag,
            action="store_true",
            help="make the changes; without it, this is a dry run",
        )
    else:
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if arg_type is bool
            else {"type": _ARGUMENT_PARSERS.get(arg_type, arg_type)}
        )
        default = (
            datetime.now() if parameter.default is REFERENCE_TIME else parameter.default
        )
        command.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )


def main(argv: Sequence[str] | None = None, *modules: str) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser(*modules).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    warehouse_name = options.pop("warehouse_name", None)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("loadwarden").setLevel(logging.INFO)

    warehouse_root = options.get("warehouse")
    spark = build_session(
        settings={"spark.sql.catalogImplementation": "hive"} if warehouse_root else None
    )
    if warehouse_root:
        options["warehouse"] = Warehouse(spark, warehouse_root, warehouse_name)
    result = job(spark, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
