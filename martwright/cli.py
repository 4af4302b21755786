"""CLI for scheduled and manual runs, with one command per job plus operational commands.

A command is a function whose first parameter is the Spark session. Its other parameters become
options, typed by their annotations, and its docstring becomes its help text.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from martwright.commands import COMMANDS
from martwright.jobs import JOBS
from martwright.quality.checks import DataTestFailure
from martwright.session import build_session

MAX_DISPLAY_ROWS = 20
PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

log = logging.getLogger(__name__)


def _json_file(path: str) -> dict:
    """Read a mapping from a JSON file, which keeps values such as salts out of the process list."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a command parameter."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        return options | {"action": "store_true"}
    if get_origin(param_type) is Mapping:
        return options | {"type": _json_file, "metavar": "JSON_FILE"}
    if get_origin(param_type) in (Sequence, Collection):
        options, (param_type,) = options | {"nargs": "*"}, get_args(param_type)
    return options | {"type": PARSERS.get(param_type, param_type)}


def build_parser(commands: Sequence[Callable]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function."""
    parser = argparse.ArgumentParser(prog="martwright")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--output", help="a new folder for the result, which is otherwise shown"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        description = inspect.getdoc(command)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=description
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Sequence[Callable] = (*COMMANDS, *JOBS)
) -> int:
    """Run a command and return its exit code, which is 1 if a data test or model failed."""
    options = vars(build_parser(commands).parse_args(argv))
    command, master, output = (
        options.pop(name) for name in ("command", "master", "output")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    try:
        result = command(build_session(master), **options)
    except DataTestFailure as exc:
        log.error("%s", exc)
        return 1
    if isinstance(result, DataFrame) and output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
