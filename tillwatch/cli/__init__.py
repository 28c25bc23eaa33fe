"""Command-line interface: ``tillwatch <command> [options]``.

Each command is a function in :mod:`tillwatch.cli.commands`. Its docstring provides the help text,
and its parameters map to the options defined in :mod:`tillwatch.cli.options`.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwatch.cli.commands import COMMANDS
from tillwatch.cli.options import OPTIONS, pair
from tillwatch.session import build_session
from tillwatch.sources.tables import SchemaMismatchError


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command and one option per parameter, except the Spark session."""
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Card-fraud analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=pair,
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            required = parameter.default is parameter.empty
            extra_kwargs = (
                {"required": True} if required else {"default": parameter.default}
            )
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **OPTIONS[parameter.name],
                **extra_kwargs
            )
    return parser
