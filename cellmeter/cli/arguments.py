"""CLI command definition and shared arguments."""

import argparse
import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cellmeter.functions import clock
from cellmeter.sources import Layout, Table, open_table, topic

Argument = Callable[[argparse.ArgumentParser], object]
Action = Callable[[SparkSession, argparse.Namespace], None]


@dataclass(frozen=True)
class CliCommand:
    """A subcommand that takes its name from its handler and its help text from the handler's docstring."""

    run: Action
    arguments: tuple[Argument, ...]

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.run.__name__.replace("_", "-")

    def add_to(self, subparsers) -> None:
        """Register the command with argparse's subparsers."""
        help_text = inspect.getdoc(self.run)
        parser = subparsers.add_parser(self.name, help=help_text, description=help_text)
        parser.set_defaults(run=self.run)
        for add_argument in self.arguments:
            add_argument(parser)


def argument(*flags: str, **kwargs: object) -> Argument:
    """Define a reusable argument. Accepts the same parameters as ``add_argument``."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def numeric_argument(flag: str, default: int | float, help_text: str) -> Argument:
    """Define an optional numeric argument whose type is inferred from its default."""
    return argument(
        flag,
        type=type(default),
        default=default,
        help=f"{help_text} (default {default})",
    )


def key_value_argument(flag: str, help_text: str) -> Argument:
    """Define a repeatable NAME=VALUE argument."""
    return argument(
        flag,
        type=_name_and_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


SOURCE_TARGET_ARGS = (
    argument(
        "--source",
        required=True,
        help="a Parquet path, a jdbc: URL or kafka://host:port/topic",
    ),
    argument("--target", required=True, help="where to write, in the same forms"),
    key_value_argument(
        "--option",
        "a connection option for every database table, such as user or password",
    ),
    key_value_argument(
        "--source-option",
        "an option for the source only, such as dbtable or maxOffsetsPerTrigger",
    ),
    key_value_argument("--target-option", "an option for the target only"),
)
START_ARG = argument(
    "--start",
    default=topic.EARLIEST,
    help="earliest (the default), latest, or an ISO instant",
)
DATE_ARG = argument(
    "--date", required=True, type=clock.as_day, help="the UTC day, as YYYY-MM-DD"
)
DATES_ARG = argument(
    "--date",
    type=clock.as_day,
    action="append",
    help="a UTC day to work on; by default all",
)
QUARANTINE_ARG = argument(
    "--quarantine", required=True, help="the table for messages that cannot be used"
)
REGIONS_ARG = argument("--regions", required=True, help="the table of known regions")


def get_source_table(
    spark: SparkSession, args: argparse.Namespace, layout: Layout
) -> Table:
    """Open the table specified by ``--source``."""
    return open_table(
        spark, args.source, layout, dict(args.option + args.source_option)
    )


def get_target_table(
    spark: SparkSession, args: argparse.Namespace, layout: Layout
) -> Table:
    """Open the table specified by ``--target``."""
    return open_table(
        spark, args.target, layout, dict(args.option + args.target_option)
    )


def get_auxiliary_table(
    spark: SparkSession, args: argparse.Namespace, location: str, layout: Layout
) -> Table:
    """Open an additional table using only the shared connection options."""
    return open_table(spark, location, layout, dict(args.option))
