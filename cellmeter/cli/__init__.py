"""Command-line interface with one subcommand per job and one for running predefined queries."""

import argparse
import logging
from collections.abc import Sequence

from cellmeter.cli import batch, live, query
from cellmeter.jobs.daily_run import NoMetricsError
from cellmeter.jobs.daily_table import DuplicateKeyError
from cellmeter.session import build_session

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        prog="cellmeter",
        description="Usage analytics for a mobile network.",
        epilog="@FILE stands for the arguments in FILE, one per line, which keeps passwords off the command line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*live.COMMANDS, *batch.COMMANDS, *query.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Invalid arguments exit with code 2 before Spark starts."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cellmeter").setLevel(logging.INFO)
    try:
        args.run(build_session(f"cellmeter {args.command}"), args)
    except (NoMetricsError, DuplicateKeyError) as error:
        log.error("%s", error)
        return 1
    return 0
