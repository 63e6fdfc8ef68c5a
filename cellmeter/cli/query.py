"""CLI command for predefined queries. Each keyword-only query parameter is exposed as an option."""

import inspect
import json
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from cellmeter.cli.arguments import CliCommand, key_value_argument
from cellmeter.plans.catalog import QUERIES
from cellmeter.sources.layouts import TABLE_NAME_CONF_PREFIX
from cellmeter.workspace import settings


def query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query over a directory of tables, and show the first rows or write the full result."""
    query_fn = QUERIES[given.name]
    parameters = {
        name: getattr(given, name)
        for name in _get_keyword_defaults(query_fn)
        if name in given
    }
    with settings(
        spark,
        {TABLE_NAME_CONF_PREFIX + table: name for table, name in given.table_name},
    ):
        result_df = query_fn(spark, given.data, **parameters)
    if given.output:
        result_df.write.parquet(given.output)
    else:
        sort_columns = [name for name in ("date", "rank") if name in result_df.columns]
        (result_df.orderBy(*sort_columns) if sort_columns else result_df).show(
            given.show, truncate=False
        )


def _add_query_subparsers(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query_fn in QUERIES.items():
        help_text = inspect.getdoc(query_fn)
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the tables, or a jdbc: URL"
        )
        key_value_argument(
            "--table-name",
            "what the data call a table, such as subscriber_events=events",
        )(subparser)
        subparser.add_argument("--output", help="a new Parquet folder for the result")
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            help="rows to print without --output (default 50)",
        )
        for parameter, default in _get_keyword_defaults(query_fn).items():
            default_help = None if default is None else f"default {json.dumps(default)}"
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}",
                type=_parse_parameter,
                default=SUPPRESS,
                help=default_help,
            )


def _get_keyword_defaults(query_fn: Callable) -> dict[str, object]:
    return inspect.getfullargspec(query_fn).kwonlydefaults or {}


def _parse_parameter(text: str) -> object:
    """Parse a JSON value such as a number, list or mapping. Return anything else, such as a date, as a string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


COMMANDS = (CliCommand(query, (_add_query_subparsers,)),)
