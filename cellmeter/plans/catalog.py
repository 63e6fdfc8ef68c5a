"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cellmeter.plans import (
    days,
    live,
    messages,
    minutes,
    network,
    predictions,
    raw_events,
    stores,
    subscribers,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        messages,
        raw_events,
        stores,
        minutes,
        days,
        network,
        subscribers,
        predictions,
        live,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
