"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.queries import (
    activity,
    exports,
    insights,
    ledger,
    publishing,
    ranking,
    runs,
    sends,
    streams,
    tokens,
)

_MODULES = (
    runs,
    exports,
    activity,
    ranking,
    ledger,
    sends,
    tokens,
    publishing,
    insights,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
