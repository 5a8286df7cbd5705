"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexmill.queries import (
    corpus,
    estimates,
    files,
    index,
    models,
    runs,
    search,
    streams,
    tiers,
    trips,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        files,
        corpus,
        index,
        search,
        tiers,
        runs,
        streams,
        estimates,
        models,
        trips,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
