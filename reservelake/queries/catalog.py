"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reservelake.queries import (
    analyses,
    files,
    monitoring,
    quality,
    refining,
    samples,
    sharing,
    staging,
    streams,
)

QUERY_MODULES = (
    staging,
    refining,
    streams,
    sharing,
    analyses,
    quality,
    monitoring,
    files,
    samples,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
