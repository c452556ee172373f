"""Registry of built-in queries: functions that take a session and a data directory, run a job and return its result."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "reports", "models", "streaming")
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function as a query under its own name. The first line of its docstring is its description."""
    _queries[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import the query modules and return all registered queries, keyed and sorted by name."""
    for package_name in _PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))
