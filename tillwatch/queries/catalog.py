"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch.queries import (
    audit,
    cleaning,
    drift,
    evaluation,
    features,
    ingestion,
    ledger,
    models,
    profiling,
    published,
    reviews,
    streams,
)

_MODULES = (
    audit,
    cleaning,
    drift,
    evaluation,
    features,
    ingestion,
    ledger,
    models,
    profiling,
    published,
    reviews,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
