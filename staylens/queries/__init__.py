"""Built-in queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory with one ``<table>.parquet`` per scraped table. A query that runs a job
creates a new table store for it in the shared scratch directory; call the job directly, or use the
CLI, to choose the output location.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staylens.queries import (
    advice,
    availability,
    changes,
    figures,
    guests,
    loading,
    modelling,
    preparation,
    report,
    sheets,
)

_QUERY_MODULES = (
    loading,
    preparation,
    report,
    advice,
    figures,
    sheets,
    availability,
    guests,
    changes,
    modelling,
)


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
