"""Named queries: each takes a SparkSession and a data directory, and returns a DataFrame.

They run the operators and jobs with the service's default settings. Queries that write tables use
a new subdirectory of the session's checkpoint directory and never modify the input data.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans import (
    analytics,
    catalog,
    interactions,
    operations,
    serving,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: query
        for module in (
            catalog,
            interactions,
            streams,
            operations,
            training,
            serving,
            analytics,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
