"""Predefined analyses and jobs over a directory of Parquet tables.

Each query takes a SparkSession and that directory, and returns a DataFrame. Queries that write output
use a new directory under ``spark.checkpoint.dir``; use ``keepline.plans`` to choose the location.

Each module has a companion ``_sql`` module with the equivalent queries in DuckDB SQL. The tests compare
their results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keepline.queries import (
    evaluation,
    exploration,
    features,
    preparation,
    profiling,
    retention,
    scoring,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in (
            preparation,
            profiling,
            exploration,
            features,
            training,
            scoring,
            evaluation,
            retention,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
