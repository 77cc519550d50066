"""Predefined jobs and reports over a directory of input tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that write output use a new
directory under ``spark.checkpoint.dir``. Where a query can be expressed in plain SQL, a
``<NAME>_SQL`` constant next to it holds the DuckDB reference query, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierfold.queries import (
    compaction,
    daily,
    estimates,
    feed,
    loading,
    lookups,
    models,
    rollups,
    sensors,
    steps,
    stored,
    streams,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    compaction,
    rollups,
    loading,
    lookups,
    windows,
    sensors,
    feed,
    stored,
    daily,
    streams,
    estimates,
    models,
    steps,
)


def get_query_catalogue() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
