"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the tables of :class:`tillwatch.sources.inputs.InputTables`. Queries that write tables,
run a stream or save a model use a new directory under ``spark.checkpoint.dir`` and never modify
their input. To persist the outputs, run the jobs or the CLI against your own lakehouse.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.queries import (
    gold,
    ingestion,
    investigation,
    monitoring,
    reports,
    silver,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in (ingestion, silver, gold, reports, investigation, monitoring)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
