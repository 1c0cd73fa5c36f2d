"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory contains one ``<name>.parquet`` per table. Queries that write output use a new
subdirectory of the shared workspace. Each module's companion ``<module>_sql.py`` defines equivalent
DuckDB SQL where possible; the tests compare the results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowsieve.queries import (
    audit,
    faults,
    ingest,
    jobs,
    learning,
    profiles,
    repair,
    streams,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]
MODULES = (ingest, validation, profiles, audit, repair, faults, jobs, streams, learning)


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
