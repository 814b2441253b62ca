"""Prebuilt pipelines over a directory of raw tables. Each is a function of `(spark, data_dir)` returning a DataFrame.

They show how the operators and jobs fit together. Pipelines that write tables use their own scratch directory.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopgrade.plans import (
    learning,
    loading,
    records,
    refreshing,
    risk,
    scoring,
    snapshots,
    streams,
)


def all_runs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all prebuilt pipelines, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            snapshots,
            scoring,
            refreshing,
            records,
            risk,
            learning,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
