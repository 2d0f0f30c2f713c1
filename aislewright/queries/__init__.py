"""Predefined queries: functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` holds the input tables. A query that runs a job writes the job's store, tables and snapshots to a new
scratch directory; call the job in ``plans`` or ``streaming`` directly to choose persistent locations.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "runs",
    "categories",
    "product_pages",
    "fetching",
    "specs",
    "store",
    "snapshots",
    "records",
    "catalogue",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name: the public functions defined in ``QUERY_MODULES``."""
    modules = (
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
