"""Predefined queries over a directory of the standard tables. Each query takes ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``. A ``*_SQL`` constant next to a
query holds the equivalent DuckDB SQL; the tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all modules in this package, keyed by ``module.function``."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[f"{module_info.name}.{name}"] = function
    return queries
