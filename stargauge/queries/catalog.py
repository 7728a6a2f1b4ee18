"""Query discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stargauge import queries


class Query(NamedTuple):
    """A query function, the first line of its docstring, and its SQL equivalent, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    summary: str
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` functions defined in this package, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                func.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and list(inspect.signature(func).parameters) == [
                "spark",
                "data_dir",
            ]:
                summary = inspect.getdoc(func).splitlines()[0]
                registry[name] = Query(
                    func, summary, getattr(module, f"{name.upper()}_SQL", None)
                )
    return registry
