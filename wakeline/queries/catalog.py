"""Registry of the shop's queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wakeline.queries import (
    audit,
    carts,
    changes,
    delivery,
    dimensions,
    logs,
    monitoring,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the module's public functions with the signature ``(spark, data_dir)``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def all_queries() -> dict[str, Query]:
    modules = audit, carts, changes, delivery, dimensions, logs, monitoring
    return dict(
        sorted(
            entry for module in modules for entry in discover_queries(module).items()
        )
    )
