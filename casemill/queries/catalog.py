"""Registry of queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casemill.queries import (
    audits,
    cleaning,
    dashboards,
    databases,
    exports,
    loads,
    models,
    places,
    repairs,
    star,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    streams,
    loads,
    databases,
    exports,
    cleaning,
    star,
    repairs,
    audits,
    dashboards,
    places,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions in the query modules that take a ``data_dir`` parameter."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
