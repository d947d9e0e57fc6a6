"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from carryover.queries import (
    control_figures,
    conversion,
    extraction,
    learning,
    legacy_checks,
    loading,
    lookups,
    master_data,
    planning,
    staging_checks,
    streams,
    validation,
)

_QUERY_MODULES = (
    planning,
    legacy_checks,
    master_data,
    conversion,
    extraction,
    validation,
    lookups,
    loading,
    staging_checks,
    control_figures,
    streams,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
