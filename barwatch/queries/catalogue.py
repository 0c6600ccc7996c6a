"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barwatch.queries import (
    alerts,
    cleaning,
    diagnostics,
    indicators,
    ingestion,
    loading,
    market,
    models,
    reports,
    runs,
    snapshots,
    streams,
)

_QUERY_MODULES = (
    runs,
    ingestion,
    snapshots,
    cleaning,
    diagnostics,
    indicators,
    alerts,
    loading,
    reports,
    market,
    models,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
