"""Predefined queries. Each takes a session and a directory of input tables and returns a DataFrame.

Queries write intermediate tables to the session's checkpoint directory, where they remain until
the application ends; ``trendlift.jobs`` writes them to a location you specify.

Each module has a companion ``_sql`` module that defines the same results in plain DuckDB SQL. The
library never runs that SQL: it is the reference implementation the queries are tested against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trendlift.plans import (
    detection,
    estimation,
    evaluation,
    ingestion,
    learning,
    live,
    maintenance,
    mining,
    preparation,
    segmentation,
)

MODULES = (
    ingestion,
    preparation,
    detection,
    evaluation,
    segmentation,
    mining,
    maintenance,
    live,
    estimation,
    learning,
)


def get_query_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
