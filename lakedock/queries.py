"""Discovery of table queries: functions that take a SparkSession and a table directory and return a DataFrame."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from lakedock import models, plans, reports
from lakedock.sources.tables import TABLE_QUERIES


def get_table_queries() -> dict[str, Callable[..., DataFrame]]:
    """Import the query modules and return all functions registered with ``@table_query``, keyed by name."""
    for package in (plans, reports, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(TABLE_QUERIES)
