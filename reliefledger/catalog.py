"""Registry of built-in queries by name. Each takes a session and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reliefledger.history import queries as history
from reliefledger.models import queries as models
from reliefledger.plans import queries as plans
from reliefledger.quality import queries as quality
from reliefledger.reports import queries as reports
from reliefledger.steps import queries as steps
from reliefledger.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, quality, history, reports, models, streaming, steps)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
