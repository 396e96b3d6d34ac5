"""Registry of queries that run on a directory of Parquet tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yardflow.incremental import queries as incremental
from yardflow.marts import queries as marts
from yardflow.models import queries as models
from yardflow.plans import queries as plans
from yardflow.quality import queries as quality
from yardflow.reports import queries as reports
from yardflow.staging import queries as staging

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (staging, marts, plans, incremental, quality, reports, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
